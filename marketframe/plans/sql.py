"""Parameterized SQL over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketframe.sources.tables import read_table

DEFAULT_VIEWS = ("candles", "symbols")

SYMBOL_HISTORY = """
SELECT s.symbol, s.sector, count(*) AS bars, min(to_date(c.ts)) AS first_date, max(to_date(c.ts)) AS last_date
FROM symbols s JOIN candles c ON c.ticker = s.symbol
WHERE c.timeframe = 'daily' AND to_date(c.ts) BETWEEN :start AND :end
GROUP BY s.symbol, s.sector"""


def query(spark: SparkSession, root: str, sql: str, params: dict | None = None, views=DEFAULT_VIEWS) -> DataFrame:
    """Run one SQL query with named parameters (``:name``) over the stored tables.

    Values are bound, never pasted into the text, so one that holds SQL is
    only compared, and filters on values still reach the scans. A parameter
    without a value is an error. The tables are visible under their names to
    this query alone: a caller's own views of these names come back after it.
    """
    taken = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    own = {name: spark.table(name) for name in views if name in taken}
    try:
        for name in views:
            read_table(spark, root, name).createOrReplaceTempView(name)
        # The query is resolved here, so it keeps its tables when the views go.
        return spark.sql(sql, args=params or {})
    finally:
        for name in views:
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def query_market(spark: SparkSession, root: str, sql: str = SYMBOL_HISTORY, params: dict | None = None) -> DataFrame:
    """A caller's query over candles and symbols; by default each symbol's stored daily bars of 2024."""
    if params is None and sql == SYMBOL_HISTORY:
        params = {"start": dt.date(2024, 1, 1), "end": dt.date(2024, 12, 31)}
    return query(spark, root, sql, params)
