"""Symbol registry: request parsing, resolution, search, upsert and load reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.clock import wall_clock

# Built-in registry rows for the macro and underlying series:
# symbol, name, sector (all active).
BUILT_IN_SYMBOLS = [
    ("VIX", "CBOE Volatility Index", "Volatility"),
    ("US10Y", "US 10-Year Treasury Note", "Bonds"),
    ("XSP", "S&P 500 Index Mini", "Equity"),
]
UNKNOWN_SECTOR = "Unknown"
MAX_SYMBOL_LENGTH = 10
MAX_NAME_LENGTH = 100
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def normalize_symbol_requests(requests: DataFrame) -> DataFrame:
    """One row per request and distinct clean symbol.

    Lists split on commas and white space; pieces are trimmed, upper-cased
    and blanks dropped.  Other characters stay inside a piece.
    """
    pieces = F.explode(F.split(F.coalesce(F.col("symbols"), F.lit("")), r"[,\s]+"))
    return (requests.select("request_id", pieces.alias("_p"))
            .select("request_id", F.upper(F.trim(F.col("_p"))).alias("symbol"))
            .where(F.col("symbol") != "")
            .distinct())


def _built_ins(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BUILT_IN_SYMBOLS, "b_symbol string, b_name string, b_sector string")


def resolve_symbols(requested: DataFrame, assets: DataFrame) -> DataFrame:
    """Resolve requested symbols against built-ins, then the vendor's active assets.

    ``requested`` has a ``symbol`` column (already normalized).  Among
    several differing active matches, the smallest catalogue symbol, then
    name, wins.  The built-in table is three rows and is broadcast; the
    catalogue is reduced to one row per upper-cased symbol before the join.
    """
    spark = requested.sparkSession
    wanted = requested.select(F.col("symbol").alias("requested")).distinct()
    best = (assets.where(F.col("status") == "active")
            .groupBy(F.upper("symbol").alias("requested"))
            .agg(F.min(F.struct("symbol", "name")).alias("_m")))
    built = _built_ins(spark)
    df = (wanted.join(F.broadcast(built), wanted.requested == built.b_symbol, "left")
          .join(best, "requested", "left"))
    is_built = F.col("b_symbol").isNotNull()
    matched = F.col("_m").isNotNull()
    return df.select(
        "requested",
        (is_built | matched).alias("resolved"),
        F.when(is_built, F.col("b_symbol")).when(matched, F.col("_m.symbol")).alias("symbol"),
        F.when(is_built, F.col("b_name")).when(matched, F.col("_m.name")).alias("name"),
        F.when(is_built, F.col("b_sector")).when(matched, F.lit(UNKNOWN_SECTOR)).alias("sector"),
        F.when(is_built | matched, F.lit(True)).alias("is_active"),
    )


def registrable(resolved: DataFrame) -> DataFrame:
    """Resolved rows that fit the registry (symbol up to 10, name up to 100 characters)."""
    fits = (F.length("symbol") <= MAX_SYMBOL_LENGTH) & (F.coalesce(F.length("name"), F.lit(0)) <= MAX_NAME_LENGTH)
    return resolved.withColumn("registered", F.col("resolved") & fits)


def upsert_symbols(current: DataFrame, incoming: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Insert new symbols and update existing ones, keeping their creation time.

    An incoming NULL overwrites the stored value.  A full outer join on
    ``symbol``; both sides are one row per symbol.
    """
    ts = wall_clock(as_of)
    inc = incoming.select(F.col("symbol").alias("symbol"), F.col("name").alias("i_name"),
                          F.col("sector").alias("i_sector"), F.col("is_active").alias("i_active"),
                          F.lit(True).alias("_incoming"))
    df = current.join(inc, "symbol", "full_outer")
    new = F.col("_incoming").isNotNull()
    return df.select(
        "symbol",
        F.when(new, F.col("i_name")).otherwise(F.col("name")).alias("name"),
        F.when(new, F.col("i_sector")).otherwise(F.col("sector")).alias("sector"),
        F.when(new, F.col("i_active")).otherwise(F.col("is_active")).alias("is_active"),
        F.coalesce(F.col("created_at"), ts).alias("created_at"),
        F.when(new, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def symbol_load_report(checked: DataFrame) -> DataFrame:
    """One row: how many requested symbols registered, of how many, and which failed."""
    return checked.agg(
        F.count_if(F.col("registered")).cast("long").alias("success_count"),
        F.count("*").alias("total"),
        F.sort_array(F.collect_set(F.when(~F.col("registered"), F.col("requested")))).alias("failed_symbols"))


def find_symbols(symbols: DataFrame, active_only: bool = False, sector: str | None = None,
                 created_since=None, text: str | None = None) -> DataFrame:
    """Registered symbols filtered by activity, sector, creation time and a text search."""
    df = symbols
    if active_only:
        df = df.where(F.col("is_active"))
    if sector is not None:
        df = df.where(F.col("sector") == sector)
    if created_since is not None:
        df = df.where(F.col("created_at") >= wall_clock(created_since))
    if text:
        needle = F.lower(F.lit(text))
        hit = F.lit(False)
        for c in ("symbol", "name", "sector"):
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        df = df.where(hit)
    return df.select("symbol", "name", "sector", "is_active", "created_at", "updated_at").orderBy("symbol")
