"""Row preparation operators, vendor-bar ingest helpers and parameterized SQL."""

import datetime as dt
from decimal import Decimal

import pytest

from marketframe.operators import prep
from marketframe.plans.sql import query


def test_complete_rows(spark):
    df = spark.createDataFrame([("1.5", 2.0), ("x", 3.0), (None, 1.0)], "a string, b double")
    assert [r.a for r in prep.complete_rows(df, ["a", "b"]).collect()] == [1.5]
    with pytest.raises(ValueError):
        prep.complete_rows(df, ["a", "zz"])


def test_fill_open_only_last_row(spark):
    daily = spark.createDataFrame([("A", dt.date(2024, 1, 2), Decimal("0.00")), ("A", dt.date(2024, 1, 3), Decimal("0.00")),
                                   ("B", dt.date(2024, 1, 3), Decimal("5.00"))], "ticker string, date date, open decimal(8,2)")
    live = spark.createDataFrame([("A", 9.5), ("B", 7.0)], "ticker string, price double")
    got = {(r.ticker, r.date.day): r.open for r in prep.fill_open(daily, live).collect()}
    assert got == {("A", 2): Decimal("0.00"), ("A", 3): Decimal("9.50"), ("B", 3): Decimal("5.00")}


def test_carry_forward(spark):
    rows = [("A", dt.date(2024, 1, 2), 10.0, 11.0, 15.0, 16.0, 0.3),
            ("A", dt.date(2024, 1, 3), 0.0, 12.0, 16.0, 17.0, 0.4),
            ("B", dt.date(2024, 1, 2), 5.0, 6.0, 15.0, 16.0, 0.1)]
    df = spark.createDataFrame(rows, "ticker string, date date, open double, close double, vix_open double, "
                                     "vix_close double, bb_position double")
    got = {(r.ticker, r.date.day): r for r in prep.carry_forward(df, dt.date(2024, 1, 3)).collect()}
    assert got[("A", 3)].open == 11.0                           # zero open: previous close
    assert got[("B", 3)].open == 6.0 and got[("B", 3)].vix_open == 16.0 and got[("B", 3)].bb_position == 0.1
    live = spark.createDataFrame([("B", 6.5)], "ticker string, price double")
    assert {(r.ticker, r.date.day): r.open for r in prep.carry_forward(df, dt.date(2024, 1, 3), live).collect()}[("B", 3)] == 6.5


def test_edge_rows(spark):
    df = spark.createDataFrame([("A", i) for i in range(10)] + [("B", i) for i in range(3)], "k string, t int")
    assert sorted(r.t for r in prep.edge_rows(df, "t", 2, keys=("k",), last=True).where("k = 'A'").collect()) == [8, 9]
    assert len(prep.edge_rows(df, "t", 3).collect()) == 3


def test_parameterized_query(spark, data_root):
    df = query(spark, data_root, "SELECT count(*) AS n FROM candles WHERE ticker = :t AND timeframe = :tf",
               {"t": "XSP", "tf": "daily"})
    assert df.first().n > 0


def test_query_keeps_views_and_binds_values(spark, data_root):
    spark.range(3).createOrReplaceTempView("candles")
    text = "SELECT count(*) AS n FROM candles WHERE ticker = :t"
    assert query(spark, data_root, text, {"t": "' OR 1 = 1 --"}).first().n == 0
    assert query(spark, data_root, text, {"t": "XSP"}).first().n > 0
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        query(spark, data_root, text)
    assert spark.table("candles").columns == ["id"] and not spark.catalog.tableExists("symbols")
    spark.catalog.dropTempView("candles")
