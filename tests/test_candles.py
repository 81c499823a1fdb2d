"""Candle views: as-of prices across month boundaries, roll-ups and recent bars."""

import datetime as dt
from decimal import Decimal

from marketframe.operators import candles as ops
from marketframe.sources.schemas import CANDLES


def _bar(ticker, day, o, c, tf="daily"):
    return (ticker, tf, dt.datetime.combine(day, dt.time()), Decimal(str(o)), Decimal(str(max(o, c))),
            Decimal(str(min(o, c))), Decimal(str(c)), 1)


def test_price_as_of_examples(spark):
    fri, sat, mon = dt.date(2024, 5, 31), dt.date(2024, 6, 1), dt.date(2024, 6, 3)
    candles = spark.createDataFrame([_bar("A", fri, 10, 11), _bar("A", mon, 12, 13), _bar("B", mon, 5, 6)], CANDLES)
    reqs = spark.createDataFrame([(1, "A", sat), (2, "A", mon), (3, "A", dt.date(2024, 5, 1)),
                                  (4, "A", dt.date(2024, 9, 9)), (5, "C", mon), (6, "A", sat)],
                                 "request_id long, ticker string, date date")
    got = {r.request_id: (r.price, r.source_date) for r in ops.price_as_of(reqs, candles).collect()}
    assert got[1] == (Decimal("11.00"), fri)      # weekend: Friday's close, across a month boundary
    assert got[2] == (Decimal("12.00"), mon)      # same day: the open
    assert got[3] == (None, None)                 # nothing earlier
    assert got[4] == (Decimal("13.00"), mon)      # any age
    assert got[5] == (None, None) and got[6] == got[1]


def test_resample_half_hours(spark):
    day = dt.datetime(2024, 6, 3, 9, 25)
    rows = []
    for i, price in enumerate([10, 11, 9, 12, 13, 8, 10]):
        ts = day + dt.timedelta(minutes=5 * i)
        p = Decimal(str(price))
        rows.append(("A", "5min", ts, p, p + 1, p - 1, p, 10))
    out = {r.ts.strftime("%H:%M"): r for r in ops.resample_candles(spark.createDataFrame(rows, CANDLES), "30min").collect()}
    assert set(out) == {"09:00", "09:30"}
    half = out["09:30"]
    assert (half.open, half.close, half.high, half.low, half.volume) == (
        Decimal("11"), Decimal("10"), Decimal("14"), Decimal("7"), 60)


def test_latest_bars_limit_and_positions(spark):
    as_of = dt.datetime(2024, 6, 3, 20, 0)
    rows = [("A", "5min", as_of - dt.timedelta(minutes=5 * i), Decimal("1"), Decimal("1"), Decimal("1"),
             Decimal("1"), 1) for i in range(10)]
    got = sorted(ops.latest_bars(spark.createDataFrame(rows, CANDLES), as_of=as_of, limit=4).collect(),
                 key=lambda r: r.position)
    assert [r.position for r in got] == [1, 2, 3, 4]
    assert got[-1].ts == as_of and got[0].ts == as_of - dt.timedelta(minutes=15)


def test_read_candles_rejects_unknown_timeframe(spark):
    df = spark.createDataFrame([], CANDLES)
    try:
        ops.read_candles(df, "weekly")
    except ValueError:
        pass
    else:
        raise AssertionError("unknown timeframe must raise")
    assert ops.read_candles(df, "five_min").count() == 0
