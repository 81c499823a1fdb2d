"""Window indicators against NumPy and pandas written from their definitions."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd

from marketframe.operators import indicators as ind
from marketframe.sources.schemas import CANDLES


def _daily(spark, closes, ticker="AAA"):
    rows = []
    for i, c in enumerate(closes):
        p = Decimal(str(c))
        rows.append((ticker, "daily", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), p, p + 1, p - 1, p, 100))
    return rows


def _series(df, col):
    return [r[col] for r in sorted(df.collect(), key=lambda r: r.ts)]


def test_return_slope_matches_polyfit(spark):
    closes = [10, 10.5, 10.2, 11, 11.4, 11.1, 12, 12.5, 12.1, 13, 12.8, 13.5]
    df = spark.createDataFrame(_daily(spark, closes) + _daily(spark, [5, 6], "BBB"), CANDLES)
    x = pd.Series(closes, dtype=float).rolling(20, min_periods=1).mean()
    p = (x / x.shift(1) - 1) * 100
    for n in (3, 5):
        got = _series(ind.return_slope(df, m=20, n=n).where("ticker = 'AAA'"), "slope")
        for t in range(len(closes)):
            if t < n - 1:
                assert got[t] is None
            else:
                expected = np.polyfit(np.arange(n - 1), p.iloc[t - n + 2:t + 1].to_numpy(), 1)[0]
                assert abs(got[t] - expected) < 1e-9


def test_bollinger_volatility_atr(spark):
    closes = [10, 10.5, 10.2, 11, 11.4, 11.1, 12, 12.5]
    df = spark.createDataFrame(_daily(spark, closes), CANDLES)
    c = pd.Series(closes, dtype=float)
    bb = _series(ind.bollinger_position(df, n=5), "bb_position")
    exp = (c - c.rolling(5).mean()) / (2 * c.rolling(5).std(ddof=1))
    for g, e in zip(bb, exp):
        assert (g is None and np.isnan(e)) or abs(g - e) < 1e-12
    vol = _series(ind.realized_volatility(df, n=3), "realized_volatility")
    r = np.log(c / c.shift(1))
    exp = 100 * np.sqrt(252 / 3 * (r ** 2).rolling(3).sum())
    for g, e in zip(vol, exp):
        assert (g is None and np.isnan(e)) or abs(g - e) < 1e-9
    atr = ind.average_true_range(df, n=3).collect()
    first = min(atr, key=lambda r: r.ts)
    assert abs(first.true_range - 2.0) < 1e-12 and first.atr is None


def test_constant_window_has_no_band(spark):
    df = spark.createDataFrame(_daily(spark, [7] * 25), CANDLES)
    assert all(v is None for v in _series(ind.bollinger_position(df), "bb_position"))


def test_clip_keeps_null(spark):
    df = spark.createDataFrame(_daily(spark, [1, 1, 1, 1, 9, 1, 1]), CANDLES)
    vals = _series(ind.bollinger_position(df, n=4, clip=True), "bb_position")
    assert vals[:3] == [None, None, None]
    assert all(v is None or -1 <= v <= 1 for v in vals)


def test_strict_and_partial_averages(spark):
    df = spark.createDataFrame(_daily(spark, [1, 2, 3, 4]), CANDLES)
    assert _series(ind.sma_partial(df, n=3), "sma") == [1.0, 1.5, 2.0, 3.0]
    assert _series(ind.sma_strict(df, n=3), "sma") == [None, None, 2.0, 3.0]
    gap = sorted(ind.overnight_gap(df).collect(), key=lambda r: r.date)
    assert gap[0].premarket_pct_change is None and abs(gap[1].premarket_pct_change - 100.0) < 1e-12


def test_no_python_udfs_in_batch_plans(spark, data_root):
    from marketframe.plans import market, trading
    for job in (market.indicator_panel, market.touch_features, market.direction_features, market.first_touch_labels,
                trading.best_contract, market.price_as_of):
        plan = job(spark, data_root)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_point_in_time_features_ignore_same_day_close(spark, data_root):
    from pyspark.sql import functions as F

    from marketframe.plans import features
    from marketframe.sources.tables import read_table

    candles = read_table(spark, data_root, "candles").cache()
    target = features.touch_features(candles, point_in_time=True).orderBy(F.desc("date")).first()
    day = F.to_date("ts") == F.lit(target.date)
    bumped = candles.withColumn("close", F.when((F.col("timeframe") == "daily") & (F.col("ticker") == target.ticker)
                                                & day, F.col("close") * 2).otherwise(F.col("close")))
    for build, label in ((features.touch_features, "move_status"), (features.direction_features, "call_put")):
        before = build(candles, point_in_time=True).where((F.col("ticker") == target.ticker) & (F.col("date") == target.date))
        after = build(bumped, point_in_time=True).where((F.col("ticker") == target.ticker) & (F.col("date") == target.date))
        b, a = before.drop(label).collect(), after.drop(label).collect()
        assert b == a
        default_b = build(candles).where((F.col("ticker") == target.ticker) & (F.col("date") == target.date)).collect()
        default_a = build(bumped).where((F.col("ticker") == target.ticker) & (F.col("date") == target.date)).collect()
        assert not default_b or default_b != default_a
