"""Splits, holdouts, scaling statistics and class weights."""

import datetime as dt

from pyspark.sql import functions as F

from marketframe.operators import splits


def test_robust_stats_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "x double")
    r = splits.robust_stats(df, ["x"]).first()
    assert r.median == 2.5 and r.iqr == 3.0


def test_zero_iqr_scales_by_one(spark):
    df = spark.createDataFrame([(5.0,)] * 4, "x double")
    assert splits.robust_stats(df, ["x"]).first().iqr == 1.0


def test_class_weight_example(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 1, 2, 2, 2)], "move_status int")
    got = {r.move_status: r.weight for r in splits.class_weights(df).collect()}
    assert abs(got[0] - 2.0) < 1e-12 and abs(got[1] - 1.0) < 1e-12 and abs(got[2] - 2 / 3) < 1e-12


def test_random_holdout_is_stable(spark):
    rows = [(f"T{i % 7}", dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "ticker string, date date")
    a = {(r.ticker, r.date): r.is_holdout for r in splits.random_holdout(df).collect()}
    b = {(r.ticker, r.date): r.is_holdout for r in splits.random_holdout(df.repartition(5).orderBy(F.rand(3))).collect()}
    more = spark.createDataFrame(rows + [("NEW", dt.date(2030, 1, 1))], "ticker string, date date")
    c = {(r.ticker, r.date): r.is_holdout for r in splits.random_holdout(more).collect()}
    assert a == b and all(c[k] == v for k, v in a.items())
    n = len(rows)
    held = sum(a.values())
    assert abs(held - 0.2 * n) <= 3 * (n * 0.2 * 0.8) ** 0.5 + 1


def test_tail_holdout_counts(spark):
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(25)]
    df = spark.createDataFrame(rows, "ticker string, date date")
    parts = {r.date: r.part for r in splits.tail_holdout(df, dt.date(2024, 1, 21)).collect()}
    assert sum(p == "train" for p in parts.values()) == 18
    assert sum(p == "validation" for p in parts.values()) == 2
    assert sum(p == "test" for p in parts.values()) == 5


def test_default_split_date(spark):
    rows = [("A", dt.date(2024, 1, d)) for d in range(1, 11)]
    df = spark.createDataFrame(rows, "ticker string, date date")
    assert splits.default_split_date(df) == dt.date(2024, 1, 8)


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    data = {"a": rng.normal(size=5000), "b": np.round(rng.uniform(size=3001), 2), "c": np.array([4.0])}
    rows = [(f, float(v)) for f, arr in data.items() for v in arr] + [("a", None)]
    long = spark.createDataFrame(rows, "feature string, value double")
    got = {r.feature: r.quantiles for r in splits.exact_quantiles(long).collect()}
    for f, arr in data.items():
        exp = np.quantile(arr, [0.25, 0.5, 0.75])
        assert np.allclose(got[f], exp, rtol=0, atol=1e-12), (f, got[f], exp)


def test_quantiles_of_frequent_values_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(11)
    data = {"a": rng.normal(size=4000), "b": np.round(rng.uniform(size=2001), 1), "c": np.array([4.0]),
            "d": np.array([2.0, 2.0, 2.0, 9.0]), "mostly zero": np.append(np.zeros(900), rng.normal(size=100))}
    rows = [(f, float(v)) for f, arr in data.items() for v in arr] + [("a", None), ("d", None)]
    long = spark.createDataFrame(rows, "feature string, value double").repartition(5)
    qs = (0.1, 0.25, 0.5, 0.75, 0.9)
    got = {r.feature: r.quantiles for r in splits.exact_quantiles(long, qs).collect()}
    assert set(got) == set(data)
    for f, arr in data.items():
        exp = np.quantile(arr, qs)
        assert np.allclose(got[f], exp, rtol=0, atol=1e-12), (f, got[f], exp)
