"""Train/test splits, holdouts, feature scaling statistics and class weights.

Statistics are fitted on training rows only and returned as small tables
(one row per feature or class) that are broadcast back onto the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import shared_dir

TRAIN_SHARE = 0.8
HASH_BITS = 53


def default_split_date(df: DataFrame, share: float = TRAIN_SHARE):
    """The ``ceil(share * k)``-th of the ``k`` distinct dates, ascending (a single scalar)."""
    dates = df.select("date").distinct()
    k = dates.count()
    if k == 0:
        return None
    pos = max(1, math.ceil(share * k))
    ranked = dates.withColumn("_rn", F.row_number().over(Window.orderBy("date")))
    return ranked.where(F.col("_rn") == pos).first()["date"]


def is_train(split_date) -> Column:
    return F.col("date") < F.lit(split_date)


def date_folds(df: DataFrame, folds: int) -> DataFrame:
    """``date, fold`` with the distinct dates of ``df`` dealt in order to folds 0 to ``folds`` of about equal size."""
    dates = df.select("date").distinct()
    # One row a date, so one task numbers them.
    number, count = F.row_number().over(Window.orderBy("date")) - 1, F.count("*").over(Window.partitionBy())
    return dates.select("date", F.floor(number * (folds + 1) / count).cast("int").alias("fold"))


def holdout_score(seed: int = 42, keys=("ticker", "date")) -> Column:
    """A uniform number in [0, 1) fixed by the row's key and the seed only."""
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    return F.pmod(h, F.lit(1 << HASH_BITS)).cast("double") / float(1 << HASH_BITS)


def random_holdout(df: DataFrame, fraction: float = 0.2, seed: int = 42, keys=("ticker", "date")) -> DataFrame:
    """Flag a seeded, repeatable holdout of about ``fraction`` of the rows.

    Membership depends only on the key and the seed, so it ignores row order
    and partitioning, and adding rows never moves existing ones.
    """
    return df.withColumn("is_holdout", holdout_score(seed, keys) < fraction)


def tail_holdout(df: DataFrame, split_date, fraction: float = 0.1) -> DataFrame:
    """Per ticker, the earliest ``floor((1 - fraction) * n)`` training rows train, the rest validate.

    Rows on or after ``split_date`` are ``test``.
    """
    train = is_train(split_date)
    w = Window.partitionBy("ticker", train.alias("_t")).orderBy("date")
    n = F.count("*").over(Window.partitionBy("ticker", train.alias("_t")))
    rn = F.row_number().over(w)
    part = (F.when(~train, "test")
            .when(rn <= F.floor(n * (1.0 - fraction)), "train")
            .otherwise("validation"))
    return df.withColumn("part", part)


def long_features(df: DataFrame, features, keys=("ticker", "date")) -> DataFrame:
    """One row per key and feature: ``feature, value``."""
    return df.unpivot(list(keys), list(features), "feature", "value")


QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(long: DataFrame, qs=QUARTILES) -> DataFrame:
    """Exact quantiles (linear interpolation between order statistics) per ``feature``.

    Equal values are counted before anything is sorted, so a frequent value is
    one row. The distinct values are dealt by range; a value's first rank is
    its count of smaller values within its range plus the rows of the ranges
    before it. No task holds a whole feature. The ranges are checkpointed, as
    both passes must see the same ones. Returns a row per feature with a
    ``quantiles`` array in the order of ``qs``; NULL values don't count.
    """
    shared_dir(long.sparkSession)
    counts = (long.where(F.col("value").isNotNull())
              .groupBy("feature", F.col("value").cast("double").alias("value")).agg(F.count("*").alias("copies"))
              .repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint())
    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (counts.groupBy("feature", "part").agg(F.sum("copies").alias("rows"))
             .select("feature", "part", F.sum("rows").over(whole).alias("n"),
                     F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    smaller = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counts.join(F.broadcast(parts), ["feature", "part"])
              .withColumn("first", F.col("before") + F.coalesce(F.sum("copies").over(smaller), F.lit(0))))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("first") <= rank) & (rank < F.col("first") + F.col("copies")), F.col("value")))

    places = [F.lit(float(q)) * (F.col("n") - 1) for q in qs]
    found = ranked.groupBy("feature", "n").agg(
        *[at(F.floor(place)).alias(f"low_{i}") for i, place in enumerate(places)],
        *[at(F.ceil(place)).alias(f"high_{i}") for i, place in enumerate(places)])
    return found.select("feature", F.array(*[
        F.col(f"low_{i}") + (F.col(f"high_{i}") - F.col(f"low_{i}")) * (place - F.floor(place))
        for i, place in enumerate(places)]).alias("quantiles"))


def robust_stats(train: DataFrame, features) -> DataFrame:
    """Exact median and quartiles (linear interpolation) per feature; ``iqr`` 1 when 0."""
    stats = exact_quantiles(long_features(train, features, keys=()))
    q = F.col("quantiles")
    iqr = q[2] - q[0]
    return stats.select("feature", q[0].alias("q25"), q[1].alias("median"), q[2].alias("q75"),
                        F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("iqr"))


def robust_stats_approx(train: DataFrame, features, accuracy: int = 10000) -> DataFrame:
    """Approximate median and quartiles per feature with bounded memory.

    ``percentile_approx`` returns actual values whose rank is within
    ``n / accuracy`` of the exact rank; partial sketches merge across tasks.
    """
    q = F.percentile_approx(F.col("value"), [0.25, 0.5, 0.75], accuracy)
    stats = (long_features(train, features, keys=()).where(F.col("value").isNotNull())
             .groupBy("feature").agg(q.alias("_q")))
    iqr = F.col("_q")[2] - F.col("_q")[0]
    return stats.select("feature", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                        F.col("_q")[2].alias("q75"),
                        F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("iqr"))


def standard_stats(train: DataFrame, features) -> DataFrame:
    """Mean and population standard deviation per feature; ``scale`` 1 when the deviation is 0."""
    stats = (long_features(train, features, keys=()).groupBy("feature")
             .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev")))
    return stats.withColumn("scale", F.when(F.col("stddev") == 0, F.lit(1.0)).otherwise(F.col("stddev")))


def robust_scale(df: DataFrame, features, split_date, keys=("ticker", "date")) -> DataFrame:
    """Long table of each value scaled by training median and IQR, with ``is_train``."""
    train = df.where(is_train(split_date))
    stats = robust_stats(train, features)
    long = long_features(df.withColumn("is_train", is_train(split_date)), features, keys=(*keys, "is_train"))
    return (long.join(F.broadcast(stats.select("feature", "median", "iqr")), "feature", "left")
            .select(*keys, "feature", "value",
                    ((F.col("value") - F.col("median")) / F.col("iqr")).alias("scaled"), "is_train"))


def class_weights(train: DataFrame, label: str = "move_status", n_classes: int = 3) -> DataFrame:
    """Balanced weights ``n / (n_classes * count)`` keyed by label value."""
    counts = train.groupBy(label).agg(F.count("*").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(label, "count", (total / (F.col("count") * float(n_classes))).alias("weight"))


def stats_dict(stats: DataFrame, value_cols) -> dict:
    """Collect a per-feature statistics table (a handful of rows) for model metadata."""
    return {r["feature"]: {c: r[c] for c in value_cols} for r in stats.collect()}


def scaled_columns(stats: dict, center: str, scale: str) -> dict:
    """``{feature: (x - center) / scale}`` expressions from collected statistics."""
    return {f: (F.col(f) - F.lit(float(s[center]))) / F.lit(float(s[scale])) for f, s in stats.items()}
