"""Connected components of a link table, found by Spark without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.session import shared_dir


def component_labels(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)`` except each component's smallest.

    Each pass ties all larger neighbours of a node to its smallest neighbour
    and then all smaller ones, so every component shrinks to a star around
    its smallest id in about log(n) passes. The link table is written to the
    checkpoint folder after each pass, so a lost executor costs one pass.
    """
    shared_dir(spark)
    pairs = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    seen = _digest(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())
        roots = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(roots, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
            .alias("link")).select("link.*").where("u <> v").distinct())
        pairs = small.checkpoint()
        now = _digest(pairs)
        if now == seen:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = now


def _digest(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
