"""Mix documents to target weights: rake token weights to several marginals, then sample or repeat.

Everything runs in built-in Spark functions. Documents are summed to cells
(source, language, topic) first; only the cells take part in the fitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.session import run_dir

DIMENSIONS = ("source", "lang", "topic")
# Targets are shares to this power, scaled to 1: small groups gain, large ones still lead.
TEMPER = 0.7
TOLERANCE, MAX_SWEEPS = 0.005, 30
RESULTS = ("mix_topic", "mix_tokens", "mix_probability", "mix_copies")

# What a text is mostly made of besides prose, told by marks that stand in it again and again.
TOPICS = {"table": " | ", "emphasis": "!!", "symbols": "&&&", "links": "://"}
TOKENS_PER_MARK = 50
BYTES_PER_TOKEN = 4


def topic_of(text: Column, topics: dict[str, str] | None = None) -> Column:
    """The first topic whose mark occurs at least once in 50 tokens, else ``prose``."""
    result = F.lit("prose")
    for name, mark in reversed((topics or TOPICS).items()):
        bytes_in_marks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(mark), F.lit("")))
        often = bytes_in_marks * TOKENS_PER_MARK * BYTES_PER_TOKEN >= F.octet_length(text) * len(mark)
        result = F.when(often & (F.octet_length(text) > 0), name).otherwise(result)
    return result


def mixed(spark: SparkSession, docs: DataFrame, topic: Column | None = None, targets: DataFrame | None = None,
          kept_share: float | None = None, seed: int = 0, repeat: bool = False) -> DataFrame:
    """Sample ``docs`` so that tokens follow the target shares of sources, languages and topics.

    ``targets(dimension, value, share)`` names the wanted token shares, those
    of a dimension adding up to 1; groups it leaves out are dropped. By
    default targets are the corpus's own shares, tempered. As many tokens are
    kept as there can be with all shares met: all of them if the corpus has
    these shares already. With ``kept_share`` that part of all tokens is
    asked for; where a group has fewer than its target, all of it is kept.
    With ``repeat`` no row of a wanted group is left out: groups short of
    their target are repeated instead, as few times as the shares allow.
    Tokens are taken as four bytes each. Returns the chosen rows once each,
    with all their columns plus ``mix_topic``, ``mix_tokens``,
    ``mix_probability``, the chance the row was chosen with, and
    ``mix_copies``, how often it stands in the mixture (1 without
    ``repeat``); columns of these names are replaced.
    A null source or language counts as "(none)". Rows without tokens weigh
    nothing and are kept. The choice depends only on the seed and a row's id
    and text, so repeated rows share their fate and a rerun gives the same
    sample.
    """
    if repeat and kept_share is not None:
        raise ValueError("a mixture that repeats rows keeps all of them: leave out kept_share")
    text = F.col("text").cast("string")
    tokens = F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0))
    source, lang = (F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(f"mix_{c}") for c in ("source", "lang"))
    counted = (docs.select(F.struct("*").alias("row"), text.alias("mix_text"), tokens.alias("mix_tokens"), source, lang,
                           *([] if topic is None else [topic.alias("mix_topic")])))
    if topic is None:
        counted = counted.withColumn("mix_topic", topic_of(F.col("mix_text")))
    cell = F.to_json(F.struct(*[f"mix_{d}" for d in DIMENSIONS]))
    folder = run_dir(spark, "mixing")
    (counted.groupBy(*[F.col(f"mix_{d}").alias(d) for d in DIMENSIONS])
     .agg(F.sum("mix_tokens").cast("double").alias("tokens")).where("tokens > 0").write.parquet(f"{folder}/cells"))
    cells = spark.read.parquet(f"{folder}/cells")
    weights = raked(spark, cells, tempered(cells) if targets is None else targets, kept_share, folder, repeat)
    chances = weights.select(F.to_json(F.struct(*[F.col(d).alias(f"mix_{d}") for d in DIMENSIONS])).alias("mix_cell"),
                             (F.col("weight") / F.col("tokens")).alias("mix_rate"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("mix_text")), F.lit(2 ** 52)) / 2.0 ** 52
    rate = F.when(F.col("mix_tokens") == 0, 1.0).otherwise(F.coalesce("mix_rate", F.lit(0.0)))
    copies = F.floor("mix_rate") + (drawn < F.col("mix_rate") - F.floor("mix_rate")).cast("int")
    return (counted.withColumn("mix_cell", cell).join(chances, "mix_cell", "left")
            .withColumn("mix_rate", rate).withColumn("mix_copies", copies.cast("int")).where("mix_copies > 0")
            .withColumn("mix_probability", F.least("mix_rate", F.lit(1.0)))
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in RESULTS], *RESULTS))


def tempered(cells: DataFrame, power: float = TEMPER) -> DataFrame:
    """Target shares from the token shares of ``cells``, smaller groups raised."""
    groups = (cells.select("tokens", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])).alias("g"))
        .groupBy("g.dimension", "g.value").agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part")))
    return (groups.join(groups.groupBy("dimension").agg(F.sum("part").alias("all")), "dimension")
            .select("dimension", "value", (F.col("part") / F.col("all")).alias("share")))


def raked(spark: SparkSession, cells: DataFrame, targets: DataFrame, kept_share: float | None,
          folder: str, repeat: bool = False) -> DataFrame:
    """``cells`` with a ``weight``: the tokens to keep, so that every dimension has its target shares.

    Iterative proportional fitting: each sweep scales the weights to one
    dimension's shares after the other. No cell can give more tokens than it
    has: with a ``kept_share`` it then gives all, otherwise all weights shrink
    until it can, or with ``repeat`` grow until every cell gives all it has at
    least once. Each sweep is written to ``folder``, so a lost executor costs one.
    """
    wanted = cells
    for d in DIMENSIONS:
        share = (targets.where(F.col("dimension") == d)
                 .select(F.col("value").alias(d), F.col("share").cast("double").alias(f"{d}_share")))
        wanted = wanted.join(share, d).where(f"{d}_share > 0")
    wanted.write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    size = (1.0 if kept_share is None else kept_share) * (wanted.agg(F.sum("tokens")).first()[0] or 0.0)
    weights = wanted.withColumn("weight", F.col("tokens"))
    for sweep in range(MAX_SWEEPS):
        new = weights.withColumn("before", F.col("weight"))
        for d in DIMENSIONS:
            held = new.groupBy(d).agg(F.sum("weight").alias("held"))
            weight = F.col("weight") * F.col(f"{d}_share") * size / F.col("held")
            new = (new.join(held, d).withColumn("weight", weight if kept_share is None else F.least("tokens", weight))
                   .drop("held"))
        new.write.parquet(f"{folder}/sweep-{sweep}")
        weights = spark.read.parquet(f"{folder}/sweep-{sweep}")
        change = weights.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("tokens"))).first()[0]
        weights = weights.drop("before")
        if change is None or change < TOLERANCE:
            break
    if kept_share is not None:
        return weights
    if repeat:
        grows = weights.agg(F.max(F.col("tokens") / F.col("weight"))).first()[0] or 0.0
        return weights.withColumn("weight", F.greatest("tokens", F.col("weight") * grows))
    fits = weights.agg(F.min(F.col("tokens") / F.col("weight"))).first()[0] or 0.0
    return weights.withColumn("weight", F.least("tokens", F.col("weight") * fits))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often each document stands in a mixture with tempered shares of sources, languages and topics."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mixed(spark, docs, repeat=True).select("doc_id", "source", "lang", *RESULTS)
