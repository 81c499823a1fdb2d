"""From raw documents to training tokens: filter, deduplicate, pseudonymise, mix and encode.

Each stage takes the documents the stage before kept and writes its own result
as Parquet, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.byte_pairs import RANKS_FILE, decoded, encoded
from marketframe.llm.mixing import mixed
from marketframe.llm.near_duplicates import deduplicated
from marketframe.llm.pseudonyms import pseudonym_key, pseudonymised
from marketframe.llm.toxicity import fit_toxicity, without_toxic
from marketframe.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model fitted on the labels table finds toxic."""
    return without_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return deduplicated(spark, docs).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return (pseudonymised(docs, pseudonym_key(spark))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, languages and topics, so that large ones dominate less."""
    copies = F.explode(F.sequence(F.lit(1), F.col("mix_copies")))
    return mixed(spark, docs, repeat=True).withColumn("mix_copies", copies).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the digest of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return (decoded(spark, encoded(spark, docs, ranks), ranks)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("data", 256).alias("decoded_sha256")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written below the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
