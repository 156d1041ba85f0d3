"""Prepares a text corpus for training: filter, deduplicate, decontaminate, encode.

``run(spark, folder)`` applies the stages in turn to ``<folder>/documents.parquet``. Each stage's
result is written to the shared folder and read back, so a lost executor or a failed stage
never costs the work of the stages before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metermart.llm.byte_bpe import ByteBpe
from metermart.llm.common import working_folder, written
from metermart.llm.decontaminate import find_leaks
from metermart.llm.exact_dedup import DigestIndex, without_duplicates
from metermart.llm.quality import score_quality
from metermart.llm.simhash import one_per_group

#: Documents that score lower are junk.
LEAST_QUALITY = 0.3
#: Column that numbers the rows, from the first stage to the last but one.
ROW = "_row"


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of poor quality, learnt from the labelled ones among them.

    Numbers the rows that stay: once written, it tells apart those whose identifier is null or repeated.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_quality(docs, docs, labels, output="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).drop("_quality").withColumn(
        ROW, F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every text."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return without_duplicates(docs, DigestIndex(spark, working_folder(spark, "digest-index"), buckets), row_col=ROW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near copies: fingerprints of three-word shingles, three bits apart."""
    return one_per_group(docs, shingle=3, max_bits=3, row_col=ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item, copied or edited."""
    found = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), output="_leaks")
    return found.where(F.size("_leaks") == 0).drop("_leaks")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and whether decoding them gives its text again."""
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.round_trip(F.col("text")).alias("b"))
    return encoded.select("doc_id", "lang", "source", "b.token_ids", F.size("b.token_ids").alias("n_tokens"),
                          (F.col("b.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("restores_text"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus made from ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name}")
    return docs
