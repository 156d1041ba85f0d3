"""Runnable corpus jobs: each applies one operator to a folder's ``documents`` table.

Every function takes the session and a folder of ``<table>.parquet`` datasets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metermart.llm import (byte_bpe, credentials, decontaminate, exact_dedup, fill_middle, language_id, ngram_lm,
                           quality, resampling, reshard, simhash, toxicity)
from metermart.llm.common import fold_of, text_of, working_folder, written


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in every document, with a digest of the plain ones."""
    found = credentials.scan_credentials(_documents(spark, folder))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = credentials.span_list(F.filter("spans", lambda s: s["kind"] != "linked"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(plain.cast("binary"), 256).alias("base_sha256"),
                        credentials.span_list(F.col("spans")).alias("spans"), count("linked"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids in the multilingual vocabulary of $TOKENIZER_DIR, and the decoded text, as digests."""
    bpe = byte_bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = _documents(spark, folder).select("doc_id", bpe.round_trip(F.col("text")).alias("b"))
    return encoded.select(
        "doc_id", F.size("b.token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("b.token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("b.decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a bigram model learnt from six sevenths of all documents."""
    docs, held_out = _documents(spark, folder), fold_of("doc_id", 7) == 2
    model = ngram_lm.LanguageModel(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("rated")).select(
        "doc_id", "held_out", "rated.n_tokens", "rated.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "rated.base_score", "rated.score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, from a new digest index over all documents."""
    index = exact_dedup.DigestIndex(spark, working_folder(spark, "digest-index"),
                                    int(spark.conf.get("spark.sql.shuffle.partitions")))
    return index.add(_documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest identifier of its near-duplicate group."""
    return simhash.near_duplicates(_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Moves documents that lie sharded by source into eight shards of near equal bytes.

    Sources differ widely in size, so the old shards do too; as few bytes as possible move. Sizes
    and checksums are those of the texts in the resulting files.
    """
    text = text_of("text")
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    old = F.pmod(F.xxhash64(F.coalesce("source", F.lit(""))), F.lit(8)).cast("int")
    docs = _documents(spark, folder).select("doc_id", "text", F.monotonically_increasing_id().alias("row"), old.alias("old_shard"))
    before, after = working_folder(spark, "old-shards"), working_folder(spark, "new-shards")
    docs.write.partitionBy("old_shard").parquet(before)
    table = spark.read.schema(docs.schema).parquet(before)
    sizes = written(table.select("row", "old_shard", size, F.col("_metadata.file_path").alias("file")), "document-sizes")
    plan = written(reshard.reshard(sizes, 8, order_by="row", file_col="file"), "shard-plan")
    files = reshard.rewrite_affected_files(table, plan, after)
    stored = reshard.table_after(table, files, after).select(
        "row", "doc_id", size, F.crc32(text.cast("binary")).alias("text_crc32"), "shard", "old_shard")
    return stored.join(plan.select("row", "slot"), "row").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from four fifths of the labelled documents."""
    docs, held_out = _documents(spark, folder), fold_of("doc_id", 5) == 0
    scored = quality.score_quality(docs.select("doc_id", "text"), docs.where(~held_out),
                                   spark.read.parquet(f"{folder}/labels.parquet"), output="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from the known languages of four fifths of the documents."""
    docs, held_out = _documents(spark, folder), fold_of("doc_id", 5) == 0
    found = language_id.identify_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("identified.language").alias("lang_pred"),
                        F.col("identified.share").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from two thirds of the labelled documents."""
    docs, held_out = _documents(spark, folder), fold_of("doc_id", 3) == 1
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), docs.where(~held_out),
                                     spark.read.parquet(f"{folder}/labels.parquet"), output="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds, copied or edited, and the best alignment score."""
    found = decontaminate.find_leaks(_documents(spark, folder).select("doc_id", "text"),
                                     spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"),
                        F.array_sort("leaks.item_id").alias("item_ids"),
                        F.coalesce(F.array_max("leaks.score"), F.lit(0.0)).alias("best_score"))


def middle_rearrangement(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut into prefix, middle and suffix, with digests of the new and the restored text."""
    cut = fill_middle.fill_in_middle(_documents(spark, folder).select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                      digest(F.col("fim.output")).alias("output_sha256"),
                      digest(fill_middle.restored(F.col("fim.output"), F.col("fim.form"))).alias("restored_sha256"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Which quarter of the documents to draw so that they resemble the benchmark's texts, and every document's score."""
    return resampling.resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
