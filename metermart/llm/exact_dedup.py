"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A load of documents is reduced to
one row per digest, anti-joined with the index bucket by bucket, and the digests not seen before
are appended. Texts never move: only 32-byte digests are shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metermart.llm.common import ascii_lower, join_groups, numbered, text_of, written


class DigestIndex:
    """The digests of all texts loaded so far, each with the document that was kept.

    ``location`` is the table's folder; opening the same folder again, with the same number of
    ``buckets``, continues the index. Size the buckets so that one fits a task: a digest takes
    about 50 bytes.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 200):
        self.spark = spark
        self.buckets = buckets
        self.table = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{location}'")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            row_col: str | None = None) -> DataFrame:
        """Indexes the texts not seen before and returns one decision per row of ``docs``.

        Texts are equal when identical after lower-casing A-Z; a null text is an empty one. Of
        the rows of a new text the one with the largest identifier stays (null the smallest,
        and one of several rows that repeat it); every row of a text that an earlier load
        brought is dropped, except the kept document itself when its load is repeated.

        Returns id_col, keep_id, group_size (rows of this load with the text), kept and digest,
        and ``row_col`` if given: a stored column with another number on each row.
        Other columns of ``docs`` are not read.
        """
        rows = written(docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.unhex(F.sha2(ascii_lower(text_of(text_col)).cast("binary"), 256)).alias("digest"),
            (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row")), "text-digests")
        texts = rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"),
                                           F.count("*").alias("group_size"))
        texts = written(texts.select("digest", "group_size", F.col("last.doc_id").alias("last_id"),
                                     F.col("last.row").alias("last_row")), "distinct-digests")
        (texts.join(self.entries().hint("merge"), "digest", "left_anti")
         .select("digest", F.col("last_id").alias("keep_id"))
         .repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.insertInto(self.table))
        groups = texts.join(self.entries().hint("merge"), "digest")
        kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == F.col("last_row"))
        return join_groups(rows, groups, "digest", "group_size", rows.count()).select(
            F.col("doc_id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "digest",
            *([F.col("row").alias(row_col)] if row_col else []))


def without_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text",
                       row_col: str | None = None) -> DataFrame:
    """The rows of ``docs``, all columns, that ``index`` keeps when it adds them.

    Rows are told apart by ``row_col``, a stored column with another number on each row, since
    identifiers can be null or repeated. Without it the rows are numbered and written first. The
    dropped numbers grow with the documents, so they are joined by a shuffle at any size.
    """
    rows, key = (docs, row_col) if row_col else (numbered(docs, "_row"), "_row")
    dropped = index.add(rows, id_col, text_col, key).where("not kept").select(key)
    return rows.join(dropped.hint("merge"), key, "left_anti").select(docs.columns)
