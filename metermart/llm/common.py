"""Helpers shared by the corpus operators: working tables, text normalisation, joins on skewed keys."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: At most this many groups can each hold more than 1/HEAVY_GROUPS of all rows.
HEAVY_GROUPS = 10_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def working_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which every executor can read."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to a new shared folder and reads it back.

    Later steps then start from files: a lost executor costs no recomputation of the lineage.
    """
    path = working_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` with a number of its own for each row in ``column``, written so that it is the same at every use."""
    return written(docs.withColumn(column, F.monotonically_increasing_id()), "numbered-rows")


def text_of(column: str) -> Column:
    """The text, null counting as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else. ``lower`` does just that on texts of single-byte characters."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def fold_of(id_column: str, folds: int) -> Column:
    """The crc32 of the identifier's decimal text, modulo ``folds``; a null identifier counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Joins every row to its group, when one group may hold a large share of the ``total`` rows.

    ``groups`` has one row per ``key`` with the group's row count in ``size``. Groups with more
    than total/HEAVY_GROUPS rows number fewer than HEAVY_GROUPS whatever the input, so they are
    broadcast; all others are small enough for the tasks of a shuffled join.
    """
    is_heavy = F.col(size) > total / HEAVY_GROUPS
    heavy = F.broadcast(groups.where(is_heavy))
    rest = rows.join(F.broadcast(groups.where(is_heavy).select(key)), key, "left_anti")
    return rows.join(heavy, key).unionByName(rest.join(groups.where(~is_heavy), key))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, values=(0, 1),
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[bytes], list[int]]:
    """Texts of at most ``per_class`` of the ``docs`` with each label in ``values``, for fitting on the driver.

    Labels come as their position in ``values``. The choice follows the identifiers' hashes, so
    it is repeatable and independent of storage order. Rows with another or a null label are
    ignored; a document labelled twice counts once per value.
    """
    marked = labels.where(F.col(label_col).isin(*values)).select(id_col, F.col(label_col).alias("label")).distinct()
    if labels is not docs:
        marked = written(marked.join(docs.select(id_col), id_col, "left_semi"), "labels")
    # A sorted limit takes each task's own first rows only, however many rows have one label.
    chosen = [marked.where(F.col("label") == value).orderBy(F.xxhash64(id_col), id_col).limit(per_class)
              .select(id_col, F.lit(number).alias("label")) for number, value in enumerate(values)]
    picked = F.broadcast(reduce(DataFrame.unionByName, chosen))  # per_class rows a label at most
    found = docs.select(id_col, text_of(text_col).cast("binary").alias("text")).join(picked, id_col)
    rows = found.orderBy(id_col, "label").limit(per_class * len(values)).collect()
    return [bytes(r["text"]) for r in rows], [r["label"] for r in rows]


class Adam:
    """Adaptive gradient steps for a list of numpy arrays, changed in place."""

    def __init__(self, arrays: list, rate: float):
        self.arrays, self.rate, self.step_nr = arrays, rate, 0
        self.means = [0 * a for a in arrays]
        self.squares = [0 * a for a in arrays]

    def step(self, gradients: list) -> None:
        self.step_nr += 1
        for array, gradient, mean, square in zip(self.arrays, gradients, self.means, self.squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            array -= (self.rate * (mean / (1 - 0.9 ** self.step_nr))
                      / ((square / (1 - 0.99 ** self.step_nr)) ** 0.5 + 1e-8))
