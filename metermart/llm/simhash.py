"""Near-duplicate documents by SimHash fingerprints and an inverted index over their bytes.

Two 64-bit fingerprints at most three bits apart agree in at least five of their eight bytes.
Equal fingerprints are first reduced to one; the index then lists fingerprints by groups of
byte positions chosen so that any five shared bytes hold a whole group. Pairs that meet in a
list have their shared bytes counted, those below the guaranteed five go, and the rest is
verified bit by bit.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.llm.common import join_groups, numbered, written
from metermart.llm.components import connected_components
from metermart.llm.words import split_words

#: Up to this many fingerprints three-byte lists stay short; beyond it five-byte lists do.
SHORT_KEY_LIMIT = 1 << 26


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = split_words(text)
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:i + count] for i in range(shingle)))) if len(words) >= shingle else [
        b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 65_536):
        ones += np.unpackbits(hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * ones > count).view(np.uint64)[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed long; a null text is an empty one."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return of(text.cast("binary"))


def byte_groups(size: int) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any five of the eight positions hold a whole group.

    For size 3: of any five positions at least three lie in the same half.
    """
    if size == 3:
        return [g for half in (range(4), range(4, 8)) for g in combinations(half, 3)]
    if size == 5:
        return list(combinations(range(8), 5))
    raise ValueError("groups have three or five bytes")


def _signed(bits: int) -> int:
    """64 bits as the signed long that Spark holds them in."""
    return bits - (1 << 64) if bits >> 63 else bits


def linked_fingerprints(prints: DataFrame, max_bits: int, key_bytes: int) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct longs in ``fp`` that differ in 1 to ``max_bits`` (at most 3) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte index finds pairs up to three bits apart")
    masks = [_signed(sum(0xFF << (8 * i) for i in group)) for group in byte_groups(key_bytes)]
    lists = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks]))
                          .alias("positions", "shared"))
    apart = F.col("a").bitwiseXOR(F.col("b"))
    same_bytes = sum((apart.bitwiseAND(F.lit(_signed(0xFF << (8 * i)))) == 0).cast("int") for i in range(8))
    return (lists.withColumnRenamed("fp", "a").join(lists.withColumnRenamed("fp", "b"), ["positions", "shared"])
            .where((F.col("a") < F.col("b")) & (same_bytes >= 8 - max_bits) & (F.bit_count(apart) <= max_bits))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: id_col, fp (long) and component_id, the smallest
    identifier of the group. Texts without words share fingerprint zero and are linked like any
    others; so are rows that repeat an identifier. Other columns of ``docs`` are not read.
    """
    rows = written(docs.select(F.col(id_col).alias("doc_id"),
                               fingerprint_column(F.col(text_col), shingle).alias("fp")), "fingerprints")
    prints = written(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
                     "distinct-fingerprints")
    key_bytes = 3 if prints.count() <= SHORT_KEY_LIMIT else 5
    roots = connected_components(linked_fingerprints(prints, max_bits, key_bytes))
    groups = prints.join(roots, prints.fp == roots.node, "left").select(
        "fp", "first_id", "copies", F.coalesce("root", "fp").alias("root"))
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = written(groups.join(firsts, "root").select("fp", "copies", "component_id"), "groups")
    return join_groups(rows, groups, "fp", "copies", rows.count()).select(
        F.col("doc_id").alias(id_col), "fp", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                  max_bits: int = 3, row_col: str | None = None) -> DataFrame:
    """The rows of ``docs``, all columns, without near duplicates: of each group the smallest identifier stays.

    Null is the largest identifier, and of several rows that repeat one the first stays. Rows are
    told apart by ``row_col``, a stored column with another number on each row; without it they
    are numbered and written first. The dropped numbers grow with the documents, so they are
    joined by a shuffle at any size.
    """
    rows, key = (docs, row_col) if row_col else (numbered(docs, "_row"), "_row")
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(key).alias("row"))
    groups = near_duplicates(rows.select(place.alias("_place"), F.col(text_col).alias("text")), "_place", "text",
                             shingle, max_bits)
    dropped = groups.where(F.col("_place.row") != F.col("component_id.row")).select(F.col("_place.row").alias(key))
    return rows.join(dropped.hint("merge"), key, "left_anti").select(docs.columns)
