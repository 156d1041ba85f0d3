"""Draws the documents that look most like a target text collection, with some chance for all others.

Texts are compared by runs of neighbouring words, hashed into a fixed number of buckets: how much
more often the target uses a bucket is the gain of its runs, and the mean gain is a document's
weight. Noise from the identifier turns the highest weights into a repeatable random draw.

The hash is a CRC-32 of every run at once. CRCs are linear, so each byte adds (by exclusive or) a
value that depends only on the byte and its distance from the run's end, and a length adds another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metermart.llm.common import written
from metermart.llm.words import ONLY_WORDS, batches, split_words

#: Bytes of a run that are hashed at once; longer ones are folded block by block.
BLOCK = 64
#: Bytes of text, and words of one text, that a task hashes at a time.
BYTES_AT_ONCE, WORDS_AT_ONCE = 1_000_000, 200_000
_ONES = 0xFFFFFFFF


def _position_table() -> np.ndarray:
    """What a byte adds to the checksum of a run from each place, counted from 1 for the last byte; 0 adds nothing."""
    table = np.zeros((BLOCK + 1, 256), np.uint32)
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ 0xEDB88320, value >> 1)
    table[1] = value
    for place in range(2, BLOCK + 1):
        table[place] = (table[place - 1] >> 8) ^ value[table[place - 1] & 255]
    return table


_TABLE = _position_table()
#: What the initial value of all ones has become after so many bytes.
_LENGTHS = np.array([_ONES] + [0] * BLOCK, np.uint32)
for _n in range(BLOCK):
    _LENGTHS[_n + 1] = (_LENGTHS[_n] >> 8) ^ _TABLE[1][_LENGTHS[_n] & 255]


def long_checksum(text: bytes) -> int:
    """The CRC-32 of a text of any length: each block moves the value so far on by its length and adds its own bytes."""
    first = (len(text) - 1) % BLOCK + 1
    far = [_TABLE[BLOCK - i].tolist() for i in range(4)]
    places = np.arange(BLOCK, 0, -1)
    state = int(np.bitwise_xor.reduce(_TABLE[places[-first:], np.frombuffer(text, np.uint8, first)])) ^ int(_LENGTHS[first])
    for low in range(first, len(text), BYTES_AT_ONCE // BLOCK * BLOCK):
        some = np.frombuffer(text, np.uint8, min(len(text) - low, BYTES_AT_ONCE // BLOCK * BLOCK), low).reshape(-1, BLOCK)
        for added in np.bitwise_xor.reduce(_TABLE[places, some], axis=1).tolist():
            state = (far[0][state & 255] ^ far[1][state >> 8 & 255] ^ far[2][state >> 16 & 255] ^ far[3][state >> 24]) ^ added
    return state ^ _ONES


def run_checksums(words: list[bytes], longest: int) -> list[np.ndarray]:
    """The CRC-32 of every run of 1, 2, ... ``longest`` neighbouring words, joined by a space; one array per length."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    near = words if sizes.max() <= BLOCK else [word[-BLOCK:] for word in words]  # runs with a longer word are long
    text = np.frombuffer(b" ".join(near) + b" ", np.uint8)
    steps = np.minimum(sizes, BLOCK) + 1
    starts = np.cumsum(steps) - steps
    here = np.arange(len(text), dtype=np.int32)
    added, found = [], []
    for more in range(min(longest, len(words))):
        n = len(words) - more
        # Bytes of the run's first word, and the space after it, add by their distance from the run's last byte.
        ends = np.repeat((starts[more:] + steps[more:] - 1).astype(np.int32), steps[:n])
        places = np.minimum(ends - here[:len(ends)], BLOCK)
        added.append(np.bitwise_xor.reduceat(_TABLE.ravel()[(places << 8) + text[:len(ends)]], starts[:n]))
        value = np.bitwise_xor.reduce([added[more - i][i:i + n] for i in range(more + 1)], axis=0)
        length = sum(sizes[i:i + n] for i in range(more + 1)) + more
        value ^= _LENGTHS[np.minimum(length, BLOCK)] ^ np.uint32(_ONES)
        for i in np.flatnonzero(length > BLOCK).tolist():
            value[i] = long_checksum(b" ".join(words[i:i + more + 1]))
        found.append(value)
    return found


def run_buckets(texts: list[bytes], buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and for every run of up to ``longest`` words its text's number and its bucket."""
    words = [split_words(text, ONLY_WORDS) for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = [word for some in words for word in some]
    owner = np.repeat(np.arange(len(texts)), counts)
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low in range(0, len(flat), WORDS_AT_ONCE):
        for more, value in enumerate(run_checksums(flat[low:low + WORDS_AT_ONCE + longest - 1], longest)):
            value = value[:WORDS_AT_ONCE]
            first = owner[low:low + len(value)]
            inside = first == owner[low + more:low + more + len(value)]
            owners.append(first[inside])
            found.append((value[inside] % np.uint32(buckets)).astype(np.int64))
    return counts, np.concatenate(owners), np.concatenate(found)


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many word runs of all ``texts`` fall into each bucket. One row per bucket reaches the driver."""
    def count(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in arrived:
            for held in batches(batch.column(0), BYTES_AT_ONCE):
                total += np.bincount(run_buckets(held, buckets, longest)[2], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed frequencies in the target and in the corpus, rounded down."""
    all_of_corpus, all_of_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log(float((t + 1) * all_of_corpus) / float((s + 1) * all_of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(text: Column, gains: np.ndarray, longest: int) -> Column:
    """A struct of n_words, n_features and weight, the mean gain of a text's word runs, rounded down."""
    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def of(texts: pa.Array) -> pa.Array:
        parts = []
        for held in batches(texts, BYTES_AT_ONCE):
            n_words, owners, found = run_buckets(held, len(gains), longest)
            n = np.bincount(owners, minlength=len(held))
            total = np.bincount(owners, gains[found], len(held)).astype(np.int64)
            parts.append((n_words, n, total // np.maximum(n, 1)))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return of(text.cast("binary"))


def with_places(rows: DataFrame, *order: Column) -> DataFrame:
    """Adds ``place``, 1 for the first row in ``order``. Rows are sorted in parallel and counted by partition."""
    part, inside = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    laid = written(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    sizes = laid.groupBy(part.alias("_part")).agg(F.count("*").alias("n"))  # one row per partition of the sort
    before = sizes.select("_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("_before"))
    return laid.withColumn("_part", part).join(F.broadcast(before), "_part").withColumn(
        "place", F.col("_before") + inside + 1).drop("_part", "_at", "_before")


def resample(docs: DataFrame, target: DataFrame, share: int = 25, id_col: str = "doc_id", text_col: str = "text",
             buckets: int = 10_000, longest: int = 2, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draws ``share`` percent of the documents with at least ``least_words`` words, rounded down.

    Returns one row per row of ``docs``: id_col, n_features (its word runs), weight, score and rank,
    1 for the highest score and null for documents that are not drawn; ties go to the smaller
    identifier, null being the largest. Null, empty and wordless texts have weight 0. ``target`` is
    a table with ``text_col``; it may be empty. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, text_col, buckets, longest))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
                                      .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = docs.select(F.col(id_col).alias("id"), weigh(F.col(text_col), gains, longest).alias("w"), noise.alias("noise")).select(
        "id", "w.n_features", "w.weight", (F.col("w.weight") + F.col("noise")).alias("score"),
        (F.col("w.n_words") >= least_words).alias("eligible"))
    # Stored, because a sort reads its rows twice.
    placed = with_places(written(scored, "scores"), F.desc("eligible"), F.desc("score"), F.asc_nulls_last("id"))
    draw = placed.where("eligible").count() * share // 100
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("place") <= draw, F.col("place")).alias("rank"))
