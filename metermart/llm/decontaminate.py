"""Finds test items that leaked into training documents, copied or edited.

Every item is a sequence of words; in scripts without spaces each character is one. Its rarest word
triples, as counted over all documents, seed the search: a document that holds one is aligned with
the item around that place (Smith-Waterman over words), so that changed, added or dropped words
lower the score without hiding the copy. Items too short for a triple are searched as they are.
Items are taken in blocks of bounded size, so any number of them can be searched.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.llm.common import text_of
from metermart.llm.words import ONLY_WORDS, batches, split_words

GRAM = 3
#: Of so many neighbouring triples the rarest is a seed, and so are those up to RARE times as frequent:
#: where a document has a full copy of an item, its triples are hardly rarer than those of an edited one.
SEED_RUN, RARE = 4, 10
#: Triples that more items share, such as the words of a common question, seed only items without others.
SHARED_BY = 20
#: Words of all items in a block, which is what a broadcast holds.
BLOCK_WORDS = 1_000_000
MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass
class ItemBlock:
    """Some test items as numbered words, with the word triples to look for."""

    ids: list
    words: list[np.ndarray]
    vocabulary: dict[bytes, int]
    grams: np.ndarray  # sorted
    places: list[list[tuple[int, int]]] | None = None  # per gram: item and position

    def short_items(self, size: int) -> dict[int, list[int]]:
        """The items of just ``size`` words, by their key."""
        found = defaultdict(list)
        for item, words in enumerate(self.words):
            if len(words) == size:
                found[int(_gram_keys(words, len(self.vocabulary), size)[0])].append(item)
        return found


#: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
_WITHOUT_SPACES = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def _words(text: bytes) -> list[bytes]:
    if not text.isascii():
        text = _WITHOUT_SPACES.sub(r" \1 ", text.decode("utf-8", "replace").lower()).encode()
    return split_words(text, ONLY_WORDS)


def _gram_keys(numbers: np.ndarray, vocabulary: int, size: int = GRAM) -> np.ndarray:
    """One number for every ``size`` neighbouring words; -1 where a word is not in the vocabulary."""
    if len(numbers) < size:
        return np.zeros(0, np.int64)
    parts = [numbers[i:len(numbers) - size + 1 + i] for i in range(size)]
    keys = parts[0]
    for part in parts[1:]:
        keys = keys * vocabulary + part
    return np.where(np.minimum.reduce(parts) < 0, -1, keys)


def item_blocks(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[ItemBlock]:
    """The items in blocks of about BLOCK_WORDS words. Items without a word are left out."""
    ids, words, vocabulary, held = [], [], {}, 0

    def block() -> ItemBlock:
        keys = [_gram_keys(w, len(vocabulary)) for w in words]
        return ItemBlock(ids, words, vocabulary, np.unique(np.concatenate(keys)))

    for row in items.select(id_col, text_of(text_col).cast("binary").alias("text")).toLocalIterator():
        item = _words(bytes(row["text"]))
        if not item:
            continue
        ids.append(row[id_col])
        words.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in item], np.int64))
        held += len(item)
        if held >= BLOCK_WORDS:
            yield block()
            ids, words, vocabulary, held = [], [], {}, 0
    if ids:
        yield block()


def _found_grams(held: list[bytes], block: ItemBlock) -> tuple[np.ndarray, ...]:
    """The texts' numbered words laid end to end with a gap between texts, text starts, and the triples found."""
    numbers, starts = [], []
    for text in held:
        starts.append(len(numbers))
        numbers.extend(map(block.vocabulary.get, _words(text), repeat(-1)))
        numbers.append(-1)
    numbers = np.array(numbers, np.int64)
    keys = _gram_keys(numbers, len(block.vocabulary))
    at = np.flatnonzero((keys >= 0) & (len(block.grams) > 0))
    gram = np.minimum(np.searchsorted(block.grams, keys[at]), len(block.grams) - 1)
    hit = block.grams[gram] == keys[at]
    return numbers, np.array(starts), at[hit], gram[hit]


def gram_counts(docs: DataFrame, block: ItemBlock, text_col: str) -> np.ndarray:
    """How often each of the block's triples occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def count(arrived):
        total = np.zeros(len(shared.value.grams), np.int64)
        for batch in arrived:
            for held in batches(batch.column(0)):
                total += np.bincount(_found_grams(held, shared.value)[3], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["gram", "n"])

    counts = np.zeros(len(block.grams), np.int64)
    found = docs.select(text_of(text_col).cast("binary")).mapInArrow(count, "gram long, n long")
    for row in found.groupBy("gram").agg(F.sum("n").alias("n")).collect():  # at most the block's triples
        counts[row["gram"]] = row["n"]
    return counts


def with_seeds(block: ItemBlock, counts: np.ndarray) -> ItemBlock:
    """Keeps each item's seeds: the triples that occur in the documents and are rare among their neighbours."""
    grams = [np.searchsorted(block.grams, _gram_keys(words, len(block.vocabulary))) for words in block.words]
    holders = np.bincount(np.concatenate([np.unique(gram) for gram in grams]), minlength=len(counts))
    places = defaultdict(list)
    for item, gram in enumerate(grams):
        chosen = set()
        for start in range(max(1, len(gram) - SEED_RUN + 1)):
            found = counts[gram[start:start + SEED_RUN]]
            # A triple that no document holds was broken by an edit, wherever the item was copied.
            if found.any():
                chosen.update((start + np.flatnonzero((found > 0) & (found <= RARE * found[found > 0].min()))).tolist())
        own = {position for position in chosen if holders[gram[position]] <= SHARED_BY}
        for position in sorted(own or chosen):
            places[int(gram[position])].append((item, position))
    seeds = np.array(sorted(places), np.int64)
    return ItemBlock(block.ids, block.words, block.vocabulary, block.grams[seeds], [places[g] for g in seeds])


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of the best local alignment, as a share of the score of a full copy."""
    row = np.zeros(len(passage) + 1)
    place = np.arange(len(passage) + 1)
    best = 0.0
    for word in item:
        reached = np.zeros(len(row))
        reached[1:] = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        np.maximum(reached, 0, out=reached)
        # Gaps along the passage: the best earlier cell, less a gap for each step from there.
        row = np.maximum.accumulate(reached - GAP * place) + GAP * place
        best = max(best, row.max())
    return float(best / (MATCH * len(item)))


def leaks_in(held: list[bytes], block: ItemBlock, least: float) -> list[list[dict]]:
    """For each text the items whose alignment scores at least ``least``, with the best score of each."""
    numbers, starts, at, gram = _found_grams(held, block)
    found: list[list[dict]] = [[] for _ in held]
    tried: dict[tuple[int, int], tuple[int, float]] = {}
    for place, seed in zip(at.tolist(), gram.tolist()):
        text = int(np.searchsorted(starts, place, side="right")) - 1
        end_of_text = starts[text + 1] if text + 1 < len(starts) else len(numbers)
        for item, position in block.places[seed]:
            words = block.words[item]
            covered, best = tried.get((text, item), (-1, 0.0))
            if best == 1 or place < covered:
                continue  # this place was in the passage aligned last
            slack = len(words) // 4 + 2
            low = max(starts[text], place - position - slack)
            high = min(end_of_text, place - position + len(words) + slack)
            score = alignment_score(words, numbers[low:high])
            tried[text, item] = (place - position + len(words), max(best, score))
    for size in range(1, GRAM):
        if short := block.short_items(size):
            keys = _gram_keys(numbers, len(block.vocabulary), size)
            at = np.flatnonzero(np.isin(keys, list(short)))
            texts = np.searchsorted(starts, at, side="right") - 1
            for text, key in set(zip(texts.tolist(), keys[at].tolist())):
                tried.update({(text, item): (0, 1.0) for item in short[key]})
    for (text, item), (_, best) in tried.items():
        if best >= least:
            found[text].append({"item_id": block.ids[item], "score": best})
    return found


def find_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", output: str = "leaks",
               least: float = 0.5) -> DataFrame:
    """Adds ``output``: the test items found in each whole text, an array of (item_id, score).

    ``items`` has item_id (a whole number) and text. The score is 1 for a full copy; ``least``
    is the smallest reported. Items of one or two words are found only unchanged. Null and empty
    texts hold no item, and null items are in no text.
    """
    leaks = F.array().cast("array<struct<item_id:bigint,score:double>>")
    for block in item_blocks(items):
        seeds = docs.sparkSession.sparkContext.broadcast(with_seeds(block, gram_counts(docs, block, text_col)))
        leaks = F.concat(leaks, _leaks_column(F.col(text_col), seeds, least))
    return docs.withColumn(output, leaks)


def _leaks_column(text: Column, seeds, least: float) -> Column:
    @F.arrow_udf("array<struct<item_id:bigint,score:double>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [leaks for held in batches(texts) for leaks in leaks_in(held, seeds.value, least)]
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())])))

    return find(text.cast("binary"))
