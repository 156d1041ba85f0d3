"""A bigram language model held as an Elias-Fano trie, built and queried in parallel.

Words are numbered in the order of their 64-bit hashes and dealt to shards by the hash's leading
bits, and a word's number starts with its shard's. A shard holds two levels: its words (hashes, counts, quantised back-off weights and a
monotone pointer to each word's successors), and the successors of all its words with their
quantised probabilities. Successors are stored relative to the context before, which makes the
whole level one rising sequence: a pair is found by a single successor search.

A pair's probability is its discounted share plus the back-off weight times the word's add-one
probability. Pairs seen less than ``min_pairs`` times are not stored; their share goes to the
back-off weight, so that probabilities still sum to one.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.llm.common import text_of, working_folder, written
from metermart.llm.elias_fano import EliasFano
from metermart.llm.words import WordTable, batches, split_words

#: The end of a text, also the context of the next one's first word. No word holds a space.
END = b" "
DISCOUNT = 0.75
SHARD_WORDS = 500_000
#: A shard has about as many stored pairs as this at most, so that one task can hold them.
SHARD_TOKENS = 5_000_000
#: Quantised logarithms run from 0 down to this power of ten in 255 steps.
LOWEST_LOG = -12.0
#: Shards that a worker keeps mapped; each takes up to 15 of the files that a process may map.
OPEN_SHARDS = 1000
#: This many tokens, or the tokens of this many distinct words, are looked up at a time. Each
#: lookup visits every shard, so the more it asks for, the less the number of shards matters.
MOST_TOKENS = 1_000_000
MOST_WORDS = 200_000
#: Of these, the words of this many bytes of text are held as objects at a time, and the pairs are
#: searched this many at a time, in stored order: a shard is then still visited once.
WORD_BYTES = 500_000
MOST_PAIRS = 100_000


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _stream(held: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts, each text closed by END, and the number of tokens of each."""
    words, lengths = [], []
    for text in held:
        own = split_words(text)
        words += own
        words.append(END)
        lengths.append(len(own) + 1)
    return words, np.array(lengths)


def _numbered(texts, table: WordTable):
    """The numbers in ``table`` of all tokens and each text's length, many texts at a time; the last token is an END."""
    waiting, tokens = [], 0
    for held in batches(texts, WORD_BYTES):
        words, lengths = _stream(held)
        waiting.append((table.number(words), lengths))
        tokens += len(words)
        del words
        if tokens >= MOST_TOKENS or table.is_full():
            yield tuple(np.concatenate(c) for c in zip(*waiting))
            table.make_room()
            waiting, tokens = [], 0
    if waiting:
        yield tuple(np.concatenate(c) for c in zip(*waiting))


def _quantised(values: np.ndarray) -> np.ndarray:
    logs = np.log10(np.maximum(values, 10 ** LOWEST_LOG))
    return np.round(logs / LOWEST_LOG * 255).astype(np.uint8)


_LEVELS = 10.0 ** (np.arange(256) / 255 * LOWEST_LOG)


def _save(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Each array as a file of its own; a repeated task replaces whole files only."""
    os.makedirs(folder, exist_ok=True)
    for part, array in arrays.items():
        unfinished = f"{folder}/{uuid.uuid4().hex}.tmp"
        with open(unfinished, "wb") as file:
            np.save(file, array)
        os.replace(unfinished, f"{folder}/{name}-{part}.npy")


def _load(folder: str, name: str, parts) -> dict[str, np.ndarray]:
    return {part: np.asarray(np.load(f"{folder}/{name}-{part}.npy", mmap_mode="r")) for part in parts}


def _load_sequence(folder: str, name: str) -> EliasFano:
    return EliasFano.stored(_load(folder, name, ("shape", "low", "high", "ones", "zeros")))


def _place_bits(sizes: tuple[int, ...]) -> int:
    """A word's number is its shard's number followed by this many bits for its place there."""
    return max(sizes).bit_length()


def _by_shard(shards: np.ndarray):
    """Each shard that occurs, with the positions of its entries; one sort, however many shards there are."""
    order = np.argsort(shards, kind="stable")
    found, first = np.unique(shards[order], return_index=True)
    return zip(found.tolist(), np.split(order, first[1:]))


class Trie:
    """The memory-mapped shards in ``folder``. ``sizes`` has the number of words of each.

    A shard is mapped when it is first needed, and the one unused for longest makes room.
    """

    def __init__(self, folder: str, sizes: tuple[int, ...], with_pairs: bool):
        self.folder, self.sizes, self.with_pairs = folder, sizes, with_pairs
        self.bits = (len(sizes) - 1).bit_length()
        self.place_bits = _place_bits(sizes)
        self.words = lru_cache(OPEN_SHARDS)(self._words)
        self.pairs = lru_cache(OPEN_SHARDS)(self._pairs)

    def _words(self, shard: int) -> tuple[EliasFano, np.ndarray]:
        folder = f"{self.folder}/{shard}"
        return _load_sequence(folder, "hashes"), _load(folder, "words", ["count"])["count"]

    def _pairs(self, shard: int) -> tuple:
        folder = f"{self.folder}/{shard}"
        return (_load_sequence(folder, "pointers"), _load_sequence(folder, "successors"),
                *_load(folder, "pairs", ("backoff", "share")).values())

    def describe(self, words: list[bytes]) -> np.ndarray:
        """Per word: number (-1 if unknown), count, back-off weight, and first, end and base of its successors."""
        hashes = _hashes(words)
        shard = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        # Within a shard the leading bits are the same; the rest fits a signed number.
        rest = (hashes & np.uint64((1 << (64 - self.bits)) - 1)).astype(np.int64)
        rows = np.tile(np.array([-1.0, 0, 1, 0, 0, 0]), (len(words), 1))
        for i, own in _by_shard(shard):
            if not self.sizes[i]:
                continue
            sequence, counts = self.words(i)
            place = np.minimum(sequence.successor(rest[own]), sequence.size - 1)
            hit = sequence.get(place) == rest[own]
            own, place = own[hit], place[hit]
            rows[own, 0], rows[own, 1] = place + (i << self.place_bits), counts[place]
            if self.with_pairs:
                pointers, successors, backoff, _ = self.pairs(i)
                rows[own, 2] = _LEVELS[backoff[place]]
                first = rows[own, 3] = pointers.get(place)
                rows[own, 4] = pointers.get(place + 1)
                if successors.size:
                    rows[own, 5] = np.where(first > 0, successors.get(np.maximum(first - 1, 0).astype(np.int64)), 0)
        return rows

    def shares(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The discounted share of each pair, from the described context and the word's number; 0 if not stored."""
        found = np.zeros(len(word))
        ask = np.flatnonzero((context[:, 4] > context[:, 3]) & (word >= 0))
        for i, own in _by_shard(context[ask, 0].astype(np.int64) >> self.place_bits):
            own = ask[own]
            _, successors, _, share = self.pairs(i)
            value = (context[own, 5] + word[own] + 1).astype(np.int64)
            place = successors.successor(value)
            inside = np.flatnonzero((place >= context[own, 3]) & (place < context[own, 4]))
            hit = inside[successors.get(place[inside]) == value[inside]]
            found[own[hit]] = _LEVELS[share[place[hit]]]
        return found

    def shares_of(self, known: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The discounted share of each pair of rows of ``known``. Equal pairs are looked up once, in stored order."""
        numbers = known[:, 0].astype(np.int64)
        pairs = numbers[context] << 32
        pairs |= numbers[word] & 0xFFFFFFFF
        order = np.argsort(pairs)
        pairs = pairs[order]
        fresh = np.append(True, pairs[1:] != pairs[:-1])
        del pairs
        asked = order[fresh]
        shares = np.empty(len(asked))
        for i in range(0, len(asked), MOST_PAIRS):
            part = asked[i:i + MOST_PAIRS]
            shares[i:i + MOST_PAIRS] = self.shares(known[context[part]], numbers[word[part]])
        found = np.empty(len(word))
        found[order] = shares[np.cumsum(fresh) - 1]
        return found


_tries: list[tuple[tuple, Trie]] = []


def _trie(*key) -> Trie:
    """This worker's view of the shards it last used."""
    if not _tries or _tries[0][0] != key:
        _tries[:] = [(key, Trie(*key))]
    return _tries[0][1]


def _count_words(arrived):
    for batch in arrived:
        for held in batches(batch.column(0), 6_000_000):
            words, _ = _stream(held)
            numbers, hashes = WordTable(_hashes).rows(words)
            counts = np.bincount(numbers)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[:len(counts)].view(np.int64)), pa.array(counts)],
                                             ["hash", "n"])


def _store_words(folder: str, bits: int, rows: pa.Table) -> pa.Table:
    hashes = rows["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    rest = hashes[order] & np.uint64((1 << (64 - bits)) - 1)
    shard = rows["shard"][0].as_py()
    _save(f"{folder}/{shard}", "hashes", EliasFano.of(rest).arrays())
    _save(f"{folder}/{shard}", "words", {"count": rows["n"].to_numpy()[order]})
    return pa.table({"shard": [shard], "words": [len(order)]}, pa.schema([("shard", pa.int32()), ("words", pa.int64())]))


def _count_pairs(folder: str, sizes: tuple[int, ...], min_pairs: int, arrived):
    trie = _trie(folder, sizes, False)
    table = WordTable(lambda words: trie.describe(words)[:, :2].astype(np.int64), MOST_WORDS)
    for batch in arrived:
        table.make_room()
        for numbers, _ in _numbered(batch.column(0), table):
            word, count = table.described()[numbers].T
            context, context_count = np.roll(word, 1), np.roll(count, 1)
            # A pair is as frequent as its rarer word at most.
            often = (count >= min_pairs) & (context_count >= min_pairs)
            pairs, n = np.unique(context[often].astype(np.uint64) << np.uint64(32) | word[often].astype(np.uint64),
                                 return_counts=True)
            counted = pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])
            yield from (counted.slice(i, 500_000) for i in range(0, len(pairs), 500_000))


def _store_pairs(folder: str, sizes: tuple[int, ...], rows: pa.Table) -> pa.Table:
    shard = rows["shard"][0].as_py()
    size, first_word = sizes[shard], shard << _place_bits(sizes)
    counts = _load(f"{folder}/{shard}", "words", ["count"])["count"]
    real = rows["n"].to_numpy() > 0
    pairs, n = rows["pair"].to_numpy()[real].view(np.uint64), rows["n"].to_numpy()[real]
    order = np.argsort(pairs)
    context = (pairs[order] >> np.uint64(32)).astype(np.int64) - first_word
    word = (pairs[order] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    share = (n[order] - DISCOUNT) / counts[context]
    pointers = np.concatenate([[0], np.cumsum(np.bincount(context, minlength=size))])
    # Each context's successors go on from the last value of the context before.
    last = np.flatnonzero(np.append(context[1:] != context[:-1], True)) if len(context) else np.zeros(0, np.int64)
    base = np.concatenate([[0], np.cumsum(word[last] + 1)])
    values = word + 1 + base[np.cumsum(np.append(False, context[1:] != context[:-1])) if len(context) else context]
    _save(f"{folder}/{shard}", "pointers", EliasFano.of(pointers).arrays())
    _save(f"{folder}/{shard}", "successors", EliasFano.of(values).arrays())
    _save(f"{folder}/{shard}", "pairs", {"backoff": _quantised(1 - np.bincount(context, share, size)),
                                         "share": _quantised(share)})
    return pa.table({"pairs": [len(word)]}, pa.schema([("pairs", pa.int64())]))


class LanguageModel:
    """Learns from all ``training`` texts; ``score`` then rates any text.

    The shards are written to the shared folder, which must be mounted on every machine, since
    tasks map them into memory.
    """

    def __init__(self, training: DataFrame, text_col: str = "text", min_pairs: int = 1):
        spark = training.sparkSession
        folder = working_folder(spark, "ngram-trie")
        if folder.startswith("file:"):
            folder = "/" + folder[5:].lstrip("/")
        if "://" in folder:
            raise ValueError("the language model needs spark.checkpoint.dir to be a folder mounted on all machines")
        texts = training.select(text_of(text_col).cast("binary"))
        words = written(texts.mapInArrow(_count_words, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")),
                        "word-counts")
        self.distinct, self.tokens = (int(x or 0) for x in words.agg(F.count("*"), F.sum("n")).first())
        bits = max(1, (self.distinct // SHARD_WORDS).bit_length(), (self.tokens // SHARD_TOKENS).bit_length())
        shard = F.shiftrightunsigned("hash", 64 - bits).cast("int")
        sizes = [0] * (1 << bits)
        for row in words.withColumn("shard", shard).groupBy("shard").applyInArrow(
                lambda rows: _store_words(folder, bits, rows), "shard int, words long").collect():  # a row per shard
            sizes[row["shard"]] = row["words"]
        self.folder, self.sizes = folder, tuple(sizes)
        if bits + _place_bits(self.sizes) > 32:
            raise ValueError("a pair of words has 32 bits for each word's number; drop the rarest words first")

        of_context = F.shiftrightunsigned("pair", 32 + _place_bits(self.sizes)).cast("int")
        pairs = (texts.mapInArrow(partial(_count_pairs, folder, self.sizes, min_pairs), "pair long, n long")
                 .groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_pairs)
                 .select(of_context.alias("shard"), "pair", "n"))
        # A row without a count for each shard, so that shards without pairs are written too.
        every = spark.createDataFrame([(i, 0, 0) for i, size in enumerate(sizes) if size], "shard int, pair long, n long")
        all_sizes = self.sizes
        self.stored_pairs = sum(row["pairs"] for row in pairs.unionByName(every).groupBy("shard").applyInArrow(
            lambda rows: _store_pairs(folder, all_sizes, rows), "pairs long").collect())

    def score(self, text: Column) -> Column:
        """A struct per text: n_tokens, n_known, base_score and score (log10 probabilities).

        ``base_score`` adds the add-one probabilities of the tokens alone, ``score`` takes the
        word before into account. Null and empty texts have one token, their end.
        """
        key, total = (self.folder, self.sizes, True), self.tokens + self.distinct + 1

        @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>")
        def rate(texts: pa.Array) -> pa.Array:
            trie = _trie(*key)
            table, columns = WordTable(trie.describe, MOST_WORDS), []
            for numbers, lengths in _numbered(texts, table):
                known = table.described()
                context = np.concatenate([numbers[-1:], numbers[:-1]])
                alone = (known[:, 1] + 1) / total
                paired = trie.shares_of(known, context, numbers) + known[context, 2] * alone[numbers]
                first = np.cumsum(lengths) - lengths
                columns.append((lengths, np.add.reduceat((known[:, 1] > 0).astype(np.int64)[numbers], first),
                                np.add.reduceat(np.log10(alone)[numbers], first), np.add.reduceat(np.log10(paired), first)))
            joined = [np.concatenate(c) for c in zip(*columns)] if columns else [np.zeros(0, int)] * 2 + [np.zeros(0)] * 2
            return pa.StructArray.from_arrays([pa.array(c) for c in joined],
                                              ["n_tokens", "n_known", "base_score", "score"])

        return rate(text.cast("binary"))
