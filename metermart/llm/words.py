"""Fast word handling inside tasks, shared by the operators that read every word of a corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import xxhash

#: Maps the bytes A-Z to a-z and leaves every other byte, so UTF-8 text stays valid.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The same, and every ASCII character but letters and digits becomes a space.
ONLY_WORDS = bytes(ASCII_LOWER[b] if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_SPACE = 32


def split_words(text: bytes, table: bytes = ASCII_LOWER) -> list[bytes]:
    """Words of UTF-8 text with A-Z lower-cased, split at spaces, tabs and line breaks (0x20, 0x09-0x0D).

    With ONLY_WORDS as ``table``, ASCII punctuation splits words too.
    """
    return text.translate(table).split()


class WordTable:
    """Numbers distinct words and keeps a row of numbers for each, computed once.

    ``describe`` turns a list of words into an array with one row per word. The table starts
    anew when it holds ``limit`` words, so a task's memory stays bounded on any text.
    """

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray], limit: int = 300_000):
        self.describe, self.limit = describe, limit
        self._reset()

    def _reset(self) -> None:
        self._numbers: defaultdict[bytes, int] = defaultdict()
        self._numbers.default_factory = self._numbers.__len__
        self._rows: np.ndarray | None = None
        self._described = 0

    def rows(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word and the table that these numbers index."""
        self.make_room()
        numbers = self.number(words)
        return numbers, self.described()

    def is_full(self) -> bool:
        return len(self._numbers) >= self.limit

    def make_room(self) -> None:
        """Starts anew if the table is full; numbers given before then no longer hold."""
        if self.is_full():
            self._reset()

    def number(self, words: list[bytes]) -> np.ndarray:
        """The number of each word; ``described`` has its row."""
        return np.fromiter(map(self._numbers.__getitem__, words), np.int32, len(words))

    def described(self) -> np.ndarray:
        """The rows of all words numbered so far. New words are described together."""
        if len(self._numbers) > self._described:
            new = self.describe(list(self._numbers)[self._described:])
            if self._rows is None or len(self._rows) < len(self._numbers):
                grown = np.zeros((max(1024, 2 * len(self._numbers)), *new.shape[1:]), new.dtype)
                if self._rows is not None:
                    grown[:self._described] = self._rows[:self._described]
                self._rows = grown
            self._rows[self._described:len(self._numbers)] = new
            self._described = len(self._numbers)
        return self._rows if self._rows is not None else np.zeros((1, 1))


def subwords(words: list[bytes], buckets: int, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams (up to 8 bytes) of every word, its edges marked by a space, and the word itself.

    Returns two arrays of equal length: the position of the word and the bucket of one of its
    parts. All words are hashed together, without a loop over words. ``buckets`` is a power of two.
    """
    text = np.frombuffer(b" " + b" ".join(words) + b" " + bytes(8), np.uint8)
    length = len(text) - 8
    # The eight bytes from each position on, read as one number.
    ahead = np.lib.stride_tricks.sliding_window_view(text, 8)[:length].copy().view("<u8").ravel()
    edges = np.flatnonzero(text[:length] == _SPACE)
    spans = np.diff(edges)
    word = np.repeat(np.arange(len(words)), spans)
    to_edge = np.repeat(edges[1:], spans) - np.arange(len(word))
    owners, grams = [np.arange(len(words))], [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))]
    for size in sizes:
        inside = np.flatnonzero(to_edge >= size - 1)
        owners.append(word[inside])
        grams.append((ahead[inside] << np.uint64(64 - 8 * size)) + np.uint64(size))
    mixed = np.concatenate(grams)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return np.concatenate(owners), (mixed >> np.uint64(64 - buckets.bit_length() + 1)).astype(np.int64)


def batches(texts, most_bytes: int = 2_000_000) -> Iterator[list[bytes]]:
    """Texts of an Arrow array as bytes, null as empty, in lists of about ``most_bytes``."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= most_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held
