"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a text exactly one token can end its encoding. Storing that last token per
prefix gives the whole encoding by walking back from the end, lets bytes be appended without
looking at earlier ones again, and lets an edited text keep every prefix before the edit.

Whether two tokens may stand side by side is decided from the merges that built them: a token's
edge towards the seam passes through ever larger tokens as merges happen in rank order, and the
pair stands only if no merge across the seam comes before the merges that replace the edges.
"""

from __future__ import annotations

import base64
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Splits text into pieces that are encoded separately, as published with the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

NEVER = 1 << 62
#: Pieces, prefixes and token pairs whose outcome a worker remembers, at about 250, 150 and 150 bytes each.
PIECES_KEPT = 600_000
PREFIXES_KEPT = 500_000
PAIRS_KEPT = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes bytes with one vocabulary; keeps what it learns about token pairs and pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        sizes = defaultdict(lambda: {1, 2})
        for token in ranks:
            if len(token) >= 3:
                sizes[token[-3:]].add(len(token))
        #: The sizes, largest first, of the tokens that may end in three given bytes.
        self._sizes = {tail: sorted(some, reverse=True) for tail, some in sizes.items()}
        self._edges: dict[tuple[int, bool], list[tuple[int, int]]] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._prefixes: dict[bytes, int] = {}
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._split = regex.compile(SPLIT_PATTERN).findall

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge completes ``token``; None for single bytes and tokens no merge reaches."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank == NEVER:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edge(self, token: int, right: bool) -> list[tuple[int, int]]:
        """The tokens at one edge of ``token`` while it is built, last first, with the rank that replaces each."""
        if (token, right) not in self._edges:
            steps, inner, replaced = [], self.tokens[token], NEVER
            while True:
                steps.append((self.ranks[inner], replaced))
                halves = self._halves(inner)
                if halves is None:
                    break
                replaced, inner = self.ranks[inner], halves[right]
            self._edges[token, right] = steps
        return self._edges[token, right]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when their bytes are encoded together."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= PAIRS_KEPT:
                self._pairs.clear()
            known = self._pairs[left, right] = self._seam_holds(left, right)
        return known

    def _seam_holds(self, left: int, right: int) -> bool:
        ends, starts = self._edge(left, True), self._edge(right, False)
        i = j = 0
        while True:
            (a, a_replaced), (b, b_replaced) = ends[i], starts[j]
            merged = self.ranks.get(self.tokens[a] + self.tokens[b], NEVER)
            # Of equal ranks the leftmost merge comes first: inside the left token, then the seam.
            if merged < a_replaced and merged <= b_replaced and merged != NEVER:
                return False
            # Step back in time: undo the later of the two merges that made these edges, of equals the right one.
            if i + 1 == len(ends) and j + 1 == len(starts):
                return True
            undo_left = j + 1 == len(starts) or (i + 1 < len(ends) and ends[i + 1][1] > starts[j + 1][1])
            i, j = (i + 1, j) if undo_left else (i, j + 1)

    def extend(self, last: list[int], data: bytes, start: int = 0) -> list[int]:
        """Fills ``last`` so that last[i] is the final token of data[:i + 1], keeping its first ``start`` entries."""
        del last[start:]
        rank_of, sizes_of, follows = self.ranks.get, self._sizes.get, self._pairs.get
        for end in range(start + 1, len(data) + 1):
            for size in sizes_of(data[max(0, end - 3):end], (2, 1)):
                begin = end - size
                token = rank_of(data[begin:end]) if begin >= 0 else None
                if token is None:
                    continue
                if begin:
                    left = last[begin - 1]
                    fits = follows((left, token))
                    if fits is None:
                        fits = self.may_follow(left, token)
                else:
                    fits = self._whole(token)
                if fits:
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a token for a single byte")
        return last

    def _whole(self, token: int) -> bool:
        """Whether encoding the token's own bytes gives the token."""
        return len(self.tokens[token]) == 1 or len(self._edge(token, True)) > 1

    def walk_back(self, last: list[int]) -> list[int]:
        """The encoding of the whole text from the last token of each prefix."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        """The tokens of one piece. Prefixes shared with earlier pieces have their last tokens at hand."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        known, start, end = self._prefixes, 0, len(data)
        while start < end:  # every prefix of a known prefix is known
            middle = (start + end + 1) >> 1
            if data[:middle] in known:
                start = middle
            else:
                end = middle - 1
        last = [known[data[:i]] for i in range(1, start + 1)]
        self.extend(last, data, start)
        if len(data) <= 64:
            if len(known) >= PREFIXES_KEPT:
                known.clear()
                start = 0
            for end in range(start + 1, len(data) + 1):
                known[data[:end]] = last[end - 1]
        return self.walk_back(last)

    def encode(self, text: str) -> list[int]:
        """The tokens of a whole text, each match of the split pattern encoded separately."""
        pieces, ids = self._pieces, []
        for piece in self._split(text):
            known = pieces.get(piece)
            if known is None:
                if len(pieces) >= PIECES_KEPT:
                    pieces.clear()
                known = tuple(self.encode_piece(piece.encode()))
                if len(piece) <= 64:
                    pieces[piece] = known
            ids += known
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EditableText:
    """One piece of text under edits, re-encoded from the first changed byte on.

    Prefixes before an edit keep their last tokens. Behind it the old ones return as soon as a
    longest token's length of consecutive prefixes agrees with them again.
    """

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data = encoder, data
        self.last = encoder.extend([], data)

    def append(self, more: bytes) -> None:
        self.data += more
        self.encoder.extend(self.last, self.data, len(self.last))

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Puts ``new`` in the place of data[start:end]."""
        kept = self.last[end:]
        tail = self.data[end:]
        self.data = self.data[:start] + new
        self.encoder.extend(self.last, self.data, start)
        agree = 0
        for at in range(len(tail)):
            self.data += tail[at:at + 1]
            self.encoder.extend(self.last, self.data, len(self.last))
            agree = agree + 1 if self.last[-1] == kept[at] else 0
            if agree >= self.encoder.longest:
                self.data += tail[at + 1:]
                self.last += kept[at + 1:]
                return

    def ids(self) -> list[int]:
        return self.encoder.walk_back(self.last)


_encoders: list[PrefixEncoder] = []


def _encoder(ranks: dict[bytes, int]) -> PrefixEncoder:
    """This worker's encoder for the vocabulary it last used, with all that it has learnt."""
    if not _encoders or _encoders[0].ranks is not ranks:
        _encoders[:] = [PrefixEncoder(ranks)]
    return _encoders[0]


class ByteBpe:
    """Column functions that encode and decode with the vocabulary of a rank file.

    The file is read on the driver and broadcast; its size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        self.ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(self, text: Column) -> Column:
        """The token ids of each text, an array of int; a null or empty text has none."""
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoder = _encoder(ranks.value)
            return pa.array([np.array(encoder.encode(t.as_py() or ""), np.int32) for t in texts],
                            pa.list_(pa.int32()))

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; null ids give empty bytes."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            encoder = _encoder(ranks.value)
            return pa.array([encoder.decode(ids.as_py() or []) for ids in lists], pa.binary())

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of each text's token_ids and the bytes ``decoded`` from them.

        Nesting ``decode`` in ``encode`` gives the same, but Spark would encode every text twice.
        """
        ranks = self.ranks

        @F.arrow_udf("struct<token_ids:array<int>,decoded:binary>")
        def both(texts: pa.Array) -> pa.Array:
            encoder, ids, decoded = _encoder(ranks.value), [], []
            for text in texts:
                encoded = encoder.encode(text.as_py() or "")
                ids.append(np.array(encoded, np.int32))
                decoded.append(encoder.decode(encoded))
            return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())],
                                              ["token_ids", "decoded"])

        return both(text)
