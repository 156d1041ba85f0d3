"""Document quality by attention over passages.

A document is a bag of passages of which only some may be junk, while labels mark whole
documents. Every passage is encoded by a small network; gated attention learns from the
document labels which passages matter; the weighted mean of the encodings is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.llm.common import Adam, labelled_sample
from metermart.llm.words import WordTable, batches

PASSAGE_WORDS = 32

#: Character classes counted per word: upper case, digits, sentence marks, other ASCII symbols, beyond ASCII.
_CLASSES = np.zeros((256, 5), np.float32)
_CLASSES[65:91, 0] = 1
_CLASSES[48:58, 1] = 1
_CLASSES[list(b".,;:?'\"()-"), 2] = 1
_CLASSES[[b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:?'\"()-"], 3] = 1
_CLASSES[128:, 4] = 1


def word_traits(words: list[bytes]) -> np.ndarray:
    """Per word: its length, its character classes, whether it ends in a symbol and whether it is all symbols."""
    text = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    counts = np.stack([np.add.reduceat(column[text], starts) for column in _CLASSES.T], 1)
    last = _CLASSES[text[starts + lengths - 1], 3]
    return np.column_stack([np.minimum(lengths, 30) / 10, np.minimum(counts, 10) / 3, last,
                            counts[:, 2] + counts[:, 3] == lengths]).astype(np.float32)


def passages(texts: list[bytes], table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Describes every passage of the texts; also returns each text's first passage.

    Every text has at least one passage, an empty text an empty one. Besides word traits a
    passage has the share of words that repeat the word before and that occurred earlier in the
    text, and its length.
    """
    words = [text.split() for text in texts]
    lengths = np.array([len(doc) for doc in words])
    numbers, traits = table.rows([w for doc in words for w in doc])
    ends = np.cumsum(lengths)
    document = np.repeat(np.arange(len(texts)), lengths)
    repeats = np.zeros(len(numbers), np.float32)
    repeats[1:] = (numbers[1:] == numbers[:-1]) & (document[1:] == document[:-1])
    seen = np.ones(len(numbers), np.float32)
    seen[np.unique(document.astype(np.int64) << 32 | numbers, return_index=True)[1]] = 0
    counts = np.maximum(1, -(-lengths // PASSAGE_WORDS))
    first = np.cumsum(counts) - counts
    place = np.arange(len(numbers)) - np.repeat(ends - lengths, lengths)
    passage = np.repeat(first, lengths) + place // PASSAGE_WORDS
    total = int(counts.sum())
    size = np.bincount(passage, minlength=total)
    columns = [*(traits[numbers].T if len(numbers) else np.zeros((8, 0))), repeats, seen]
    means = np.stack([np.bincount(passage, c, total) for c in columns], 1) / np.maximum(size, 1)[:, None]
    return np.column_stack([means, size / PASSAGE_WORDS, size == 0]), first


class AttentionModel:
    """Gated attention over passage encodings, with all gradients written out."""

    def __init__(self, inputs: int, hidden: int = 12, seed: int = 3):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.scale = np.zeros(inputs), np.ones(inputs)
        self.encode, self.value, self.gate = draw(inputs + 1, hidden), draw(hidden, hidden), draw(hidden, hidden)
        self.attend, self.output = draw(hidden), np.zeros(hidden + 1)

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        x = np.column_stack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))])
        h = np.tanh(x @ self.encode)
        v, g = np.tanh(h @ self.value), 1 / (1 + np.exp(-h @ self.gate))
        weight = np.exp(np.clip((v * g) @ self.attend, -30, 30))
        counts = np.diff(np.append(first, len(x)))
        weight /= np.repeat(np.add.reduceat(weight, first), counts)
        pooled = np.add.reduceat(weight[:, None] * h, first)
        score = 1 / (1 + np.exp(-np.clip(pooled @ self.output[:-1] + self.output[-1], -30, 30)))
        return x, h, v, g, weight, counts, pooled, score

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(x, first)[-1]

    def fit(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 400) -> None:
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        # Either label weighs the same, however rare.
        share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
        parameters = [self.encode, self.value, self.gate, self.attend, self.output]
        adam = Adam(parameters, 0.02)
        for _ in range(steps):
            inputs, h, v, g, weight, counts, pooled, score = self._forward(x, first)
            error = (score - labels) * share
            to_pooled = np.repeat(error[:, None] * self.output[:-1], counts, 0)
            to_weight = (to_pooled * h).sum(1)
            to_logit = weight * (to_weight - np.repeat(np.add.reduceat(weight * to_weight, first), counts))
            to_v = to_logit[:, None] * self.attend * g * (1 - v * v)
            to_g = to_logit[:, None] * self.attend * v * g * (1 - g)
            to_h = (weight[:, None] * to_pooled + to_v @ self.value.T + to_g @ self.gate.T) * (1 - h * h)
            gradients = [inputs.T @ to_h, h.T @ to_v, h.T @ to_g, (v * g).T @ to_logit,
                         np.append(pooled.T @ error, error.sum())]
            adam.step([gradient + 1e-5 * p for gradient, p in zip(gradients, parameters)])


def train(texts: list[bytes], labels: list[int]) -> AttentionModel:
    """Fits the model; without both labels it gives the one label, or 1 without any, to every text."""
    x, first = passages(texts or [b""], WordTable(word_traits))
    model = AttentionModel(x.shape[1])
    if len(set(labels)) == 2:
        model.fit(x, first, np.array(labels, float))
    else:
        model.output[-1] = -30 if labels and not labels[0] else 30
    return model


def quality_column(text: Column, spark, model: AttentionModel) -> Column:
    """The probability (0 to 1) that a whole text is of good quality; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = WordTable(word_traits)
        scores = [shared.value.scores(*passages(held, table)) for held in batches(texts)]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text.cast("binary"))


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, text_col: str = "text",
                  output: str = "quality_score", per_class: int = 2000) -> DataFrame:
    """Adds ``output``, each whole text's probability of being of good quality.

    Learns from the ``labelled`` documents that ``labels`` (doc_id, quality) marks, at most
    ``per_class`` of either kind.
    """
    texts, marks = labelled_sample(labelled, labels, "quality", per_class)
    return docs.withColumn(output, quality_column(F.col(text_col), docs.sparkSession, train(texts, marks)))
