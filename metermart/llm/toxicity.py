"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word's vector is the mean of the embeddings of its character n-grams and of the word itself,
so an unseen misspelling shares most of a known word's vector. A passage is the mean of its
words. Embeddings and softmax weights are trained together. An insult may stand anywhere in a
long document, so a document is as toxic as its most toxic passage.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.llm.common import Adam, labelled_sample
from metermart.llm.words import ONLY_WORDS, WordTable, batches, split_words, subwords

PASSAGE_WORDS = 2
GRAM_BYTES = (4, 5, 6, 7, 8)


def _passage_means(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per document the highest mean of PASSAGE_WORDS consecutive ``values``, and that passage's first and end word.

    A shorter document is one passage; one without words has the mean 0.
    """
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    width = np.minimum(ends - starts, PASSAGE_WORDS)
    best, first = np.zeros(len(starts)), starts.copy()
    for i in np.flatnonzero(width):
        at = slice(starts[i], ends[i] - width[i] + 1)
        means = (sums[at.start + width[i]:at.stop + width[i]] - sums[at]) / width[i]
        top = int(means.argmax())
        best[i], first[i] = means[top], starts[i] + top
    return best, first, first + width


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def train(texts: list[bytes], labels: list[int], buckets: int = 1 << 17, size: int = 8, steps: int = 150,
          seed: int = 7) -> tuple[np.ndarray, float]:
    """Learns embeddings and softmax; returns each bucket's share of the log odds, and the bias.

    The softmax is linear in the embeddings, so their product is all that scoring needs.
    Both labels weigh the same, however rare one is. Without both labels the score is 0 or 1 throughout, or 0 without any labels.
    """
    y = np.array(labels, np.float64)
    if len(set(labels)) < 2:
        return np.zeros(buckets), 30.0 if len(labels) and y[0] else -30.0
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    random = np.random.default_rng(seed)
    words = [split_words(text, ONLY_WORDS) for text in texts]
    distinct, numbers = np.unique(np.array([w for doc in words for w in doc], object), return_inverse=True)
    ends = np.cumsum([len(doc) for doc in words])
    starts = ends - [len(doc) for doc in words]
    owner, bucket = subwords(list(distinct), buckets, GRAM_BYTES)
    order = np.argsort(owner, kind="stable")
    owner, bucket = owner[order], bucket[order]
    parts = np.bincount(owner, minlength=len(distinct))
    first_part = np.cumsum(parts) - parts
    document = np.repeat(np.arange(len(texts)), ends - starts)

    # To begin with, one dimension holds how much more often a part occurs in toxic documents.
    pairs = np.unique(document * len(distinct) + numbers)
    in_toxic = y[pairs // len(distinct)]
    seen = [np.bincount(pairs % len(distinct), in_toxic == label, len(distinct)) for label in (0, 1)]
    clean, toxic = (np.bincount(bucket, counts[owner], buckets) + 1 for counts in seen)
    embeddings = random.normal(0, 0.05, (buckets, size))
    embeddings[:, 0] += np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())
    weights, bias = random.normal(0, 0.1, (size, 2)), np.array([0.0, 0.0])
    weights[0] = -1, 1
    adam = Adam([embeddings, weights, bias], 0.05)
    for _ in range(steps):
        direction = weights[:, 1] - weights[:, 0]
        word_odds = np.add.reduceat((embeddings @ direction)[bucket], first_part) / parts
        _, first, end = _passage_means(word_odds[numbers], starts, ends)
        doc = np.repeat(np.arange(len(texts)), end - first)
        position = np.arange(len(doc)) - np.repeat(np.cumsum(end - first) - (end - first), end - first)
        at = numbers[first[doc] + position]
        share = 1 / (end - first)[doc]
        used, place = np.unique(at, return_inverse=True)
        member = np.concatenate([np.arange(first_part[w], first_part[w] + parts[w]) for w in used])
        of = np.repeat(np.arange(len(used)), parts[used])
        vectors = np.add.reduceat(embeddings[bucket[member]], np.cumsum(parts[used]) - parts[used]) / parts[used, None]
        means = np.stack([np.bincount(doc, share * vectors[place, k], len(texts)) for k in range(size)], 1)
        error = balance * (_sigmoid(means @ direction + bias[1] - bias[0]) - y)
        error = np.stack([-error, error], 1) / len(y)
        per_word = np.stack([np.bincount(place, share * (error @ weights.T)[doc, k], len(used)) for k in range(size)], 1)
        spread = (per_word / parts[used, None])[of]
        gradient = np.stack([np.bincount(bucket[member], spread[:, k], buckets) for k in range(size)], 1)
        adam.step([gradient + 1e-7 * embeddings, means.T @ error + 1e-5 * weights, error.sum(0)])
    return embeddings @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0])


def _word_odds(odds: np.ndarray, words: list[bytes]) -> np.ndarray:
    owner, bucket = subwords(words, len(odds), GRAM_BYTES)
    return np.bincount(owner, odds[bucket], len(words)) / np.bincount(owner, minlength=len(words))


def score_column(text: Column, spark, odds: np.ndarray, bias: float) -> Column:
    """The probability (0 to 1) that a text is toxic; null and empty texts get that of no words at all."""
    shared = spark.sparkContext.broadcast(odds.astype(np.float32))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table, scores = WordTable(partial(_word_odds, shared.value)), []
        for held in batches(texts):
            words = [split_words(text, ONLY_WORDS) for text in held]
            ends = np.cumsum([len(doc) for doc in words])
            numbers, odds_of = table.rows([w for doc in words for w in doc])
            best, _, _ = _passage_means(odds_of[numbers].ravel(), ends - [len(doc) for doc in words], ends)
            scores.append(_sigmoid(best + bias))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text.cast("binary"))


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, text_col: str = "text",
                   output: str = "toxicity", per_class: int = 1500) -> DataFrame:
    """Adds ``output``, each whole text's probability of being toxic.

    Learns from the ``labelled`` documents that ``labels`` (doc_id, toxic) marks, at most
    ``per_class`` of either kind.
    """
    texts, marks = labelled_sample(labelled, labels, "toxic", per_class)
    return docs.withColumn(output, score_column(F.col(text_col), docs.sparkSession, *train(texts, marks)))
