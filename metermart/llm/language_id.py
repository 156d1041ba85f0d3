"""Language identification by a linear-chain conditional random field over words.

Every word of a text gets a language; neighbouring words tend to share one, so a passage in
another language stands out as a stretch of words instead of blurring the document. Word
features are edge-marked byte n-grams (affixes among them) and the word itself, which acts as a
lexicon. Training and labelling use exact forward-backward sums.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metermart.llm.common import Adam, labelled_sample, text_of
from metermart.llm.words import ONLY_WORDS, WordTable, batches, split_words, subwords

GRAM_BYTES = (2, 3, 4)
SEQUENCE_WORDS = 24


def word_scores(weights: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Each word's score for every language: the mean weight of its features, scaled by ten."""
    owner, bucket = subwords(words, len(weights), GRAM_BYTES)
    count = np.bincount(owner, minlength=len(words))
    return 10 * np.stack([np.bincount(owner, w[bucket], len(words)) / count for w in weights.T], 1)


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences laid end to end.

    Returns every word's probability of each language, and the expected number of transitions
    from language to language. Sequences advance together, the longest ones alone at last.
    """
    if not len(scores):
        return scores, np.zeros_like(transitions)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    emit = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for t, n in enumerate(active):
        at = starts[:n] + t
        reached = emit[at] if t == 0 else (forward[at - 1] @ step) * emit[at]
        forward[at] = reached / reached.sum(1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        reached = (backward[at + 1] * emit[at + 1]) @ step.T
        backward[at] = reached / reached.sum(1, keepdims=True)
    both = forward * backward
    both /= both.sum(1, keepdims=True)
    ahead = np.ones(len(scores), bool)
    ahead[(np.cumsum(lengths) - 1)[lengths > 0]] = False
    ahead = np.flatnonzero(ahead)
    left, right = forward[ahead], backward[ahead + 1] * emit[ahead + 1]
    norm = 1 / np.einsum("ni,ij,nj->n", left, step, right)
    return both, step * ((left * norm[:, None]).T @ right)


def train(texts: list[bytes], labels: list[int], languages: int, buckets: int = 1 << 17,
          steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Learns feature weights and transitions, every word carrying its document's label.

    Texts are cut into sequences of SEQUENCE_WORDS words, none left out.
    """
    words = [split_words(text, ONLY_WORDS) for text in texts]
    sizes = np.array([len(doc) for doc in words])
    distinct, numbers = np.unique(np.array([w for doc in words for w in doc], object), return_inverse=True)
    weights, transitions = np.zeros((buckets, languages)), np.eye(languages)
    if not len(numbers):
        return weights, transitions
    truth = np.eye(languages)[np.repeat(labels, sizes)]
    lengths = np.array([min(SEQUENCE_WORDS, n - i) for n in sizes for i in range(0, n, SEQUENCE_WORDS)])
    ends = np.cumsum(lengths)
    same = np.bincount(np.argmax(truth[ends - 1], 1), lengths - 1, languages)
    owner, bucket = subwords(list(distinct), buckets, GRAM_BYTES)
    count = np.bincount(owner, minlength=len(distinct))
    # Every language weighs the same, however many texts it has.
    adam = Adam([weights, transitions], 0.05)
    for _ in range(steps):
        scores = 10 * np.stack([np.bincount(owner, w[bucket], len(distinct)) / count for w in weights.T], 1)
        expected, moves = marginals(scores[numbers], lengths, transitions)
        error = np.stack([np.bincount(numbers, e, len(distinct)) for e in (expected - truth).T], 1) / count[:, None]
        gradient = np.stack([np.bincount(bucket, e[owner], buckets) for e in error.T], 1)
        adam.step([gradient / len(numbers) + 1e-8 * weights, (moves - np.diag(same)) / len(numbers) + 1e-3 * transitions])
    return weights, transitions


def language_column(text: Column, spark, names: list[str], weights: np.ndarray, transitions: np.ndarray) -> Column:
    """(language, share): the language of most words of a whole text and its share of them, as expected numbers."""
    shared = spark.sparkContext.broadcast((weights.astype(np.float32), transitions))

    @F.arrow_udf("struct<language:string,share:double>")
    def label(texts: pa.Array) -> pa.Array:
        weights, transitions = shared.value
        table, best, share = WordTable(partial(word_scores, weights)), [], []
        for held in batches(texts, 3_000_000):
            words = [split_words(text, ONLY_WORDS) for text in held]
            lengths = np.array([len(doc) for doc in words])
            numbers, scores = table.rows([w for doc in words for w in doc])
            document = np.repeat(np.arange(len(held)), lengths)
            each, _ = marginals(scores[numbers].astype(np.float64), lengths, transitions)
            total = np.stack([np.bincount(document, each[:, k] if len(each) else None, len(held))
                              for k in range(len(names))], 1)
            best.append(total.argmax(1))
            share.append(total.max(1) / np.maximum(lengths, 1))
        picked = np.concatenate(best) if best else np.zeros(0, int)
        return pa.StructArray.from_arrays([pa.array([names[i] for i in picked], pa.string()),
                                           pa.array(np.concatenate(share) if share else np.zeros(0))],
                                          ["language", "share"])

    return label(text.cast("binary"))


def identify_language(docs: DataFrame, known: DataFrame, text_col: str = "text", label_col: str = "lang",
                      output: str = "identified", per_language: int = 300) -> DataFrame:
    """Adds ``output``, a struct of each whole text's language and its share of the words.

    Learns from the ``known`` documents with a language in ``label_col``, at most
    ``per_language`` of each. A text that is null or has no letter is ``und`` with share 0, and
    so is every text when no language is known.
    """
    names = sorted(row[0] for row in known.select(label_col).distinct().collect() if row[0] is not None)
    unknown = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("share"))
    if not names:
        return docs.withColumn(output, unknown)
    texts, labels = labelled_sample(known, known, label_col, per_language, names, text_col=text_col)
    labelled = language_column(F.col(text_col), docs.sparkSession, names, *train(texts, labels, len(names)))
    return docs.withColumn(output, F.when(text_of(text_col).rlike(r"\p{L}"), labelled).otherwise(unknown))
