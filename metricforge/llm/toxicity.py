"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. Every model sees which telling
words a text has and how likely the earlier categories are. For training, those
likelihoods come from models that haven't seen the text (out-of-fold), so a later
model learns how far the earlier ones can be trusted on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricforge.llm.text import text_bytes
from metricforge.session import ensure_checkpoint_dir

#: Most labelled documents that the models are fitted on.
MAX_LABELLED = 10_000
#: Telling words for each category, and folds of the training texts.
WORDS, FOLDS = 60, 4
#: ASCII characters other than letters and digits part words.
_APART = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> set[bytes]:
    """The different words in lower case (ASCII letters), without punctuation,
    and the beginnings of longer ones, which inflected words share."""
    words = set((text or b"").lower().translate(_APART).split())
    return words | {w[:4] + b"*" for w in words if len(w) > 4}


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag(np.r_[np.full(x.shape[1] - 1, penalty), 1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def predict_logistic(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass(frozen=True)
class ToxicityChain:
    """Categories in the order of prediction, the words looked for, and a model for each category."""

    categories: tuple[str, ...]
    words: tuple[bytes, ...]
    models: tuple[np.ndarray, ...]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """A column of probabilities for each category."""
        for w in self.models:
            x = np.column_stack([x, predict_logistic(w, x)])
        return x[:, len(self.words):]


def fit_chain(x: np.ndarray, y: np.ndarray, categories: Sequence[str], words: Sequence[bytes], folds: int = FOLDS) -> ToxicityChain:
    """The chain for word indicators ``x`` and a 0/1 column of ``y`` for each category."""
    fold, models = np.arange(len(x)) % folds, []
    for k in range(len(categories)):
        models.append(fit_logistic(x, y[:, k]))
        unseen = np.zeros(len(x))
        for f in range(folds):
            unseen[fold == f] = predict_logistic(fit_logistic(x[fold != f], y[fold != f, k]), x[fold == f])
        x = np.column_stack([x, unseen])
    return ToxicityChain(tuple(categories), tuple(words), tuple(models))


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_labelled: int = MAX_LABELLED,
                   text: str = "text", key: str = "doc_id") -> ToxicityChain:
    """Fits the chain on up to ``max_labelled`` documents of ``labels``, whose
    0/1 columns ``categories`` stand in the order of prediction (null: 0).

    Of more labelled documents, those with the smallest hashed ids are taken.
    Without any the chain finds nothing.
    """
    named = [F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(f"y{i}") for i, c in enumerate(categories)]
    chosen = (labels.where(F.col(key).isNotNull()).select(key, *named).dropDuplicates([key])
              .orderBy(F.xxhash64(key), key).limit(max_labelled))
    ys = [f"y{i}" for i in range(len(categories))]
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", *ys).checkpoint()
    kind = "".join(f", {y} int" for y in ys)

    def each_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [list(terms(t)) for t in text_bytes(b.column(0))]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            words = pa.array([w for f in found for w in f], pa.binary())
            yield pa.RecordBatch.from_arrays([words, *(c.take(row) for c in b.columns[1:])], ["word", *ys])

    sums = [F.sum(y).alias(y) for y in ys]
    n, *positive = texts.agg(F.count("*"), *sums).first()
    if not n:
        return ToxicityChain(tuple(categories), (), tuple(np.r_[np.zeros(i), -30.0] for i in range(len(categories))))
    counts = texts.mapInArrow(each_word, "word binary" + kind).groupBy("word").agg(F.count("*").alias("n"), *sums)
    words: set[bytes] = set()
    for y, of in zip(ys, positive):
        expected = F.col("n") * ((of or 0) / n)
        telling = (F.col(y) - expected) * F.abs(F.col(y) - expected) / (expected + 1)
        words |= {bytes(r["word"]) for r in counts.orderBy(telling.desc(), "word").limit(WORDS).collect()}
    vocabulary = tuple(sorted(words))

    def indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {w: i for i, w in enumerate(vocabulary)}
        known = frozenset(place)
        for b in batches:
            found = [sorted(place[w] for w in known & terms(t)) for t in text_bytes(b.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), *b.columns[1:]], ["found", *ys])

    rows = sorted(tuple(r) for r in texts.mapInArrow(indicators, "found array<int>" + kind).collect())
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]  # the same order whatever the partitions
    x = np.zeros((len(rows), len(vocabulary)))
    for i, r in enumerate(rows):
        x[i, r[0]] = 1
    return fit_chain(x, np.array([r[1:] for r in rows], float), categories, vocabulary)


def find_toxic(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, a probability ``p_<category>`` for each category and
    ``toxic`` (true) for the documents in which a category is at least as
    likely as ``threshold``.

    Every row is judged on its whole text. Null and empty texts have no telling
    word, and are judged as such; repeated rows are reported each.
    """
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {w: i for i, w in enumerate(chain.words)}
        known = frozenset(place)
        for b in batches:
            x = np.zeros((b.num_rows, len(place)))
            for i, t in enumerate(text_bytes(b.column(1))):
                x[i, [place[w] for w in known & terms(t)]] = 1
            p = chain.predict(x)
            found = np.flatnonzero((p >= threshold).any(axis=1))
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(found)), *(pa.array(c) for c in p[found].T)], ["doc_id", *names])

    chosen = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, "doc_id long" + "".join(f", `{n}` double" for n in names)).withColumn("toxic", F.lit(True))
