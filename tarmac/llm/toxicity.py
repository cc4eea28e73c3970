"""Toxicity: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Every coordinate has its own learning rate, and the L1 term leaves most weights
at exactly zero, so the model that travels to the tasks is a short list of
buckets and weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tarmac.llm.common import compute_columns, keeping_columns, table
from tarmac.llm.features import WORD, WordHashes, gram_buckets, sigmoid
from tarmac.llm.training import fit_in_one_task, fold, labelled_sample


@dataclass(frozen=True)
class FtrlSettings:
    """``sample_rows`` bounds the labelled documents that the fit reads.

    Grams whose share among toxic and other texts differs by fewer than
    ``screen`` standard errors stay out of the fit.
    """

    bits: int = 22
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    epochs: int = 20
    screen: float = 4.0
    sample_rows: int = 12_000


@dataclass(frozen=True)
class SparseWeights:
    bits: int
    bias: float
    buckets: np.ndarray
    values: np.ndarray

    def dense(self) -> np.ndarray:
        full = np.zeros((1 << self.bits) + 32, np.float32)
        full[self.buckets] = self.values
        return full


def document_features(text: str, hashes: WordHashes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text: damped counts of grams, and one bucket for its length."""
    words = WORD.findall(text.lower())
    buckets, counts = gram_buckets(hashes.of(words), bits)
    length = (1 << bits) + min(31, len(words).bit_length())
    return np.append(buckets.astype(np.int64), length), np.append(1 + np.log(counts), 1.0)


def telling(counts: np.ndarray, totals: np.ndarray, screen: float) -> np.ndarray:
    """Which features' document frequencies differ between the two classes beyond chance.

    ``counts`` holds, per class, how many of its ``totals`` documents have each feature.
    """
    found = np.zeros(counts.shape[1], bool)
    seen = np.flatnonzero(counts.any(axis=0))
    totals = totals[:, None] + 1.0
    shares = counts[:, seen] / totals
    pooled = (counts[:, seen].sum(0) + 1) / totals.sum()
    error = np.sqrt(pooled * (1 - np.minimum(pooled, 0.999)) * (1 / totals).sum())
    found[seen] = np.abs(shares[1] - shares[0]) > screen * error
    return found


def fit_ftrl(texts: list[str], labels: list[int], settings: FtrlSettings) -> SparseWeights:
    """Per-coordinate FTRL-proximal updates, one document at a time, in a seeded order.

    Without any labelled text the model scores every document 0.25.
    """
    size = (1 << settings.bits) + 32
    z, n = np.zeros(size), np.zeros(size)
    hashes = WordHashes()
    counts = np.zeros((2, size), np.int32)
    for text, y in zip(texts, labels, strict=True):
        counts[y, document_features(text, hashes, settings.bits)[0]] += 1
    kept = telling(counts, np.bincount(np.array(labels, np.int64), minlength=2), settings.screen)
    kept[1 << settings.bits :] = True
    del counts
    # Few features remain, so texts are read again rather than keeping all of them.
    rows = []
    for text in texts:
        i, x = document_features(text, hashes, settings.bits)
        rows.append((i[kept[i]], x[kept[i]]))
    positives = sum(labels)
    bias = float(np.log((positives + 0.5) / (len(labels) - positives + 1.5)))
    s = settings

    def weights(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        shrunk = np.sign(zi) * s.l1 - zi
        return np.where(np.abs(zi) <= s.l1, 0.0, shrunk / ((s.beta + np.sqrt(n[i])) / s.alpha + s.l2))

    order = np.random.default_rng(7)
    for _ in range(s.epochs):
        for k in order.permutation(len(rows)):
            i, x = rows[k]
            w = weights(i)
            g = (sigmoid(bias + w @ x) - labels[k]) * x
            ni = n[i]
            grown = ni + g * g
            z[i] += g - (np.sqrt(grown) - np.sqrt(ni)) / s.alpha * w
            n[i] = grown
    kept = np.flatnonzero(np.abs(z) > s.l1)
    return SparseWeights(s.bits, bias, kept, weights(kept).astype(np.float32))


def score_toxicity(docs: DataFrame, model: SparseWeights) -> DataFrame:
    """``docs`` with ``score``, the chance (0 to 1) that the whole text is toxic.

    A null text scores as an empty one. An input column named ``score`` is replaced.
    """

    def build():
        full, hashes = model.dense(), WordHashes()

        def score(text: str | None) -> float:
            i, x = document_features(text or "", hashes, model.bits)
            return float(sigmoid(model.bias + full[i] @ x))

        return lambda texts: [[score(t) for t in texts]]

    return compute_columns(docs, "text", StructType([StructField("score", DoubleType())]), build)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings | None = None
) -> SparseWeights:
    """Fit on a bounded sample of the documents that ``labels.toxic`` marks."""
    settings = settings or FtrlSettings()
    sample = labelled_sample(docs, labels, "toxic", settings.sample_rows)
    return fit_in_one_task(sample, lambda texts, marks: fit_ftrl(texts, marks, settings))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; documents in fold 0 of 5 are held out from learning."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.filter(fold(F.col("doc_id"), 5) != 0))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is under one half, with their columns."""
    labels = table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.filter(fold(F.col("doc_id"), 5) != 0))
    return keeping_columns(docs, ["score"], lambda d: score_toxicity(d, model).filter("score < 0.5"))
