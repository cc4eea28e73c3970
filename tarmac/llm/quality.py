"""Text quality from a factorisation machine over words, structure and metadata.

Every feature has a weight and a short vector; each pair of features in a document
adds the product of their vectors. The square of a sum less the sum of squares gives
all pairs at once, so a score costs time linear in the number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tarmac.llm.common import compute_columns, table
from tarmac.llm.features import WORD, WordHashes, sigmoid
from tarmac.llm.training import fit_in_one_task, fold, labelled_sample

# Byte classes: 0 other, 1 white space, 2 lower case or non-ASCII, 3 upper case, 4 digit, 5 mark.
BYTE_CLASS = np.zeros(256, np.int64)
BYTE_CLASS[[9, 10, 11, 12, 13, 32]] = 1
BYTE_CLASS[ord("a") : ord("z") + 1] = 2
BYTE_CLASS[128:] = 2
BYTE_CLASS[ord("A") : ord("Z") + 1] = 3
BYTE_CLASS[ord("0") : ord("9") + 1] = 4
BYTE_CLASS[[i for i in range(33, 127) if not chr(i).isalnum()]] = 5

N_STRUCTURE, LEVELS = 9, 12


@dataclass(frozen=True)
class QualitySettings:
    """``sample_rows`` bounds the labelled documents that the fit reads."""

    bits: int = 16
    factors: int = 6
    rate: float = 0.1
    decay: float = 1e-5
    epochs: int = 12
    sample_rows: int = 12_000


@dataclass(frozen=True)
class FactorisationMachine:
    bits: int
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, i: np.ndarray, x: np.ndarray) -> float:
        v = self.vectors[i] * x[:, None]
        total = v.sum(axis=0)
        return self.bias + float(self.weights[i] @ x + 0.5 * (total @ total - (v * v).sum()))


def structure(text: str, words: list[str]) -> np.ndarray:
    """Shares and sizes that describe a text's make-up, each between 0 and 1.

    Upper case, digits, marks and line breaks by characters; repeated lines; repeated
    words; marks that follow marks; mean word length; and length, the metadata that
    every document has.
    """
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    size = max(1, len(raw))
    kinds = BYTE_CLASS[raw]
    shares = np.bincount(kinds, minlength=6) / size
    marks = kinds == 5
    lines = [line for line in text.split("\n") if line.strip()]
    return np.array(
        [
            min(1, 4 * shares[3]),
            min(1, 4 * shares[4]),
            min(1, 4 * shares[5]),
            min(1, 20 * text.count("\n") / size),
            1 - len(set(lines)) / max(1, len(lines)),
            1 - len(set(words)) / max(1, len(words)),
            min(1, 20 * np.count_nonzero(marks[1:] & marks[:-1]) / size),
            min(1, sum(map(len, words)) / max(1, len(words)) / 16),
            min(1, np.log2(1 + len(words)) / 16),
        ]
    )


def document_features(text: str, hashes: WordHashes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values: hashed words with unit length together, one level per statistic."""
    words = WORD.findall(text.lower())
    buckets, counts = np.unique(hashes.of(words) >> np.uint32(32 - bits), return_counts=True)
    values = np.sqrt(counts)
    if len(values):
        values /= np.sqrt(counts.sum())
    levels = np.ceil(structure(text, words) * (LEVELS - 1)).astype(np.int64)
    own = (1 << bits) + np.arange(N_STRUCTURE) * LEVELS + levels
    return np.concatenate([buckets.astype(np.int64), own]), np.concatenate([values, np.full(N_STRUCTURE, 0.5)])


def fit_machine(texts: list[str], labels: list[int], settings: QualitySettings) -> FactorisationMachine:
    """Per-coordinate scaled gradient steps on the logistic loss, in a seeded order.

    Without any labelled text the model scores every document 0.5.
    """
    s, rng, hashes = settings, np.random.default_rng(11), WordHashes()
    size = (1 << s.bits) + N_STRUCTURE * LEVELS
    w, v = np.zeros(size), rng.normal(0, 0.05, (size, s.factors))
    gw, gv = np.full(size, 1e-2), np.full((size, s.factors), 1e-2)
    rows = [document_features(t, hashes, s.bits) for t in texts]
    positives = sum(labels)
    bias = float(np.log((positives + 0.5) / (len(labels) - positives + 0.5)))
    for _ in range(s.epochs):
        for k in rng.permutation(len(rows)):
            i, x = rows[k]
            vx = v[i] * x[:, None]
            total = vx.sum(axis=0)
            error = sigmoid(bias + w[i] @ x + 0.5 * (total @ total - (vx * vx).sum())) - labels[k]
            dw = error * x + s.decay * w[i]
            dv = error * x[:, None] * (total - vx) + s.decay * v[i]
            gw[i] += dw * dw
            gv[i] += dv * dv
            w[i] -= s.rate * dw / np.sqrt(gw[i])
            v[i] -= s.rate * 0.3 * dv / np.sqrt(gv[i])
    return FactorisationMachine(s.bits, bias, w.astype(np.float32), v.astype(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with ``score``, the chance (0 to 1) that the whole text is of good quality.

    A null text scores as an empty one. An input column named ``score`` is replaced.
    """

    def build():
        hashes = WordHashes()

        def score(text: str | None) -> float:
            return float(sigmoid(model.margin(*document_features(text or "", hashes, model.bits))))

        return lambda texts: [[score(t) for t in texts]]

    return compute_columns(docs, "text", StructType([StructField("score", DoubleType())]), build)


def fit_quality(docs: DataFrame, labels: DataFrame, settings: QualitySettings | None = None) -> FactorisationMachine:
    """Fit on a bounded sample of the documents that ``labels.quality`` marks."""
    settings = settings or QualitySettings()
    sample = labelled_sample(docs, labels, "quality", settings.sample_rows)
    return fit_in_one_task(sample, lambda texts, marks: fit_machine(texts, marks, settings))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; documents in fold 1 of 3 are held out from learning."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = fit_quality(docs, labels.filter(fold(F.col("doc_id"), 3) != 1))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
