"""Bounded, repeatable samples of labelled documents and one-task model fits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` equal parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents with a 0/1 label, spread evenly by a hash of their id.

    The bound applies to the training sample alone; it keeps the fit's memory and
    time constant while the corpus grows. Columns: ``doc_id, text, label``.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[str], list[int]], object]) -> object:
    """Run ``fit(texts, labels)`` on the whole sample in one executor task; return its model.

    The model must be small: it passes through Spark's driver once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True)]
        rows.sort()
        model = fit([r[1] for r in rows], [r[2] for r in rows])
        yield pa.RecordBatch.from_arrays([pa.array([cloudpickle.dumps(model)], pa.binary())], names=["model"])

    one = sample.select("doc_id", "text", "label").repartition(1)
    fitted = one.mapInArrow(run, "model binary").first()
    return cloudpickle.loads(fitted["model"]) if fitted else fit([], [])
