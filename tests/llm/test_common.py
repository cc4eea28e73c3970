"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StructField, StructType

from tarmac.llm.common import compute_columns, stored


def test_stored_hands_python_few_bytes_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])

    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    texts = spark.range(0, 30, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    found = [r.n for r in stored(texts.mapInArrow(sizes, "n long"), "batch-sizes").collect()]
    assert len(found) > 1 and max(found) < 10 << 20
    assert spark.conf.get(limit) == before


def test_texts_do_not_travel_back_from_python_unless_kept(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, "de")], "doc_id long, text string")
    fields = StructType([StructField("n", LongType())])
    sized = compute_columns(docs, "text", fields, lambda: lambda texts: [[len(t) for t in texts]], keep_source=False)
    assert sized.columns == ["doc_id", "n"]
    assert sorted(tuple(r) for r in sized.collect()) == [(1, 3), (2, 2)]
