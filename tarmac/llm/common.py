"""Helpers shared by the corpus operators.

Corpus tables have an integer ``doc_id`` and a ``text``; every other column is
carried through unless an operator computes a column of that name, which then
replaces it (names compare without case, as Spark's do).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarmac.sources.store import new_run_folder

Compute = Callable[[list], list]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession, size: int = 2 << 20) -> Iterator[None]:
    """Let Spark hand Python about ``size`` bytes at a time.

    It otherwise counts rows, and buffers outside its heap as much as ten thousand of them need.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, str(size))
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Cuts the lineage, so later stages survive a lost executor without
    recomputing what came before.
    """
    path = f"{new_run_folder(df.sparkSession, purpose)}/rows"
    with small_batches(df.sparkSession):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns whose names equal one of ``names``, ignoring case."""
    gone = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in gone])


def keeping_columns(df: DataFrame, computed: list[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(df)`` with the columns of ``df`` alone, whose own ones named like ``computed`` stay as they were."""
    names = {n.lower() for n in computed}
    aside = {c: f"_own_{i}" if c.lower() in names else c for i, c in enumerate(df.columns)}
    changed = change(df.select(*[df[f"`{c}`"].alias(a) for c, a in aside.items()]))
    return changed.select(*[changed[f"`{a}`"].alias(c) for c, a in aside.items()])


def slices(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Non-empty batches cut to about ``size`` bytes, which bounds the Python objects made of them at a time.

    What Arrow keeps of the batches before goes back to the system, as all Python processes of an executor
    share its memory.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def compute_columns(
    df: DataFrame, source: str, fields: StructType, build: Callable[[], Compute], keep_source: bool = True
) -> DataFrame:
    """Add ``fields``, computed batch by batch from column ``source``.

    ``build`` runs once per task and returns a function from a list of values to
    one list per field. No row moves between tasks. Without ``keep_source`` that column
    is left out of the result, so that long texts need not travel back from Python.
    """
    computed = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if f.name.lower() not in computed and (keep_source or f.name != source)]
    schema = StructType([*kept, *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = build()
        for batch in slices(batches):
            values = compute(batch.column(batch.schema.get_field_index(source)).to_pylist())
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            columns += [
                v if isinstance(v, pa.Array) else pa.array(v, arrow.field(len(kept) + i).type)
                for i, v in enumerate(values)
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(run, schema)
