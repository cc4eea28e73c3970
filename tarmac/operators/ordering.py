"""Successive rows of a key, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.store import materialize


def with_successor(rows: DataFrame, key: str, order: str, ahead: Sequence[str], version: str, successor: str) -> DataFrame:
    """Add each row's number within its ``key`` (from 1, by ``order``) and what follows it.

    ``successor`` is a struct of ``order`` and the ``ahead`` columns of the key's next
    row, null on its last. No two rows agree in ``key`` and ``order``.

    The rows are sorted in ranges of both columns, so a key that holds a large share
    of them spreads over many tasks. Row counts and first rows of the ranges, one row
    per key and range, then connect them.
    """
    sorted_rows = rows.repartitionByRange(key, order).sortWithinPartitions(key, order)
    placed = materialize(sorted_rows.withColumn("_range", F.spark_partition_id()))
    seen = F.struct(*[F.col(c) for c in dict.fromkeys([order, *ahead])])
    inside = Window.partitionBy(key, "_range").orderBy(order)
    across = Window.partitionBy(key).orderBy("_range")
    ranges = (
        placed.groupBy(key, "_range")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(seen).alias("_first"))
        .select(
            key,
            "_range",
            F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
            F.lead("_first").over(across).alias("_after"),
        )
    )
    numbered = placed.withColumn("_place", F.row_number().over(inside)).withColumn("_next", F.lead(seen).over(inside))
    return numbered.join(ranges, [key, "_range"]).select(
        *rows.columns,
        (F.col("_before") + F.col("_place")).cast("int").alias(version),
        F.coalesce("_next", "_after").alias(successor),
    )
