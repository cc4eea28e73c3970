"""Row numbers over tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored


def numbered(rows: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Add column ``name``: each row's place in its group by ``order``, from 0.

    The rows are sorted in ranges, one per task, so a group of any size spreads over
    many tasks; only the row counts of the ranges are put in line afterwards.
    ``group`` columns hold no nulls. Rows equal in ``order`` are numbered in any order.
    """
    ranged = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    placed = stored(ranged.withColumn("_place", F.monotonically_increasing_id()), "numbered-rows")
    # The upper bits of the place are the task's number.
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        placed.groupBy(*group, "_range")
        .agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
    )
    found = placed.join(ranges, [*group, "_range"])
    return found.select(*rows.columns, (F.col("_before") + F.col("_place") - F.col("_first")).alias(name))
