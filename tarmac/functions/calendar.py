"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(col: Column | str) -> Column:
    """The date as the integer yyyyMMdd (for example 20260914)."""
    d = F.col(col) if isinstance(col, str) else col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(col: str) -> list[Column]:
    """Date key and calendar parts; day of week runs 1 = Sunday to 7 = Saturday."""
    d = F.col(col)
    return [
        date_key(d).alias("date_key"),
        d.alias(col),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
    ]
