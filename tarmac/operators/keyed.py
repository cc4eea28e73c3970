"""Keyed-table operators: top row per key, upsert and merge-key guards.

``greatest_per_key`` is an aggregate (``max`` of a struct) rather than a
``row_number`` window: Spark runs it with a partial aggregate before the
shuffle, so a key holding a large share of the rows is reduced to one row per
input partition on the map side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOP = "__top"


def quoted(*columns: str) -> list[str]:
    """Column names as SQL text. One text costs a single call to the JVM, a built-up column many."""
    return ["`" + c.replace("`", "``") + "`" for c in columns]


class MergeKeyError(ValueError):
    """Raised before any write when an upsert's key is missing, NULL or repeated."""


def _top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], pick: str, count_as: str | None = None
) -> DataFrame:
    keys, columns = list(keys), df.columns
    order = [c for c in order if c not in keys]
    rest = [c for c in columns if c not in keys and c not in order]
    ranked = f"{pick}(struct({', '.join(quoted(*order, *rest))})) AS {_TOP}"
    counted = [count_as] if count_as else []
    picked = df.groupBy(*keys).agg(F.expr(ranked), *[F.count(F.lit(1)).alias(c) for c in counted])
    found = [name if c in keys else f"{_TOP}.{name}" for c, name in zip(columns, quoted(*columns), strict=True)]
    return picked.selectExpr(*found, *quoted(*counted))


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """One row per distinct key: the greatest by ``order``, compared left to right.

    NULL ranks lowest in every position. Columns not named in ``order`` break any
    remaining tie in schema order, so the winner never depends on partitioning.
    NULL keys group together like any other key value. ``count_as`` adds a column
    with the number of rows each key had.
    """
    return _top_per_key(df, keys, order, "max", count_as)


def least_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct key: the least by ``order`` (NULL lowest), see ``greatest_per_key``."""
    return _top_per_key(df, keys, order, "min")


def require_merge_keys(df: DataFrame, keys: Sequence[str], what: str = "updates") -> None:
    """Refuse a merge source whose key columns are missing, NULL or repeated.

    Costs one aggregate over the source (the rows are about to be written anyway)
    and returns nothing when the keys are sound.
    """
    keys = list(keys)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise MergeKeyError(f"{what}: key column(s) {missing} not found in {df.columns}")
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    stats = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.max(any_null).alias("null_key"))
        .agg(F.max("rows").alias("max_rows"), F.max("null_key").alias("null_key"))
        .first()
    )
    if stats is None or stats["max_rows"] is None:
        return
    if stats["null_key"]:
        raise MergeKeyError(f"{what}: key column(s) {keys} hold NULL")
    if stats["max_rows"] > 1:
        raise MergeKeyError(f"{what}: key column(s) {keys} hold repeated values")


def upsert(target: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not among ``updates``, plus every update row.

    Matched target rows are replaced whole (all their copies), new keys are added
    and other target rows are kept unchanged, defects included. Nothing is deleted
    for lack of updates. Keys compare with ``=``, so a NULL target key never
    matches. Callers guard ``updates`` with ``require_merge_keys`` first.
    """
    keys = list(keys)
    if target is None:
        return updates
    update_keys = updates.select(*keys)
    kept = target.join(update_keys, on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(updates.select(*target.columns))


def keys_of(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL key values of ``df``."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.select(*keys).filter(cond).distinct()
