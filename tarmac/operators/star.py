"""Dimensional modelling: calendar dimension, hash-keyed dimension, key lookup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import calendar_columns
from tarmac.functions.fingerprint import key_hash


def calendar_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """One row per distinct non-NULL date of ``date_col`` with calendar attributes.

    Gaps between dates are not filled in. The distinct runs as a partial plus a
    final aggregate, so each task ships at most one row per date it saw.
    """
    dates = df.select(date_col).filter(F.col(date_col).isNotNull()).distinct()
    return dates.select(*calendar_columns(date_col))


def hash_keyed_dimension(
    df: DataFrame,
    natural_keys: Sequence[str],
    key_name: str,
    attributes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per distinct natural key with a SHA-256 surrogate key.

    The surrogate hashes the non-NULL natural key values joined by ``||``; a
    NULL part is a value of its own for the distinct. ``attributes`` adds derived
    columns after the natural keys.
    """
    natural_keys = list(natural_keys)
    distinct = df.select(*natural_keys).distinct()
    extra = [col.alias(name) for name, col in (attributes or {}).items()]
    return distinct.select(key_hash(natural_keys).alias(key_name), *natural_keys, *extra)


def lookup_surrogate_key(
    facts: DataFrame,
    dimension: DataFrame,
    natural_keys: Sequence[str],
    key_name: str,
) -> DataFrame:
    """Inner join of facts to a dimension on its natural key, adding the surrogate.

    NULL natural keys never match, so such facts drop out. Dimensions are small
    next to facts; adaptive execution broadcasts them when their measured size
    is under the broadcast threshold and shuffles both sides otherwise.
    """
    dim = dimension.select(*natural_keys, key_name)
    return facts.join(dim, on=list(natural_keys), how="inner")
