"""Canonical text forms of values and SHA-256 row fingerprints.

The text forms do not depend on the session time zone, so a fingerprint is the
same on every cluster that computes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "<null>"
SEPARATOR = "||"
_MICROS_PER_DAY = 86_400_000_000


def utc_timestamp_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` of an instant in UTC, trailing zeros dropped.

    The instant is split into a UTC day and a time of day with integer arithmetic
    on epoch microseconds, then rebuilt as a zone-less timestamp whose string
    form is the canonical one.
    """
    micros = F.unix_micros(col)
    time_of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    day = ((micros - time_of_day) / F.lit(_MICROS_PER_DAY)).cast("int")
    midnight = F.date_from_unix_date(day).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", time_of_day, midnight).cast("string")


def canonical_text(col: str, data_type: T.DataType) -> Column:
    """Text form of one value for hashing; NULL becomes ``<null>``."""
    c = F.col(col)
    if isinstance(data_type, T.TimestampType):
        text = utc_timestamp_text(c)
    elif isinstance(data_type, T.StringType):
        text = c
    else:
        # Dates print as yyyy-MM-dd, decimals keep their scale, integers are plain digits.
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def row_fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the canonical texts of ``columns`` joined by ``||``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [canonical_text(c, types[c]) for c in columns]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def key_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of the non-NULL values joined by ``||`` (NULL parts are left out)."""
    return F.sha2(F.concat_ws(SEPARATOR, *[F.col(c) for c in columns]), 256)
