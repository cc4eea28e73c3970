"""String expressions used to normalize codes and identifiers.

All helpers return Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How a text column is normalized: spaces trimmed, then the case left alone,
# upper-cased or lower-cased.
KEEP_CASE = "keep"
UPPER_CASE = "upper"
LOWER_CASE = "lower"


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only.

    Spark's ``trim`` strips the ASCII space and nothing else, so tabs, line
    breaks and no-break spaces survive; the validation rules rely on that.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col)


def normalized_text(col: str, case: str) -> Column:
    """Trim a text column and apply the requested case mapping."""
    stripped = strip_spaces(col)
    if case == UPPER_CASE:
        return F.upper(stripped)
    if case == LOWER_CASE:
        return F.lower(stripped)
    if case == KEEP_CASE:
        return stripped
    raise ValueError(f"unknown case mapping {case!r} for column {col!r}")


def is_blank(col: Column | str) -> Column:
    """True for text that is empty or made only of ASCII spaces (NULL stays NULL)."""
    return F.length(strip_spaces(col)) == 0


def has_text(col: Column | str) -> Column:
    """True when the value is neither NULL nor empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) > 0)
