"""Named row rules: boolean expressions where a NULL outcome counts as failure."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named condition that a valid row satisfies."""

    name: str
    condition: Column


def passes(condition: Column) -> Column:
    """Collapse three-valued logic: a condition that meets NULL fails."""
    return F.coalesce(condition, F.lit(False))


def all_pass(rules: Sequence[Rule]) -> Column:
    """True exactly when every rule passes."""
    if not rules:
        return F.lit(True)
    return reduce(lambda a, b: a & b, (passes(r.condition) for r in rules))


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Array of the names of failing rules, in rule order; empty when none fail."""
    if not rules:
        return F.array().cast("array<string>")
    flagged = F.array(*[F.when(~passes(r.condition), F.lit(r.name)) for r in rules])
    return F.filter(flagged, lambda name: name.isNotNull())


def rule_flags(rules: Sequence[Rule]) -> list[Column]:
    """One integer column per rule: 1 when the row fails it, else 0."""
    return [F.when(passes(r.condition), 0).otherwise(1).alias(r.name) for r in rules]
