"""Row-level cleaning: normalization, rule evaluation, splitting and fingerprints.

Every operator is a pure ``DataFrame -> DataFrame`` function built from Catalyst
expressions; none of them shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tarmac.functions.fingerprint import row_fingerprint
from tarmac.functions.rules import Rule, all_pass, failed_rule_names
from tarmac.functions.text import normalized_text


def normalize(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Trim and case-map the text columns named in ``spec``; other columns pass.

    ``spec`` maps a column name to ``keep``, ``upper`` or ``lower``. One
    projection is produced, so the optimizer collapses it with its neighbours.
    """
    present = {c: case for c, case in spec.items() if c in df.columns}
    return df.withColumns({c: normalized_text(c, case) for c, case in present.items()})


def with_rule_results(
    df: DataFrame,
    rules: Sequence[Rule],
    failed_col: str = "failed_rules",
    valid_col: str = "is_valid",
) -> DataFrame:
    """Add the ordered list of failed rule names and a validity flag."""
    return df.withColumns({failed_col: failed_rule_names(rules), valid_col: all_pass(rules)})


def valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every rule.

    Filters on the conjunction of the rules directly, so no rule array is built
    for rows that are kept and the predicate stays in generated code.
    """
    return df.filter(all_pass(rules))


def invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing at least one rule, with ``failed_rules`` and ``is_valid``."""
    return with_rule_results(df.filter(~all_pass(rules)), rules)


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Disjoint and complete split into (valid rows, invalid rows with reasons)."""
    return valid_rows(df, rules), invalid_rows(df, rules)


def with_fingerprint(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Add a SHA-256 content fingerprint of ``columns`` (see ``row_fingerprint``)."""
    return df.withColumn(name, row_fingerprint(df, columns))
