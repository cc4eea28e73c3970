"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tarmac.plans import (
    quality,
    refine,
)
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "name", ["clean_events", "current_booking_state", "quarantine_events", "reconciliation"]
)
def test_core_chain_matches_at_larger_scale(spark, name):
    tables = os.path.join(data_root(), "sf0.01")
    assert_same_rows(getattr(refine, name)(spark, tables), getattr(refine, f"{name.upper()}_SQL"), tables)
