"""Physical-plan shape of the core jobs."""

from __future__ import annotations

import os

from tarmac.plans import refine, star_schema
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables():
    return os.path.join(data_root(), "sf0.001")


def test_top_row_per_key_combines_before_the_shuffle(spark):
    for job in (refine.clean_events, refine.current_booking_state):
        plan = _plan(job(spark, _tables()))
        assert "partial_max" in plan
        assert plan.index("Exchange hashpartitioning") < plan.rindex("partial_max")


def test_computed_fact_needs_no_join(spark):
    plan = _plan(star_schema.fact_booking(spark, _tables()))
    assert "Join" not in plan


def test_rules_filter_reaches_the_scan(spark):
    plan = _plan(refine.valid_events(spark, _tables()))
    assert "PushedFilters: [IsNotNull(event_timestamp), IsNotNull(departure_date)" in plan
