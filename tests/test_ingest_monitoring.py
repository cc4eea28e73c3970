"""Ingest audit and repeat offenders on small made-up tables."""

from __future__ import annotations

import json

from tarmac.plans import bookings, monitoring
from tarmac.plans.monitoring import repeat_offenders
from tests.rows import ts


def record(n: int, passengers: int = 2) -> str:
    return json.dumps({"event_id": f"e{n}", "passenger_count": passengers})


def test_offenders_are_compared_across_skipped_batches(spark):
    days = {d: ts(f"2026-08-0{d}T00:00:00") for d in range(1, 5)}
    # day, channel, file, valid rows, rejected rows
    groups = [(1, None, "a", 9, 1), (2, "web", "b", 1, 1), (3, None, "c", 8, 2), (4, None, "d", 5, 5), (4, "web", "d", 1, 1)]
    rows = [(days[d], c, f, ok) for d, c, f, good, bad in groups for ok in [True] * good + [False] * bad]
    flagged = spark.createDataFrame(rows, "_ingested_at timestamp, booking_channel string, _source_file string, is_valid boolean")
    found = {(r.source_kind, r.source, r._ingested_at.day): (r.previous_share, r.quarantined_share, r.times_grown) for r in repeat_offenders(flagged).collect()}
    assert found == {
        ("channel", None, 3): (0.1, 0.2, 1),
        ("channel", None, 4): (0.2, 0.5, 2),
        ("file", "b", 2): (0.1, 0.5, 1),
        ("file", "d", 4): (0.2, 0.5, 1),
    }


def test_repeats_are_counted_after_records_are_dealt_out(spark, sf001, capsys):
    monitoring.exact_repeat_records(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert plan.rfind("Aggregate") < plan.find("Exchange")
