"""Booking-history analyses against brute force, and landing-line decoding."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tarmac.plans import bookings
from tarmac.plans.history import late_events
from tests.rows import BASE, raw_rows, ts


def _brute_force_late(rows):
    out = {}
    for e in rows:
        newer = [
            f for f in rows
            if f["booking_id"] == e["booking_id"]
            and f["event_timestamp"] > e["event_timestamp"]
            and f["_ingested_at"] < e["_ingested_at"]
        ]
        if newer:
            first = min(f["_ingested_at"] for f in newer)
            out[e["event_id"]] = (len(newer), int((e["_ingested_at"] - first).total_seconds() // 1))
    return out


def test_late_events_match_brute_force_with_split_windows(spark, tmp_path, monkeypatch):
    from tarmac.plans import history

    monkeypatch.setattr(history, "WINDOW_ROWS", 10)
    test_late_events_match_brute_force(spark, tmp_path)


def test_late_events_match_brute_force(spark, tmp_path):
    rnd = random.Random(7)
    start = ts("2026-01-01T00:00:00")
    clocks = [start + dt.timedelta(days=3 * i, seconds=rnd.randint(0, 999)) for i in range(11)]
    rows = []
    for i in range(400):
        # One hot booking holds a third of the events, as a skewed key would.
        booking = "HOT" if i % 3 == 0 else f"B{rnd.randint(1, 25)}"
        rows.append(
            {
                "event_id": f"e{i}",
                "booking_id": booking,
                "event_timestamp": start + dt.timedelta(hours=rnd.randint(0, 900)),
                "_ingested_at": rnd.choice(clocks),
            }
        )
    raw = raw_rows(spark, *rows)
    folder = tmp_path / "tables"
    raw.write.parquet(str(folder / "booking_events.parquet"))
    got = {
        r.event_id: (r.overtaken_by, r.lateness_seconds)
        for r in late_events(spark, str(folder)).collect()
    }
    assert got == _brute_force_late(rows)
    assert got


def test_rows_of_ordinary_bookings_are_shuffled_once_for_counting(spark):
    from tarmac.plans import history

    columns = "booking_id string, level int, block int, event_timestamp timestamp, _ingested_at timestamp, event_id string, is_data int"
    late, newer = ts("2026-01-01T00:00:00"), ts("2026-01-02T00:00:00")
    rows = [("B1", 0, 0, newer, late, None, 1), ("B1", 0, 0, late, newer, "e1", 0), ("B1", 0, 1, late, newer, None, 1)]
    counted = history._count_newer(spark.createDataFrame(rows, columns))
    assert [(r.event_id, r.newer) for r in counted.collect()] == [("e1", 1)]
    plan = counted._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") == 1 and "Join" not in plan


def test_broken_and_mistyped_lines_reach_quarantine(spark):
    raw = raw_rows(
        spark,
        {k: None for k in bookings.EVENT_FIELDS},
        {"passenger_count": None},
    )
    assert bookings.quarantine_events(raw).count() == 2
    assert bookings.valid_events(raw).count() == 0


def test_state_as_of_ignores_later_events(spark):
    raw = raw_rows(
        spark,
        {"event_id": "e1", "event_timestamp": ts("2026-06-01T00:00:00")},
        {"event_id": "e2", "event_timestamp": ts("2026-07-02T00:00:00"), "_ingested_at": BASE["_ingested_at"]},
    )
    clean = bookings.clean_events(raw)
    upto = clean.filter(F.col("event_timestamp") <= F.lit(ts("2026-07-01T00:00:00")))
    assert bookings.current_state(upto).first().event_id == "e1"
