"""Booking history and its reports on small made-up events."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac.plans import bookings
from tarmac.plans.versions import (
    booking_curve,
    booking_history,
    booking_versions,
    history_table,
    publish_history,
    revenue_bridge,
)
from tests.rows import raw_rows, ts


def events(spark, *changes: dict):
    return bookings.clean_events(raw_rows(spark, *changes))


def at(day: str, **fields) -> dict:
    moment = ts(f"2026-{day}T12:00:00")
    return {"event_id": f"e{day}", "event_timestamp": moment, "_ingested_at": moment, **fields}


def test_late_event_splits_the_interval_it_falls_into(spark, tmp_path):
    table = history_table(spark, str(tmp_path))
    first = [at("03-01"), at("03-20", passenger_count=4)]
    assert publish_history(table, events(spark, *first))
    late = {**at("03-10", passenger_count=9), "_ingested_at": ts("2026-04-01T00:00:00")}
    assert publish_history(table, events(spark, *first, late))
    rows = sorted(table.read().collect(), key=lambda r: r.version)
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.passenger_count, r.is_current) for r in rows] == [
        (1, 10, 3, False), (10, 20, 9, False), (20, None, 4, True)
    ]
    assert not publish_history(table, events(spark, *first, late))
    assert table.snapshots() == [1, 2]


def test_intervals_of_a_large_booking_meet(spark):
    start = ts("2026-01-01T00:00:00")
    changes = [{"event_id": f"e{i}", "event_timestamp": start + dt.timedelta(minutes=i * 7 % 2000)} for i in range(2000)]
    rows = sorted(booking_history(events(spark, *changes, at("05-05", booking_id="other"))).collect(), key=lambda r: (r.booking_id, r.version))
    large = [r for r in rows if r.booking_id != "other"]
    assert [r.version for r in large] == list(range(1, 2001))
    assert all(a.valid_to == b.valid_from for a, b in zip(large, large[1:], strict=False))
    assert [r.is_current for r in large] == [False] * 1999 + [True]


def test_revenue_bridge_tells_causes_apart(spark):
    clean = events(
        spark,
        at("01-05", amount=Decimal("100.00")),
        at("02-05", amount=Decimal("130.00")),
        at("03-05", event_type="BOOKING_CANCELLED", amount=Decimal("130.00")),
        at("03-09", event_type="BOOKING_CANCELLED", amount=Decimal("5.00")),
        at("04-05", event_type="BOOKING_UPDATED", amount=Decimal("90.00")),
        at("04-06", booking_id="never", event_type="BOOKING_CANCELLED"),
    )
    found = [tuple(map(float, r)) for r in revenue_bridge(booking_versions(clean)).orderBy("year", "month").collect()]
    assert found == [
        (2026, 1, 0, 100, 0, 0, 0, 100),
        (2026, 2, 100, 0, 30, 0, 0, 130),
        (2026, 3, 130, 0, 0, -130, 0, 0),
        (2026, 4, 0, 0, 0, 0, 90, 90),
    ]
    active = bookings.current_state(clean).filter(bookings.is_active()).agg(F.sum("amount")).first()[0]
    assert float(active) == found[-1][-1]


def test_curve_follows_a_booking_to_its_new_date(spark):
    clean = events(
        spark,
        at("05-01", departure_date=dt.date(2026, 7, 10)),
        at("06-20", departure_date=dt.date(2026, 7, 30)),
        at("07-29", departure_date=dt.date(2026, 7, 30), event_type="BOOKING_CANCELLED"),
    )
    curve = booking_curve(booking_history(clean), F.lit("2026-12-01").cast("date"))
    # 60 and 30 days before the 10th it was there; 30, 14 and 7 days before the 30th as well.
    assert {(r.days_before, r.bookings) for r in curve.collect()} == {(60, 1), (30, 2), (14, 1), (7, 1)}
    assert booking_curve(booking_history(clean), F.lit("2026-07-10").cast("date")).count() == 0
