"""Current booking state, the star and the revenue report on small made-up rows."""

from __future__ import annotations

import hashlib

import datetime as dt

from tarmac.plans import bookings
from tests.rows import raw_rows, ts


def _state(spark, *rows):
    return bookings.current_state(bookings.clean_events(raw_rows(spark, *rows)))


def test_create_update_cancel_gives_cancelled(spark):
    state = _state(
        spark,
        {"event_id": "e1"},
        {"event_id": "e2", "event_type": "BOOKING_UPDATED", "event_timestamp": ts("2026-12-02T10:00:00")},
        {"event_id": "e3", "event_type": "BOOKING_CANCELLED", "event_timestamp": ts("2026-12-03T10:00:00")},
        {"event_id": "e4", "booking_id": "M3HD8"},
    )
    status = {r.booking_id: (r.event_id, r.booking_status) for r in state.collect()}
    assert status == {"K7QX2": ("e3", "CANCELLED"), "M3HD8": ("e4", "ACTIVE")}


def test_late_event_does_not_displace_a_newer_one(spark):
    state = _state(
        spark,
        {"event_id": "e5", "event_timestamp": ts("2026-12-02T10:00:00")},
        {"event_id": "e9", "event_timestamp": ts("2026-12-02T09:30:00"), "_ingested_at": ts("2026-12-04T00:00:00")},
    )
    assert state.first().event_id == "e5"


def test_update_after_cancellation_reactivates(spark):
    state = _state(
        spark,
        {"event_id": "e1", "event_type": "BOOKING_CANCELLED"},
        {"event_id": "e2", "event_type": "BOOKING_UPDATED", "event_timestamp": ts("2026-12-05T00:00:00")},
    )
    assert state.first().booking_status == "ACTIVE"


def test_event_id_breaks_time_ties_as_text(spark):
    state = _state(spark, {"event_id": "evt-9"}, {"event_id": "evt-10"})
    assert state.first().event_id == "evt-9"


def test_date_dimension_attributes(spark):
    state = _state(
        spark,
        {"event_id": "e1", "departure_date": dt.date(2026, 9, 14)},
        {"event_id": "e2", "booking_id": "B2", "departure_date": dt.date(2026, 9, 14)},
        {"event_id": "e3", "booking_id": "B3", "departure_date": dt.date(2026, 9, 1)},
    )
    rows = {r.date_key: r for r in bookings.dim_date(state).collect()}
    assert set(rows) == {20260914, 20260901}
    d = rows[20260914]
    assert (d.year, d.quarter, d.month, d.month_name, d.day_of_month, d.day_of_week) == (
        2026, 3, 9, "September", 14, 2,
    )


def test_flight_dimension_keys_and_routes(spark):
    state = _state(
        spark,
        {"event_id": "e1"},
        {"event_id": "e2", "booking_id": "B2", "arrival_airport": "CDG"},
        {"event_id": "e3", "booking_id": "B3", "flight_number": None},
    )
    rows = {(r.flight_number, r.route): r.flight_key for r in bookings.dim_flight(state).collect()}
    assert rows[("ZR41", "OSL-VIE")] == hashlib.sha256(b"ZR41||OSL||VIE").hexdigest()
    assert (None, "OSL-VIE") in rows and rows[(None, "OSL-VIE")] == hashlib.sha256(b"OSL||VIE").hexdigest()
    assert len(rows) == 3


def test_fact_keeps_cancelled_and_drops_null_flight(spark):
    state = _state(
        spark,
        {"event_id": "e1", "event_type": "BOOKING_CANCELLED"},
        {"event_id": "e2", "booking_id": "B2"},
        {"event_id": "e3", "booking_id": "B3", "flight_number": None},
    )
    fact = {r.booking_id: r for r in bookings.fact_booking(state).collect()}
    assert set(fact) == {"K7QX2", "B2"}
    assert fact["K7QX2"].booking_status == "CANCELLED"
    joined = bookings.fact_from_dimensions(state, bookings.dim_date(state), bookings.dim_flight(state))
    assert sorted(joined.collect()) == sorted(bookings.fact_booking(state).collect())
