"""Small booking events built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tarmac.plans import bookings

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


BASE = {
    "event_id": "e-base",
    "event_type": "BOOKING_CREATED",
    "event_timestamp": ts("2026-11-05T18:25:00"),
    "booking_id": "K7QX2",
    "flight_number": "ZR41",
    "departure_airport": "OSL",
    "arrival_airport": "VIE",
    "departure_date": dt.date(2027, 3, 14),
    "passenger_count": 3,
    "amount": Decimal("412.80"),
    "currency": "EUR",
    "booking_channel": "app",
    "_source_file": "drop-a.jsonl",
    "_ingested_at": ts("2026-11-06T02:00:00"),
    "_ingestion_date": dt.date(2026, 11, 6),
}


def raw_rows(spark, *overrides: dict):
    """Raw event rows: the base row with each override applied."""
    rows = []
    for o in overrides:
        row = dict(BASE)
        row.update(o)
        rows.append(tuple(row[c] for c in bookings.RAW_COLUMNS))
    return spark.createDataFrame(rows, bookings.RAW_SCHEMA)
