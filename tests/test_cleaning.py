"""Normalization, row rules, fingerprints and deduplication of booking events."""

from __future__ import annotations

import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac.plans import bookings
from tests.rows import raw_rows, ts


def test_normalize_trims_and_fixes_case(spark):
    raw = raw_rows(
        spark,
        {
            "event_id": " e-7 ",
            "event_type": " Booking_Created ",
            "booking_id": " R5TT1",
            "flight_number": "zr41 ",
            "departure_airport": " osl",
            "arrival_airport": "vie ",
            "currency": " eur ",
            "booking_channel": " WEB ",
        },
    )
    row = bookings.normalize_events(raw).first()
    assert (row.event_id, row.event_type, row.booking_id) == ("e-7", "BOOKING_CREATED", "R5TT1")
    assert (row.flight_number, row.departure_airport, row.arrival_airport) == ("ZR41", "OSL", "VIE")
    assert (row.currency, row.booking_channel) == ("EUR", "web")


def test_normalize_keeps_null_and_other_whitespace_and_is_idempotent(spark):
    raw = raw_rows(
        spark,
        {"event_id": None, "booking_id": "   ", "departure_airport": "\tams", "arrival_airport": "lhr\n"},
    )
    once = bookings.normalize_events(raw)
    row = once.first()
    assert row.event_id is None and row.booking_id == ""
    assert row.departure_airport == "\tAMS" and row.arrival_airport == "LHR\n"
    twice = bookings.normalize_events(once)
    assert once.collect() == twice.collect()


def _failed(spark, **override):
    return bookings.rule_failures(raw_rows(spark, override)).first()


def test_base_row_is_valid(spark):
    row = _failed(spark)
    assert row.failed_rules == [] and row.is_valid


def test_failing_row_lists_rules_in_order(spark):
    row = _failed(
        spark,
        event_id="  ",
        arrival_airport="VIENNA",
        passenger_count=0,
        currency="NOK",
    )
    assert row.failed_rules == [
        "event_id_required",
        "valid_arrival_airport",
        "positive_passenger_count",
        "currency_is_eur",
    ]
    assert not row.is_valid


def test_every_rule_can_fail(spark):
    cases = {
        "event_id_required": {"event_id": "  "},
        "event_timestamp_required": {"event_timestamp": None},
        "departure_date_required": {"departure_date": None},
        "valid_arrival_airport": {"arrival_airport": "L1"},
        "different_airports": {"arrival_airport": "OSL"},
        "currency_is_eur": {"currency": "USD"},
    }
    for rule, override in cases.items():
        assert _failed(spark, **override).failed_rules == [rule]


def test_null_airport_fails_format_and_difference(spark):
    assert _failed(spark, departure_airport=None).failed_rules == [
        "valid_departure_airport",
        "different_airports",
    ]


def test_airport_pattern_rejects_leading_tab_and_accepts_final_newline(spark):
    assert _failed(spark, departure_airport="\tAMS").failed_rules == ["valid_departure_airport"]
    assert _failed(spark, departure_airport="AMS\n").failed_rules == []


def test_valid_and_invalid_rows_split_the_table(spark):
    raw = raw_rows(spark, {}, {"event_id": "evt-002", "currency": "USD"}, {"event_id": None})
    valid = bookings.valid_events(raw).count()
    invalid = bookings.invalid_events(raw).count()
    assert (valid, invalid) == (1, 2)


def test_fingerprint_is_stable_and_matches_its_text_form(spark):
    raw = raw_rows(spark, {"currency": "USD"}, {"currency": "USD", "event_id": "e-other"})
    first = bookings.quarantine_events(raw).select("event_id", "quarantine_id").collect()
    second = bookings.quarantine_events(raw).select("event_id", "quarantine_id").collect()
    assert sorted(first) == sorted(second)
    ids = {r.event_id: r.quarantine_id for r in first}
    assert ids["e-base"] != ids["e-other"]
    text = "||".join(
        [
            "e-base", "BOOKING_CREATED", "2026-11-05 18:25:00", "K7QX2", "ZR41", "OSL", "VIE",
            "2027-03-14", "3", "412.80", "USD", "app", "drop-a.jsonl",
        ]
    )
    assert ids["e-base"] == hashlib.sha256(text.encode()).hexdigest()


def test_fingerprint_text_does_not_depend_on_session_zone(spark):
    raw = raw_rows(spark, {"currency": "USD", "event_timestamp": ts("2026-12-01T09:00:00.250")})
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = bookings.quarantine_events(raw).first().quarantine_id
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert shifted == bookings.quarantine_events(raw).first().quarantine_id


def test_equal_bad_rows_collapse_within_a_file_only(spark):
    bad = {"currency": "USD"}
    raw = raw_rows(spark, bad, bad, {**bad, "_source_file": "drop-b.jsonl"})
    assert bookings.quarantine_events(raw).count() == 2


def test_latest_arrival_wins_deduplication(spark):
    raw = raw_rows(
        spark,
        {},
        {"amount": Decimal("130.00"), "_ingested_at": ts("2026-12-03T00:00:00"), "_source_file": "b2"},
    )
    assert bookings.clean_events(raw).first().amount == Decimal("130.00")


def test_invalid_redelivery_never_displaces_a_valid_copy(spark):
    raw = raw_rows(
        spark,
        {},
        {"currency": "USD", "_ingested_at": ts("2026-12-03T00:00:00"), "_source_file": "b2"},
    )
    clean = bookings.clean_events(raw).collect()
    assert [r.currency for r in clean] == ["EUR"]
    assert bookings.quarantine_events(raw).count() == 1


def test_tied_copies_pick_the_same_winner_under_any_partitioning(spark):
    raw = raw_rows(spark, {"amount": Decimal("1.00")}, {"amount": Decimal("2.00")})
    winners = set()
    for parts in (1, 2, 5):
        shuffled = raw.repartition(parts).orderBy(F.rand(parts))
        winners.add(bookings.clean_events(shuffled).first().amount)
    assert winners == {Decimal("2.00")}
