"""Table checks, merge-key guards and the upsert."""

from __future__ import annotations

import pytest

from tarmac.operators import keyed


def _star(spark, fact_rows):
    dates = spark.createDataFrame(
        [(20260901, "2026-09-01")], "date_key int, departure_date string"
    ).selectExpr("date_key", "to_date(departure_date) AS departure_date")
    flights = spark.createDataFrame(
        [("k1", "AL100", "AMS", "LHR", "AMS-LHR")],
        "flight_key string, flight_number string, departure_airport string, arrival_airport string, route string",
    )
    fact = spark.createDataFrame(
        fact_rows,
        "booking_id string, current_event_id string, date_key int, flight_key string, "
        "booking_status string, passenger_count int, amount double, currency string",
    )
    return dates, flights, fact


def test_merge_guards_refuse_missing_null_and_repeated_keys(spark):
    with pytest.raises(keyed.MergeKeyError):
        keyed.require_merge_keys(spark.createDataFrame([("e1",)], "other string"), ["event_id"])
    with pytest.raises(keyed.MergeKeyError):
        keyed.require_merge_keys(spark.createDataFrame([(None, 1)], "event_id string, n int"), ["event_id"])
    with pytest.raises(keyed.MergeKeyError):
        keyed.require_merge_keys(spark.createDataFrame([("e1",), ("e1",)], "event_id string"), ["event_id"])
    keyed.require_merge_keys(spark.createDataFrame([("e1",), ("e2",)], "event_id string"), ["event_id"])


def test_upsert_replaces_all_copies_adds_new_and_keeps_the_rest(spark):
    target = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "k string, v int")
    updates = spark.createDataFrame([("a", 10), ("c", 30)], "k string, v int")
    once = keyed.upsert(target, updates, ["k"])
    assert sorted(once.collect(), key=str) == sorted(
        [("a", 10), ("b", 2), (None, 3), ("c", 30)], key=str
    )
    twice = keyed.upsert(once, updates, ["k"])
    assert sorted(twice.collect(), key=str) == sorted(once.collect(), key=str)
    assert keyed.upsert(None, updates, ["k"]).count() == 2
