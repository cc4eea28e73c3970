"""Estimates against exact answers, and the models against held-out truth."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from tarmac.plans import bookings
from tarmac.plans.models import first_known_features, flag_amount_anomalies, score_cancellations
from tarmac.plans.refine import clean_events, raw_events
from tests.conftest import data_root
from tests.rows import raw_rows, ts


def _sf01():
    return os.path.join(data_root(), "sf0.01")


def _bookings_with_outcomes(spark, n, seed):
    """Clean events made up for the test: agents cancel more, and so do short lead times.

    Two thirds depart before the last event and show their outcome; of the later ones
    only the creation is known, and the true outcome is returned apart.
    """
    rnd = random.Random(seed)
    rows, truth = [], {}
    for i in range(n):
        channel, lead = rnd.choice(["web", "app", "agent"]), rnd.randint(20, 120)
        risk = -2.5 + (3.0 if channel == "agent" else 0.0) + (1.5 if lead < 40 else 0.0)
        cancelled = rnd.random() < 1 / (1 + math.exp(-risk))
        later = i % 3 == 0
        departs = dt.date(2026, 9, 1) + dt.timedelta(days=rnd.randint(1, 15) * (1 if later else -1))
        created = dt.datetime.combine(departs, dt.time(9), dt.timezone.utc) - dt.timedelta(days=lead)
        event = {"booking_id": f"B{i}", "booking_channel": channel, "departure_date": departs}
        rows.append(event | {"event_id": f"c{i}", "event_timestamp": created})
        if later:
            truth[f"B{i}"] = cancelled
        elif cancelled:
            gone = {"event_id": f"x{i}", "event_timestamp": created + dt.timedelta(days=3)}
            rows.append(event | gone | {"event_type": "BOOKING_CANCELLED"})
    last = {"booking_id": "LAST", "event_id": "last", "event_timestamp": ts("2026-09-01T00:00:00")}
    return raw_rows(spark, *rows, last), truth


def test_cancellation_model_beats_the_base_rate_on_later_bookings(spark):
    events, truth = _bookings_with_outcomes(spark, 3000, 11)
    scores = {r.booking_id: r.cancel_probability for r in score_cancellations(first_known_features(events)).collect()}
    assert set(scores) == set(truth) | {"LAST"}

    def loss(guess):
        return -sum(math.log(guess(b) if y else 1 - guess(b)) for b, y in truth.items()) / len(truth)

    base = sum(truth.values()) / len(truth)
    assert loss(scores.__getitem__) < 0.9 * loss(lambda _: base)


def test_later_events_do_not_change_what_a_score_rests_on(spark):
    created = {"event_id": "a", "event_timestamp": ts("2026-06-01T00:00:00")}
    gone = {"event_id": "b", "event_timestamp": ts("2026-06-02T00:00:00"), "event_type": "BOOKING_CANCELLED", "amount": None}
    inputs = ["first_channel", "first_route", "lead_days", "log_amount", "first_passengers"]
    before = first_known_features(raw_rows(spark, created)).select(*inputs).collect()
    assert first_known_features(raw_rows(spark, created, gone)).select(*inputs).collect() == before
    assert first_known_features(raw_rows(spark, gone)).count() == 0


def test_anomaly_flags_catch_injected_prices(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(1200):
        route = f"R{i % 6}"
        pax = rnd.randint(1, 4)
        lead = float(rnd.randint(1, 200))
        price = (50 + 20 * (i % 6)) * pax * (1 + 0.002 * lead) * math.exp(rnd.gauss(0, 0.05))
        if i % 200 == 7:
            price *= 8
        rows.append((f"B{i}", route, pax, lead, round(price, 2)))
    df = spark.createDataFrame(
        rows, "booking_id string, route string, passenger_count int, lead_days double, amount double"
    ).select(
        "booking_id", "route", "passenger_count", "lead_days",
        F.col("amount").cast("decimal(10,2)").alias("amount"),
        F.log(F.col("passenger_count").cast("double")).alias("log_passengers"),
    )
    flagged = {r.booking_id for r in flag_amount_anomalies(df).filter("is_anomaly").collect()}
    injected = {f"B{i}" for i in range(1200) if i % 200 == 7}
    assert injected <= flagged
    assert len(flagged - injected) <= 12
