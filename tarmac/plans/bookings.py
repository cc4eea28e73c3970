"""The booking model: event schema, normalization, row rules and the star.

Raw booking events flow through these steps, each a lazy DataFrame transform:

    raw --normalize--> rules --valid--> dedupe by event_id --> clean events
                             --invalid--> fingerprint, one row per fingerprint --> quarantine
    clean --latest business time per booking--> current state --> dim_date, dim_flight, fact

Validation runs before deduplication, so an invalid redelivery never displaces a
valid copy of the same event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.calendar import date_key
from tarmac.functions.fingerprint import key_hash
from tarmac.functions.rules import Rule
from tarmac.functions.text import KEEP_CASE, LOWER_CASE, UPPER_CASE, has_text
from tarmac.operators import cleaning, keyed, star

# The 12 declared event fields, in schema order. Every field is nullable so that
# bad records land and are judged by the rules instead of failing the read.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("booking_id", T.StringType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("departure_airport", T.StringType()),
        T.StructField("arrival_airport", T.StringType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("booking_channel", T.StringType()),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Lineage added at ingestion: landed file, ingest batch clock and its UTC date.
LINEAGE_SCHEMA = T.StructType(
    [
        T.StructField("_source_file", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_ingestion_date", T.DateType()),
    ]
)
RAW_SCHEMA = T.StructType(EVENT_SCHEMA.fields + LINEAGE_SCHEMA.fields)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Ids keep their case; codes are upper-cased; the channel is lower-cased.
NORMALIZATION = {
    "event_id": KEEP_CASE,
    "booking_id": KEEP_CASE,
    "event_type": UPPER_CASE,
    "flight_number": UPPER_CASE,
    "departure_airport": UPPER_CASE,
    "arrival_airport": UPPER_CASE,
    "currency": UPPER_CASE,
    "booking_channel": LOWER_CASE,
}

CREATED = "BOOKING_CREATED"
UPDATED = "BOOKING_UPDATED"
CANCELLED = "BOOKING_CANCELLED"
# Event types a valid event may carry.
EVENT_TYPES = (CREATED, UPDATED, CANCELLED)
# Three upper-case letters; Java's ``$`` also accepts one final line terminator.
AIRPORT_PATTERN = "^[A-Z]{3}$"
# The only currency the mart reports in.
REPORTING_CURRENCY = "EUR"

ACTIVE = "ACTIVE"
CANCELLED_STATUS = "CANCELLED"


# Names of the 11 row rules in ``failed_rules`` order.
RULE_NAMES = [
    "event_id_required",
    "booking_id_required",
    "valid_event_type",
    "event_timestamp_required",
    "departure_date_required",
    "valid_departure_airport",
    "valid_arrival_airport",
    "different_airports",
    "positive_passenger_count",
    "non_negative_amount",
    "currency_is_eur",
]


def event_rules() -> list[Rule]:
    """The 11 row rules, in the order their names appear in ``failed_rules``."""
    c = F.col
    conditions = [
        has_text("event_id"),
        has_text("booking_id"),
        c("event_type").isin(*EVENT_TYPES),
        c("event_timestamp").isNotNull(),
        c("departure_date").isNotNull(),
        c("departure_airport").rlike(AIRPORT_PATTERN),
        c("arrival_airport").rlike(AIRPORT_PATTERN),
        c("departure_airport") != c("arrival_airport"),
        c("passenger_count") > 0,
        c("amount") >= 0,
        c("currency") == REPORTING_CURRENCY,
    ]
    return [Rule(name, cond) for name, cond in zip(RULE_NAMES, conditions, strict=True)]


# Winner among deliveries of one event_id: the latest arrival, then the latest
# business time, then the greatest file; the payload breaks any remaining tie.
DELIVERY_ORDER = ["_ingested_at", "event_timestamp", "_source_file"]
# Winner among the clean events of one booking: the latest business time, then
# the latest arrival, then the greatest event_id as text.
STATE_ORDER = ["event_timestamp", "_ingested_at", "event_id"]
# Content fingerprint of a rejected record: the event fields and its file.
FINGERPRINT_COLUMNS = EVENT_FIELDS + ["_source_file"]

DIM_DATE_COLUMNS = [
    "date_key", "departure_date", "year", "quarter", "month", "month_name", "day_of_month",
    "day_of_week",
]
FLIGHT_NATURAL_KEY = ["flight_number", "departure_airport", "arrival_airport"]
DIM_FLIGHT_COLUMNS = ["flight_key", *FLIGHT_NATURAL_KEY, "route"]
FACT_COLUMNS = [
    "booking_id", "current_event_id", "date_key", "flight_key", "event_timestamp",
    "booking_status", "passenger_count", "amount", "currency", "booking_channel",
]


def conform_raw(raw: DataFrame) -> DataFrame:
    """Select the 15 raw columns in schema order with their declared types."""
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def normalize_events(raw: DataFrame) -> DataFrame:
    """Trim ids, codes and channel and fix their case; one row per input row."""
    return cleaning.normalize(raw, NORMALIZATION)


def rule_failures(raw: DataFrame) -> DataFrame:
    """Normalized rows with ``failed_rules`` (rule order) and ``is_valid``."""
    return cleaning.with_rule_results(normalize_events(raw), event_rules())


def valid_events(raw: DataFrame) -> DataFrame:
    """Normalized rows passing all rules; repeats and redeliveries kept."""
    return cleaning.valid_rows(normalize_events(raw), event_rules())


def invalid_events(raw: DataFrame) -> DataFrame:
    """Normalized rows failing a rule, with ``failed_rules`` and ``is_valid``."""
    return cleaning.invalid_rows(normalize_events(raw), event_rules())


def with_quarantine_id(invalid: DataFrame) -> DataFrame:
    """Add the content fingerprint ``quarantine_id`` to rejected rows."""
    return cleaning.with_fingerprint(invalid, FINGERPRINT_COLUMNS, "quarantine_id")


def quarantine_events(raw: DataFrame, count_as: str | None = None) -> DataFrame:
    """Rejected rows with reasons, one per fingerprint, the latest arrival kept.

    Equal bad records in one file collapse; in different files they stay apart,
    because the file path is part of the fingerprint. ``count_as`` adds a column with
    the number of raw rows behind each one.
    """
    tagged = with_quarantine_id(invalid_events(raw))
    return keyed.greatest_per_key(tagged, ["quarantine_id"], ["_ingested_at"], count_as)


def dedupe_deliveries(valid: DataFrame, count_as: str | None = None) -> DataFrame:
    """One row per event_id among valid rows: the last arrival wins."""
    return keyed.greatest_per_key(valid, ["event_id"], DELIVERY_ORDER, count_as)


def clean_events(raw: DataFrame, count_as: str | None = None) -> DataFrame:
    """The clean event table: valid rows deduplicated by event_id.

    ``count_as`` adds a column with the number of deliveries of each event.
    """
    return dedupe_deliveries(valid_events(raw), count_as)


def booking_status(event_type: str = "event_type") -> F.Column:
    """CANCELLED when the event cancels the booking, otherwise ACTIVE."""
    return F.when(F.col(event_type) == CANCELLED, F.lit(CANCELLED_STATUS)).otherwise(F.lit(ACTIVE))


def current_state(clean: DataFrame) -> DataFrame:
    """Latest clean event per booking by business time, with ``booking_status``.

    A late event (one arriving after a newer one) never displaces it; a later
    update after a cancellation reactivates the booking.
    """
    latest = keyed.greatest_per_key(clean, ["booking_id"], STATE_ORDER)
    return latest.withColumn("booking_status", booking_status())


def dim_date(state: DataFrame) -> DataFrame:
    """Date dimension: one row per non-NULL departure date of the state."""
    return star.calendar_dimension(state, "departure_date")


def route(dep: str = "departure_airport", arr: str = "arrival_airport") -> F.Column:
    return F.concat(F.col(dep), F.lit("-"), F.col(arr))


def dim_flight(state: DataFrame) -> DataFrame:
    """Flight dimension: one SHA-256-keyed row per flight number and route."""
    return star.hash_keyed_dimension(
        state, FLIGHT_NATURAL_KEY, "flight_key", {"route": route()}
    )


def fact_booking(state: DataFrame) -> DataFrame:
    """Booking fact: one row per current booking that finds both dimension rows.

    Both dimensions are derived from this same state, so the inner joins to them
    keep exactly the bookings with non-NULL lookup columns, and each key equals
    the one its dimension computes. The keys are therefore derived in place,
    which avoids two joins and two more evaluations of the state.
    """
    matched = state.filter(
        F.col("departure_date").isNotNull()
        & F.col("flight_number").isNotNull()
        & F.col("departure_airport").isNotNull()
        & F.col("arrival_airport").isNotNull()
    )
    return matched.select(
        "booking_id",
        F.col("event_id").alias("current_event_id"),
        date_key("departure_date").alias("date_key"),
        key_hash(FLIGHT_NATURAL_KEY).alias("flight_key"),
        "event_timestamp",
        "booking_status",
        "passenger_count",
        "amount",
        "currency",
        "booking_channel",
    )


def fact_from_dimensions(state: DataFrame, dates: DataFrame, flights: DataFrame) -> DataFrame:
    """Booking fact by joining the state to given dimensions on natural keys."""
    with_date = star.lookup_surrogate_key(state, dates, ["departure_date"], "date_key")
    with_flight = star.lookup_surrogate_key(with_date, flights, FLIGHT_NATURAL_KEY, "flight_key")
    return with_flight.select(
        "booking_id",
        F.col("event_id").alias("current_event_id"),
        "date_key",
        "flight_key",
        "event_timestamp",
        "booking_status",
        "passenger_count",
        "amount",
        "currency",
        "booking_channel",
    )


def fact_with_attributes(state: DataFrame) -> DataFrame:
    """Fact rows of the state with the date and flight attributes reports group by."""
    fact_rows = state.filter(
        F.col("departure_date").isNotNull()
        & F.col("flight_number").isNotNull()
        & F.col("departure_airport").isNotNull()
        & F.col("arrival_airport").isNotNull()
    )
    d = F.col("departure_date")
    return fact_rows.select(
        "booking_id",
        F.col("event_id").alias("current_event_id"),
        "booking_status",
        "departure_date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofweek(d).alias("day_of_week"),
        "flight_number",
        "departure_airport",
        "arrival_airport",
        route().alias("route"),
        "passenger_count",
        "amount",
        "currency",
        "booking_channel",
    )


def is_active() -> F.Column:
    return F.col("booking_status") == ACTIVE
