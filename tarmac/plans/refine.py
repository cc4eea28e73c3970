"""Jobs over the raw event table: normalization, rules, clean events and quarantine.

Each job takes the folder of the mart's tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.rules import all_pass, rule_flags
from tarmac.plans import bookings, event_sql
from tarmac.plans.tables import MartTables
from tarmac.sources.store import materialize


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings.conform_raw(MartTables(spark, tables_dir).raw_events)


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with ids, codes and channel trimmed and case-fixed."""
    return bookings.normalize_events(raw_events(spark, tables_dir))


def rule_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalized raw row with its failed rules and validity flag."""
    return bookings.rule_failures(raw_events(spark, tables_dir))


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized raw rows passing all 11 rules, before deduplication."""
    return bookings.valid_events(raw_events(spark, tables_dir))


def quarantine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows with reasons, one per content fingerprint."""
    return bookings.quarantine_events(raw_events(spark, tables_dir))


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events deduplicated by event_id, the latest arrival winning."""
    return bookings.clean_events(raw_events(spark, tables_dir))


def current_booking_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest clean event per booking by business time, with its status."""
    return bookings.current_state(clean_events(spark, tables_dir))


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each rule, all 11 rules listed, with the share of all rows.

    One aggregate over the raw table sums a 0/1 flag per rule; the one-row result
    is unpivoted into a row per rule.
    """
    normalized = normalize_events(spark, tables_dir)
    rules = bookings.event_rules()
    flags = normalized.select(*rule_flags(rules))
    totals = flags.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.sum(r.name).cast("bigint").alias(f"f{i}") for i, r in enumerate(rules)],
    )
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("rule_position"),
                    F.lit(r.name).alias("rule_name"),
                    F.coalesce(F.col(f"f{i}"), F.lit(0).cast("bigint")).alias("failed_rows"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return totals.select(per_rule.alias("r"), "total_rows").select(
        F.col("r.rule_position").cast("int").alias("rule_position"),
        F.col("r.rule_name").alias("rule_name"),
        F.col("r.failed_rows").alias("failed_rows"),
        F.col("total_rows"),
        (F.col("r.failed_rows") / F.col("total_rows")).cast("double").alias("failed_share"),
    )


def _one_row(metrics: list[tuple[str, DataFrame]], order: list[str]) -> DataFrame:
    """Combine single-value DataFrames ``(name, df[value])`` into one wide row.

    The values are unioned as (name, value) rows and pivoted with one global
    aggregate, so no cross join is needed.
    """
    tall = reduce(
        lambda a, b: a.unionByName(b),
        [df.select(F.lit(name).alias("metric"), F.col("value").cast("bigint")) for name, df in metrics],
    )
    return tall.agg(
        *[F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name) for name in order]
    )


def reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts from raw events through clean events, quarantine, state and star.

    raw = valid + invalid; valid = clean + removed_duplicates;
    invalid = quarantine + collapsed_invalid; current = fact + dropped.
    Clean events and the current state are materialized once and shared by the
    counts built on them.
    """
    raw = raw_events(spark, tables_dir)
    normalized = bookings.normalize_events(raw)
    rules = bookings.event_rules()
    split = normalized.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(all_pass(rules)).alias("valid_rows"),
    )
    clean = materialize(bookings.clean_events(raw))
    state = materialize(bookings.current_state(clean))
    quarantine = bookings.quarantine_events(raw)
    state_counts = state.agg(
        F.count(F.lit(1)).alias("current_bookings"),
        F.count_if(F.col("booking_status") == bookings.CANCELLED_STATUS).alias("cancelled_bookings"),
    )
    metrics = [
        ("raw_rows", split.select(F.col("raw_rows").alias("value"))),
        ("valid_rows", split.select(F.col("valid_rows").alias("value"))),
        ("clean_rows", clean.agg(F.count(F.lit(1)).alias("value"))),
        ("quarantine_rows", quarantine.agg(F.count(F.lit(1)).alias("value"))),
        ("current_bookings", state_counts.select(F.col("current_bookings").alias("value"))),
        ("cancelled_bookings", state_counts.select(F.col("cancelled_bookings").alias("value"))),
        ("fact_rows", bookings.fact_booking(state).agg(F.count(F.lit(1)).alias("value"))),
        ("dim_date_rows", bookings.dim_date(state).agg(F.count(F.lit(1)).alias("value"))),
        ("dim_flight_rows", bookings.dim_flight(state).agg(F.count(F.lit(1)).alias("value"))),
    ]
    wide = _one_row(metrics, [name for name, _ in metrics])
    return wide.select(
        "raw_rows",
        "valid_rows",
        (F.col("raw_rows") - F.col("valid_rows")).alias("invalid_rows"),
        "clean_rows",
        (F.col("valid_rows") - F.col("clean_rows")).alias("removed_duplicates"),
        "quarantine_rows",
        (F.col("raw_rows") - F.col("valid_rows") - F.col("quarantine_rows")).alias("collapsed_invalid"),
        "current_bookings",
        "cancelled_bookings",
        "fact_rows",
        (F.col("current_bookings") - F.col("fact_rows")).alias("dropped_bookings"),
        "dim_date_rows",
        "dim_flight_rows",
    )


# Reference SQL (DuckDB) stating what each job returns; the tests compare with it.
_RAW_COLS = ", ".join(bookings.RAW_COLUMNS)

NORMALIZE_EVENTS_SQL = event_sql.with_chain(event_sql.RULED, f"SELECT {_RAW_COLS} FROM normalized")

RULE_FAILURES_SQL = event_sql.with_chain(
    event_sql.RULED, f"SELECT {_RAW_COLS}, failed_rules, is_valid FROM ruled"
)

VALID_EVENTS_SQL = event_sql.with_chain(event_sql.CLEAN, "SELECT * FROM valid")

CLEAN_EVENTS_SQL = event_sql.with_chain(event_sql.CLEAN, "SELECT * FROM clean")

CURRENT_BOOKING_STATE_SQL = event_sql.with_chain(event_sql.CLEAN, "SELECT * FROM state")


def _fingerprint_sql() -> str:
    parts = []
    for f in bookings.RAW_SCHEMA.fields:
        if f.name not in bookings.FINGERPRINT_COLUMNS:
            continue
        kind = f.dataType.simpleString()
        if kind == "timestamp":
            text = event_sql.utc_text_sql(f.name)
        elif kind == "string":
            text = f.name
        else:
            text = f"CAST({f.name} AS VARCHAR)"
        parts.append(f"coalesce({text}, '<null>')")
    return "sha256(concat_ws('||', " + ", ".join(parts) + "))"


QUARANTINE_EVENTS_SQL = event_sql.with_chain(
    event_sql.RULED,
    f"""
SELECT {_RAW_COLS}, failed_rules, is_valid, {_fingerprint_sql()} AS quarantine_id
FROM ruled WHERE NOT is_valid
QUALIFY row_number() OVER (PARTITION BY quarantine_id ORDER BY _ingested_at DESC NULLS LAST) = 1
""",
)

RULE_FAILURE_COUNTS_SQL = event_sql.with_chain(
    event_sql.RULED,
    """
, names AS (
  SELECT * FROM (VALUES
    (1, 'event_id_required'), (2, 'booking_id_required'), (3, 'valid_event_type'),
    (4, 'event_timestamp_required'), (5, 'departure_date_required'),
    (6, 'valid_departure_airport'), (7, 'valid_arrival_airport'), (8, 'different_airports'),
    (9, 'positive_passenger_count'), (10, 'non_negative_amount'), (11, 'currency_is_eur')
  ) AS t(rule_position, rule_name)
),
total AS (SELECT count(*) AS total_rows FROM ruled)
SELECT CAST(n.rule_position AS INTEGER) AS rule_position, n.rule_name,
       CAST((SELECT count(*) FROM ruled r WHERE list_contains(r.failed_rules, n.rule_name)) AS BIGINT)
         AS failed_rows,
       CAST(t.total_rows AS BIGINT) AS total_rows,
       (SELECT count(*) FROM ruled r WHERE list_contains(r.failed_rules, n.rule_name))
         / t.total_rows AS failed_share
FROM names n, total t
""",
)

RECONCILIATION_SQL = event_sql.with_chain(
    event_sql.STAR,
    """
SELECT
  CAST((SELECT count(*) FROM ruled) AS BIGINT) AS raw_rows,
  CAST((SELECT count(*) FROM valid) AS BIGINT) AS valid_rows,
  CAST((SELECT count(*) FROM ruled WHERE NOT is_valid) AS BIGINT) AS invalid_rows,
  CAST((SELECT count(*) FROM clean) AS BIGINT) AS clean_rows,
  CAST((SELECT count(*) FROM valid) - (SELECT count(*) FROM clean) AS BIGINT) AS removed_duplicates,
  CAST((SELECT count(DISTINCT quarantine_id) FROM (
      SELECT """ + _fingerprint_sql() + """ AS quarantine_id FROM ruled WHERE NOT is_valid)) AS BIGINT)
    AS quarantine_rows,
  CAST((SELECT count(*) FROM ruled WHERE NOT is_valid) - (SELECT count(DISTINCT quarantine_id) FROM (
      SELECT """ + _fingerprint_sql() + """ AS quarantine_id FROM ruled WHERE NOT is_valid)) AS BIGINT)
    AS collapsed_invalid,
  CAST((SELECT count(*) FROM state) AS BIGINT) AS current_bookings,
  CAST((SELECT count(*) FROM state WHERE booking_status = 'CANCELLED') AS BIGINT) AS cancelled_bookings,
  CAST((SELECT count(*) FROM fact) AS BIGINT) AS fact_rows,
  CAST((SELECT count(*) FROM state) - (SELECT count(*) FROM fact) AS BIGINT) AS dropped_bookings,
  CAST((SELECT count(*) FROM dim_date) AS BIGINT) AS dim_date_rows,
  CAST((SELECT count(*) FROM dim_flight) AS BIGINT) AS dim_flight_rows
""",
)
