"""Ingest and data-quality monitoring over the raw event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.text import has_text
from tarmac.plans import bookings, event_sql
from tarmac.plans.refine import QUARANTINE_EVENTS_SQL, raw_events

_MICROS_PER_SECOND = 1_000_000
_LATE_AFTER_MICROS = 86_400 * _MICROS_PER_SECOND


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and blank values per raw column, as stored, in one aggregate pass."""
    raw = raw_events(spark, tables_dir)
    text = {f.name for f in bookings.RAW_SCHEMA.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, c in enumerate(raw.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if c in text:
            aggs.append(F.count_if(F.length(F.trim(F.col(c))) == 0).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
    profile = raw.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("column_position"),
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("null_rows"),
                    F.col(f"b{i}").alias("blank_rows"),
                )
                for i, c in enumerate(raw.columns)
            ]
        )
    )
    return profile.select(per_column.alias("r"), "total_rows").select(
        F.col("r.column_position").cast("int").alias("column_position"),
        "r.column_name",
        "r.null_rows",
        "r.blank_rows",
        "total_rows",
    )


def exact_repeat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records stored more than once with equal values in all 15 columns.

    Most records are unlike any other, so counting them before they are dealt out would
    only fill a task's memory with all it reads.
    """
    raw = raw_events(spark, tables_dir)
    groups = raw.repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("occurrences"))
    return groups.filter(F.col("occurrences") > 1)


def hot_bookings_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` bookings with the most raw rows, and their share of all rows.

    Rows are counted per normalized booking id with a partial aggregate, so the
    hottest key costs one row per map task; the top ``k`` are then taken with a
    bounded sort. The share's denominator is a scalar subquery over all rows.
    """
    raw = raw_events(spark, tables_dir)
    booking = bookings.normalize_events(raw).select("booking_id")
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = (
        booking.filter(has_text("booking_id"))
        .groupBy("booking_id")
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    )
    top = counts.orderBy(F.col("raw_rows").desc(), F.col("booking_id").asc()).limit(k)
    # The ranking window sees only the k rows kept by the limit.
    order = Window.orderBy(F.col("raw_rows").desc(), F.col("booking_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(order))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "booking_id",
        "raw_rows",
        (F.col("raw_rows") / total).cast("double").alias("row_share"),
    )


def ingest_volume_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valid and invalid rows and distinct event ids per ingested file."""
    ruled = bookings.rule_failures(raw_events(spark, tables_dir))
    per_file = ruled.groupBy("_source_file").agg(
        F.min("_ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("is_valid")).alias("valid_rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
        F.count_distinct(F.when(has_text("event_id"), F.col("event_id"))).alias("distinct_event_ids"),
    )
    return per_file


def quarantine_reasons_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per ingestion date and failed rule."""
    quarantine = bookings.quarantine_events(raw_events(spark, tables_dir))
    reasons = quarantine.select("_ingestion_date", F.explode("failed_rules").alias("rule_name"))
    return reasons.groupBy("_ingestion_date", "rule_name").agg(
        F.count(F.lit(1)).alias("quarantine_rows")
    )


def arrival_lag_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far arrival trails business time, per ingest batch (distinct clock)."""
    raw = raw_events(spark, tables_dir)
    lag = F.unix_micros("_ingested_at") - F.unix_micros("event_timestamp")
    per_batch = raw.groupBy("_ingested_at").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("_source_file").alias("files"),
        F.count_if(F.col("event_timestamp").isNull()).alias("untimed_rows"),
        F.count_if(lag > _LATE_AFTER_MICROS).alias("late_rows"),
        F.max(lag).alias("max_lag_micros"),
    )
    return per_batch.select(
        "_ingested_at",
        "raw_rows",
        "files",
        "untimed_rows",
        "late_rows",
        F.floor(F.col("max_lag_micros") / F.lit(_MICROS_PER_SECOND)).cast("bigint").alias("max_lag_seconds"),
    )


def quarantine_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each quarantined event: repaired, redundant, open or unidentified.

    An event is repaired when a valid delivery of its id arrived later, redundant when one
    was there already, and open while the clean events lack it.
    """
    raw = raw_events(spark, tables_dir)
    clean = bookings.clean_events(raw).select(
        "event_id", F.col("_ingested_at").alias("clean_at"), F.col("booking_id").alias("clean_booking_id")
    )
    resolution = (
        F.when(~F.coalesce(F.length("event_id") > 0, F.lit(False)), "unidentified")
        .when(F.col("clean_at").isNull(), "open")
        .when(F.col("clean_at") > F.col("_ingested_at"), "repaired")
        .otherwise("redundant")
    )
    return bookings.quarantine_events(raw).join(clean, "event_id", "left").select(
        "quarantine_id", "event_id", "booking_id", "failed_rules", "_ingested_at",
        resolution.alias("resolution"), "clean_booking_id",
    )


def repeat_offenders(flagged: DataFrame) -> DataFrame:
    """Files and channels whose share of rejected rows grew since the batch before.

    ``flagged`` are rows with ``is_valid``. A channel is compared with its own share
    in the last earlier batch that holds it, a file with the share of the whole
    preceding batch. The rows are counted once per batch, channel and file; all
    comparisons run on those counts.
    """
    counts = flagged.groupBy("_ingested_at", "booking_channel", "_source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(~F.col("is_valid")).alias("quarantined_rows")
    )
    totals = [F.sum("raw_rows").alias("raw_rows"), F.sum("quarantined_rows").alias("quarantined_rows")]
    share = (F.col("quarantined_rows") / F.col("raw_rows")).alias("quarantined_share")

    def per_source(kind: str, column: str) -> DataFrame:
        summed = counts.groupBy(F.col(column).alias("source"), "_ingested_at").agg(*totals)
        return summed.select(F.lit(kind).alias("source_kind"), "source", "_ingested_at", "raw_rows", "quarantined_rows", share)

    own = Window.partitionBy("source").orderBy("_ingested_at")
    channels = per_source("channel", "booking_channel").withColumn("previous_share", F.lag("quarantined_share").over(own))
    # One row per batch: finding the preceding one needs a single order over few rows.
    batches = counts.groupBy("_ingested_at").agg(*totals).select("_ingested_at", share)
    preceding = F.lag("quarantined_share").over(Window.orderBy("_ingested_at")).alias("previous_share")
    files = per_source("file", "_source_file").join(batches.select("_ingested_at", preceding), "_ingested_at")
    grown = channels.unionByName(files).filter(F.col("quarantined_share") > F.col("previous_share"))
    so_far = Window.partitionBy("source_kind", "source").orderBy("_ingested_at")
    return grown.select(
        "source_kind", "source", "_ingested_at", "raw_rows", "quarantined_rows", "quarantined_share", "previous_share",
        F.row_number().over(so_far).cast("bigint").alias("times_grown"),
    )


def quarantine_repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources of raw events whose quality fell from one ingest batch to the next."""
    return repeat_offenders(bookings.rule_failures(raw_events(spark, tables_dir)))


# Reference SQL (DuckDB) stating what each job returns; the tests compare with it.
def _quarantine_sql() -> str:
    return QUARANTINE_EVENTS_SQL


def _null_profile_sql() -> str:
    parts = []
    for i, f in enumerate(bookings.RAW_SCHEMA.fields, start=1):
        blank = (
            f"count(*) FILTER (WHERE length(trim({f.name}, ' ')) = 0)"
            if f.dataType.simpleString() == "string"
            else "0"
        )
        parts.append(
            f"SELECT CAST({i} AS INTEGER) AS column_position, '{f.name}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS null_rows, "
            f"CAST({blank} AS BIGINT) AS blank_rows, CAST(count(*) AS BIGINT) AS total_rows "
            f"FROM booking_events"
        )
    return "\nUNION ALL\n".join(parts)


RAW_NULL_PROFILE_SQL = _null_profile_sql()

EXACT_REPEAT_RECORDS_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS occurrences FROM booking_events
GROUP BY ALL HAVING count(*) > 1
"""

HOT_BOOKINGS_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY raw_rows DESC, booking_id ASC) AS INTEGER) AS rank,
       booking_id, raw_rows,
       raw_rows / (SELECT count(*) FROM booking_events) AS row_share
FROM (SELECT trim(booking_id, ' ') AS booking_id, CAST(count(*) AS BIGINT) AS raw_rows
      FROM booking_events
      WHERE length(trim(booking_id, ' ')) > 0
      GROUP BY 1)
ORDER BY raw_rows DESC, booking_id ASC
LIMIT 10
"""

INGEST_VOLUME_BY_FILE_SQL = event_sql.with_chain(
    event_sql.RULED,
    """
SELECT _source_file, min(_ingested_at) AS ingested_at, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid_rows,
       CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalid_rows,
       CAST(count(DISTINCT CASE WHEN length(event_id) > 0 THEN event_id END) AS BIGINT)
         AS distinct_event_ids
FROM ruled GROUP BY _source_file
""",
)

ARRIVAL_LAG_BY_BATCH_SQL = """
SELECT _ingested_at, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(DISTINCT _source_file) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) AS untimed_rows,
       CAST(count(*) FILTER (WHERE epoch_us(_ingested_at) - epoch_us(event_timestamp) > 86400000000)
            AS BIGINT) AS late_rows,
       CAST(floor(max(epoch_us(_ingested_at) - epoch_us(event_timestamp)) / 1000000) AS BIGINT)
         AS max_lag_seconds
FROM booking_events GROUP BY _ingested_at
"""


QUARANTINE_REASONS_BY_DAY_SQL = (
    "WITH q AS (\n"
    + _quarantine_sql()
    + ")\nSELECT _ingestion_date, rule_name, CAST(count(*) AS BIGINT) AS quarantine_rows\n"
    "FROM (SELECT _ingestion_date, unnest(failed_rules) AS rule_name FROM q) GROUP BY ALL\n"
)

QUARANTINE_BACKLOG_SQL = event_sql.with_chain(
    event_sql.CLEAN,
    f"""
SELECT q.quarantine_id, q.event_id, q.booking_id, q.failed_rules, q._ingested_at,
       CASE WHEN coalesce(q.event_id, '') = '' THEN 'unidentified'
            WHEN c.event_id IS NULL THEN 'open'
            WHEN c._ingested_at > q._ingested_at THEN 'repaired'
            ELSE 'redundant' END AS resolution,
       c.booking_id AS clean_booking_id
FROM ({QUARANTINE_EVENTS_SQL}) q LEFT JOIN clean c ON q.event_id = c.event_id
""",
)

QUARANTINE_REPEAT_OFFENDERS_SQL = event_sql.with_chain(
    event_sql.RULED
    + """,
channels AS (
  SELECT 'channel' AS source_kind, booking_channel AS source, _ingested_at, count(*) AS raw_rows,
         count(*) FILTER (WHERE NOT is_valid) AS quarantined_rows
  FROM ruled GROUP BY booking_channel, _ingested_at
),
batches AS (
  SELECT _ingested_at, lag(share) OVER (ORDER BY _ingested_at) AS previous_share
  FROM (SELECT _ingested_at, count(*) FILTER (WHERE NOT is_valid) / count(*) AS share FROM ruled GROUP BY 1)
),
shares AS (
  SELECT *, quarantined_rows / raw_rows AS quarantined_share,
         lag(quarantined_rows / raw_rows) OVER (PARTITION BY source ORDER BY _ingested_at) AS previous_share
  FROM channels
  UNION ALL
  SELECT f.*, quarantined_rows / raw_rows, b.previous_share
  FROM (SELECT 'file', _source_file, _ingested_at, count(*) AS raw_rows,
               count(*) FILTER (WHERE NOT is_valid) AS quarantined_rows
        FROM ruled GROUP BY _source_file, _ingested_at) f JOIN batches b USING (_ingested_at)
)""",
    """
SELECT source_kind, source, _ingested_at, raw_rows, quarantined_rows, quarantined_share, previous_share,
       row_number() OVER (PARTITION BY source_kind, source ORDER BY _ingested_at) AS times_grown
FROM shares WHERE quarantined_share > previous_share
""",
)
