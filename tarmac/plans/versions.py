"""Every state a booking has had, with the time it was valid, and reports over them.

A state holds from its event's business time until the booking's next one. A late
event takes its place by business time and so splits the interval of an earlier
state. Because each row also knows what follows it, reports need no search for
matching intervals: a row alone tells at which instants it held and what changed at
its end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import keyed
from tarmac.operators.ordering import with_successor
from tarmac.plans import bookings, event_sql
from tarmac.plans.refine import clean_events, raw_events
from tarmac.sources.store import SnapshotTable, new_run_folder

HISTORY_COLUMNS = [
    "booking_id", "version", "valid_from", "valid_to", "is_current", "event_id", "booking_status",
    "flight_number", "departure_airport", "arrival_airport", "departure_date", "passenger_count",
    "amount", "currency", "booking_channel",
]
MONEY = "decimal(20,2)"
# Days before departure at which the booking curve is read.
CURVE_DAYS = (120, 60, 30, 14, 7, 0)
SECONDS_PER_DAY = 86_400


def booking_versions(clean: DataFrame) -> DataFrame:
    """One row per booking and business time, with ``version``, ``booking_status`` and ``next``.

    Among events of a booking that share a business time the latest arrival wins,
    then the greatest ``event_id``. ``next`` holds the following state's
    ``event_timestamp``, ``event_type`` and ``amount``, null on the current one.
    """
    states = keyed.greatest_per_key(clean, ["booking_id", "event_timestamp"], ["_ingested_at", "event_id"])
    return with_successor(
        states, "booking_id", "event_timestamp", ["event_type", "amount"], "version", "next"
    ).withColumn("booking_status", bookings.booking_status())


def booking_history(clean: DataFrame) -> DataFrame:
    """The history table: a row per state with its validity interval, open for the current one."""
    return (
        booking_versions(clean)
        .withColumn("valid_from", F.col("event_timestamp"))
        .withColumn("valid_to", F.col("next.event_timestamp"))
        .withColumn("is_current", F.col("next").isNull())
        .select(*HISTORY_COLUMNS)
    )


def history_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{folder.rstrip('/')}/booking_history")


def publish_history(table: SnapshotTable, clean: DataFrame) -> bool:
    """Write the history of ``clean`` as the table's next snapshot; say whether it changed.

    Nothing is written when the stored history already holds exactly these rows.
    """
    history = booking_history(clean)
    stored = table.read()
    if stored is not None and fingerprint(stored) == fingerprint(history):
        return False
    table.write(history)
    return True


def fingerprint(history: DataFrame) -> tuple:
    """Row count and two order-free sums over hashes of whole rows."""
    row = [F.col(c) for c in HISTORY_COLUMNS]
    return tuple(
        history.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64(*row).cast("decimal(38,0)")),
            F.sum(F.xxhash64(F.lit(1), *row).cast("decimal(38,0)")),
        ).first()
    )


def publish_booking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history of all bookings after publishing it from the raw events."""
    table = history_table(spark, new_run_folder(spark, "booking-history"))
    publish_history(table, clean_events(spark, tables_dir))
    return table.read()


def utc_midnight(day: Column) -> Column:
    """The instant a date begins in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day) * SECONDS_PER_DAY)


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def booking_curve(history: DataFrame, before: Column, days: Sequence[int] = CURVE_DAYS) -> DataFrame:
    """Bookings on hand at each number of ``days`` before departure, per route and month.

    Only departures earlier than ``before`` count. A booking is on hand for a
    departure date while its state is active and names that date.
    """

    def held(n: Column) -> Column:
        instant = utc_midnight(F.date_sub(F.col("departure_date"), n))
        return (F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))

    active = history.filter(bookings.is_active() & (F.col("departure_date") < before))
    at = F.explode(F.filter(F.array(*[F.lit(d) for d in days]), held)).alias("days_before")
    return (
        active.select("departure_date", bookings.route().alias("route"), "passenger_count", "amount", at)
        .groupBy(F.year("departure_date").alias("year"), F.month("departure_date").alias("month"), "route", "days_before")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
            F.sum("amount").cast(MONEY).alias("revenue"),
        )
    )


def booking_curve_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How departed flights filled up, at six distances from departure."""
    last = raw_events(spark, tables_dir).agg(F.max("_ingestion_date")).first()[0]
    return booking_curve(booking_history(clean_events(spark, tables_dir)), F.lit(last).cast("date"))


def revenue_bridge(versions: DataFrame) -> DataFrame:
    """Monthly changes of booked revenue by cause, with the balance carried forward.

    A state is worth its amount while active, else nothing. Each row brings the
    change at its end, the first state of a booking also the one at its start.
    """

    def worth(event_type: str, amount: str) -> Column:
        return F.when(F.col(event_type) == bookings.CANCELLED, F.lit(0)).otherwise(F.coalesce(amount, F.lit(0))).cast(MONEY)

    was_active = F.col("event_type") != bookings.CANCELLED
    is_active = F.col("next.event_type") != bookings.CANCELLED
    cause = (
        F.when(was_active & is_active, "repriced")
        .when(was_active, "cancelled")
        .when(is_active, "reinstated")
    )
    difference = (worth("next.event_type", "next.amount") - worth("event_type", "amount")).cast(MONEY)
    start = F.struct(F.col("event_timestamp").alias("at"), F.lit("new").alias("cause"), worth("event_type", "amount").alias("change"))
    end = F.struct(F.col("next.event_timestamp").alias("at"), cause.alias("cause"), difference.alias("change"))
    none = F.lit(None).cast(f"struct<at:timestamp,cause:string,change:{MONEY}>")
    changes = F.array(F.when(F.col("version") == 1, start).otherwise(none), F.when(F.col("next").isNotNull(), end).otherwise(none))
    each = versions.select(F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c")).select("c.*")
    day = utc_day(F.col("at"))
    monthly = each.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("cause") == name, F.col("change"))), F.lit(0)).cast(MONEY).alias(f"{name}_revenue")
            for name in ("new", "repriced", "cancelled", "reinstated")
        ]
    )
    total = F.col("new_revenue") + F.col("repriced_revenue") + F.col("cancelled_revenue") + F.col("reinstated_revenue")
    # One row per month: the running balance needs a single order over few rows.
    closing = F.expr(
        "sum(new_revenue + repriced_revenue + cancelled_revenue + reinstated_revenue) OVER (ORDER BY year, month)"
    ).cast(MONEY)
    return monthly.withColumn("closing_revenue", closing).select(
        "year",
        "month",
        (F.col("closing_revenue") - total).cast(MONEY).alias("opening_revenue"),
        "new_revenue",
        "repriced_revenue",
        "cancelled_revenue",
        "reinstated_revenue",
        "closing_revenue",
    )


def monthly_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why booked revenue changed from month to month, from all bookings' histories."""
    return revenue_bridge(booking_versions(clean_events(spark, tables_dir)))


# Reference SQL (DuckDB) stating what each job returns; the tests compare with it.
_HISTORY = (
    event_sql.CLEAN
    + """,
versions AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (
    PARTITION BY booking_id, event_timestamp ORDER BY _ingested_at DESC, event_id DESC) = 1
),
history AS (
  SELECT booking_id,
         CAST(row_number() OVER w AS INTEGER) AS version,
         event_timestamp AS valid_from,
         lead(event_timestamp) OVER w AS valid_to,
         lead(event_timestamp) OVER w IS NULL AS is_current,
         event_id,
         CASE WHEN event_type = 'BOOKING_CANCELLED' THEN 'CANCELLED' ELSE 'ACTIVE' END AS booking_status,
         flight_number, departure_airport, arrival_airport, departure_date, passenger_count,
         amount, currency, booking_channel
  FROM versions WINDOW w AS (PARTITION BY booking_id ORDER BY event_timestamp)
)"""
)

PUBLISH_BOOKING_HISTORY_SQL = event_sql.with_chain(_HISTORY, "SELECT * FROM history")

BOOKING_CURVE_BY_ROUTE_SQL = event_sql.with_chain(
    _HISTORY,
    """
SELECT CAST(year(d.departure_date) AS INTEGER) AS year, CAST(month(d.departure_date) AS INTEGER) AS month,
       h.departure_airport || '-' || h.arrival_airport AS route, n.days_before,
       CAST(count(*) AS BIGINT) AS bookings, CAST(sum(h.passenger_count) AS BIGINT) AS passengers,
       CAST(sum(h.amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT departure_date FROM history
      WHERE departure_date < (SELECT max(_ingestion_date) FROM booking_events)) d
CROSS JOIN (SELECT CAST(unnest([120, 60, 30, 14, 7, 0]) AS INTEGER) AS days_before) n
JOIN history h ON h.departure_date = d.departure_date AND h.booking_status = 'ACTIVE'
  AND h.valid_from <= CAST(d.departure_date - n.days_before AS TIMESTAMPTZ)
  AND (h.valid_to IS NULL OR h.valid_to > CAST(d.departure_date - n.days_before AS TIMESTAMPTZ))
GROUP BY 1, 2, 3, 4
""",
)

MONTHLY_REVENUE_BRIDGE_SQL = event_sql.with_chain(
    _HISTORY
    + """,
worths AS (
  SELECT *, CASE WHEN booking_status = 'ACTIVE' THEN amount ELSE 0 END AS worth FROM history
),
changes AS (
  SELECT valid_from, booking_status AS status, lag(booking_status) OVER w AS before,
         worth - coalesce(lag(worth) OVER w, 0) AS change
  FROM worths WINDOW w AS (PARTITION BY booking_id ORDER BY version)
),
monthly AS (
  SELECT CAST(year(valid_from) AS INTEGER) AS year, CAST(month(valid_from) AS INTEGER) AS month,
         coalesce(sum(change) FILTER (WHERE before IS NULL), 0) AS new_revenue,
         coalesce(sum(change) FILTER (WHERE before = 'ACTIVE' AND status = 'ACTIVE'), 0) AS repriced_revenue,
         coalesce(sum(change) FILTER (WHERE before = 'ACTIVE' AND status = 'CANCELLED'), 0) AS cancelled_revenue,
         coalesce(sum(change) FILTER (WHERE before = 'CANCELLED' AND status = 'ACTIVE'), 0) AS reinstated_revenue,
         sum(change) AS change
  FROM changes GROUP BY 1, 2
)""",
    """
SELECT year, month, sum(change) OVER w - change AS opening_revenue,
       new_revenue, repriced_revenue, cancelled_revenue, reinstated_revenue,
       sum(change) OVER w AS closing_revenue
FROM monthly WINDOW w AS (ORDER BY year, month)
""",
)
