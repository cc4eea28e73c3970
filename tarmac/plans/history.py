"""Analyses of each booking's clean event history.

Per-booking questions are answered with aggregates (``max``/``min`` of structs,
conditional counts), which Spark pre-aggregates before the shuffle; a booking
that holds a large share of all events is reduced on the map side instead of
being sorted whole in one task. Questions about arrival order first reduce the
events to one row per booking and ingest batch.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.plans import bookings, event_sql
from tarmac.plans.refine import clean_events, raw_events
from tarmac.sources.store import materialize

# Business time at which ``booking_state_as_of`` reconstructs bookings by default.
DEFAULT_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def _state_key(*extra: str) -> Column:
    """The current-state order as a struct (greatest = winner), plus extra fields."""
    return F.struct(*[F.col(c) for c in bookings.STATE_ORDER], *[F.col(c) for c in extra])


def booking_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events by type, first and last business time and current status per booking."""
    clean = clean_events(spark, tables_dir)
    typ = F.col("event_type")
    summary = clean.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(typ == bookings.CREATED).alias("created_count"),
        F.count_if(typ == bookings.UPDATED).alias("updated_count"),
        F.count_if(typ == bookings.CANCELLED).alias("cancelled_count"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.max(_state_key("event_type")).alias("winner"),
    )
    return summary.select(
        "booking_id",
        "event_count",
        "created_count",
        "updated_count",
        "cancelled_count",
        "first_event_at",
        "last_event_at",
        F.col("winner.event_id").alias("current_event_id"),
        bookings.booking_status("winner.event_type").alias("current_status"),
    )


def reactivated_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active bookings with a cancellation ordered before their winning event."""
    clean = clean_events(spark, tables_dir)
    is_cancel = F.col("event_type") == bookings.CANCELLED
    summary = clean.groupBy("booking_id").agg(
        F.max(_state_key("event_type")).alias("winner"),
        F.max(F.when(is_cancel, _state_key())).alias("last_cancel"),
    )
    reactivated = summary.filter(
        (F.col("winner.event_type") != bookings.CANCELLED) & F.col("last_cancel").isNotNull()
    )
    return reactivated.select(
        "booking_id",
        F.col("winner.event_id").alias("current_event_id"),
        F.col("last_cancel.event_id").alias("last_cancel_event_id"),
        F.col("last_cancel.event_timestamp").alias("last_cancel_at"),
    )


def bookings_without_creation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose clean history holds no creation event."""
    clean = clean_events(spark, tables_dir)
    summary = clean.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("event_type") == bookings.CREATED).alias("created"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max(_state_key("event_type")).alias("winner"),
    )
    return summary.filter(F.col("created") == 0).select(
        "booking_id",
        "event_count",
        "first_event_at",
        bookings.booking_status("winner.event_type").alias("current_status"),
    )


def amount_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First clean amount and passengers of each booking against the current ones."""
    clean = clean_events(spark, tables_dir)
    summary = clean.groupBy("booking_id").agg(
        F.min(_state_key("amount", "passenger_count")).alias("first"),
        F.max(_state_key("amount", "passenger_count")).alias("current"),
    )
    return summary.select(
        "booking_id",
        F.col("first.event_id").alias("first_event_id"),
        F.col("first.amount").alias("first_amount"),
        F.col("current.event_id").alias("current_event_id"),
        F.col("current.amount").alias("current_amount"),
        (F.col("current.amount") - F.col("first.amount")).alias("amount_change"),
        (F.col("current.passenger_count") - F.col("first.passenger_count")).alias("passenger_change"),
    )


def late_arrival_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose current state comes from an event that was not their last arrival."""
    clean = clean_events(spark, tables_dir)
    per_clock = clean.groupBy("booking_id", "_ingested_at").agg(
        F.count(F.lit(1)).alias("arrivals"), F.max(_state_key()).alias("best")
    )
    winner = F.max("best").over(Window.partitionBy("booking_id"))
    later = per_clock.withColumn("winner", winner).filter(F.col("_ingested_at") > F.col("winner._ingested_at"))
    return later.groupBy("booking_id", "winner").agg(
        F.max("_ingested_at").alias("last_ingested_at"),
        F.sum("arrivals").cast("bigint").alias("later_arrivals"),
    ).select(
        "booking_id",
        F.col("winner.event_id").alias("current_event_id"),
        F.col("winner._ingested_at").alias("winner_ingested_at"),
        "last_ingested_at",
        "later_arrivals",
    )


def event_time_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose winner was chosen among several events at the latest business time.

    Events are counted per booking, business time and arrival clock, then rolled up
    twice; the count of the latest clock tells whether arrival alone decides.
    """
    clean = clean_events(spark, tables_dir)
    per_clock = clean.groupBy("booking_id", "event_timestamp", "_ingested_at").agg(
        F.count(F.lit(1)).alias("events"), F.max("event_id").alias("best_id")
    )
    per_time = per_clock.groupBy("booking_id", "event_timestamp").agg(
        F.sum("events").cast("bigint").alias("tied_events"),
        F.max(F.struct("_ingested_at", "events", "best_id")).alias("latest_clock"),
    )
    top = per_time.groupBy("booking_id").agg(
        F.max(F.struct("event_timestamp", "tied_events", "latest_clock")).alias("top")
    )
    return top.select("booking_id", "top.tied_events", "top.latest_clock").filter("tied_events >= 2").select(
        "booking_id",
        "tied_events",
        F.when(F.col("latest_clock.events") == 1, F.lit("ingested_at"))
        .otherwise(F.lit("event_id"))
        .alias("decided_by"),
        F.col("latest_clock.best_id").alias("current_event_id"),
    )


def _with_newest_before(clean: DataFrame) -> DataFrame:
    """Bookings and arrival clocks at which an event was late, with the newest earlier event.

    ``newest_before`` is the latest business time among the booking's events of all
    earlier clocks; an event of the clock is late exactly when it is older than that.
    """
    per_clock = clean.groupBy("booking_id", "_ingested_at").agg(
        F.min("event_timestamp").alias("oldest"), F.max("event_timestamp").alias("newest")
    )
    earlier = Window.partitionBy("booking_id").orderBy("_ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        per_clock.withColumn("newest_before", F.max("newest").over(earlier))
        .filter("oldest < newest_before")
        .select("booking_id", "_ingested_at", "newest_before")
    )


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events that arrived after a newer event of the same booking had arrived.

    An event e is late when its booking has events f with ``f.ts > e.ts`` and
    ``f.arrival < e.arrival``; ``overtaken_by`` counts them. This is a 2-D
    dominance count, computed without pairing events: arrival clocks are ranked,
    and the ranks below e's are covered by at most one dyadic block per level
    (as in a Fenwick tree). Events of bookings with a late event are placed in
    their block on each level (data rows); each late event asks the blocks covering
    its prefix (query rows). A running count over each (booking, level, block),
    ordered by business time, gives the newer events per block (see
    ``_count_newer`` for how a hot block is split); the counts are summed over the
    levels. Rows grow as n log(number of clocks), never as pairs.
    """
    # Deliveries compete by these columns first; what follows them only decides between
    # rows that agree in all that is read here.
    valid = bookings.valid_events(raw_events(spark, tables_dir)).select(
        "event_id", "event_type", "event_timestamp", "booking_id", "_source_file", "_ingested_at"
    )
    clean = materialize(
        bookings.dedupe_deliveries(valid).select("event_id", "booking_id", "event_timestamp", "_ingested_at")
    )
    # Arrival clocks are ingest batch times: one per batch, few next to events,
    # so ranking them in a single window partition is cheap.
    clocks = clean.select("_ingested_at").distinct()
    ranked_clocks = clocks.withColumn(
        "arrival_rank", (F.row_number().over(Window.orderBy("_ingested_at")) - 1).cast("int")
    )
    top_rank = ranked_clocks.select(F.max("arrival_rank")).scalar()
    levels = F.when(top_rank > 0, F.floor(F.log2(top_rank)).cast("int") + 1).otherwise(F.lit(1))
    overtaken = materialize(_with_newest_before(clean))
    late_bookings = overtaken.select("booking_id").distinct()
    events = (
        clean.join(late_bookings, "booking_id", "left_semi")
        .join(overtaken, ["booking_id", "_ingested_at"], "left")
        .withColumn("late", F.coalesce(F.col("event_timestamp") < F.col("newest_before"), F.lit(False)))
        .join(ranked_clocks, "_ingested_at")
        .withColumn("levels", levels)
    )

    level_ids = F.sequence(F.lit(0), F.col("levels") - 1)
    r = F.col("arrival_rank")
    entries = events.select(
        "event_id",
        "booking_id",
        "event_timestamp",
        "_ingested_at",
        F.explode(
            F.transform(
                level_ids,
                lambda lv: F.struct(
                    lv.alias("level"),
                    F.call_function("shiftright", r, lv).alias("block"),
                    (F.col("late") & (F.call_function("shiftright", r, lv) % 2 == 1)).alias("asks"),
                ),
            )
        ).alias("e"),
    )
    data_rows = entries.select(
        "booking_id",
        F.col("e.level").alias("level"),
        F.col("e.block").alias("block"),
        "event_timestamp",
        "_ingested_at",
        F.lit(None).cast("string").alias("event_id"),
        F.lit(1).alias("is_data"),
    )
    query_rows = entries.filter(F.col("e.asks")).select(
        "booking_id",
        F.col("e.level").alias("level"),
        (F.col("e.block") - 1).alias("block"),
        "event_timestamp",
        "_ingested_at",
        "event_id",
        F.lit(0).alias("is_data"),
    )
    answered = _count_newer(data_rows.unionByName(query_rows))
    per_event = answered.groupBy("event_id").agg(
        F.sum("newer").cast("bigint").alias("overtaken_by"),
        F.min("first_newer_arrival").alias("first_newer_arrival"),
    )
    return per_event.join(clean, "event_id").select(
        "event_id",
        "booking_id",
        "event_timestamp",
        "_ingested_at",
        "overtaken_by",
        F.floor(
            (F.unix_micros("_ingested_at") - F.unix_micros("first_newer_arrival")) / F.lit(1_000_000)
        )
        .cast("bigint")
        .alias("lateness_seconds"),
    )


# Data rows that one business-time range of a (booking, level, block) window is to hold.
WINDOW_ROWS = 1_000_000


BLOCK = ["booking_id", "level", "block"]


def _count_newer(rows: DataFrame) -> DataFrame:
    """For each query row, the data rows of its block with a newer business time.

    Every event has one data row on the lowest level, so these tell which bookings may have
    a block above ``WINDOW_ROWS`` data rows. They are few if any, and only they are cut into
    ranges; the rows of all others move once, to the window of their block.
    """
    events = rows.filter("is_data = 1 AND level = 0").groupBy("booking_id").agg(F.count(F.lit(1)).alias("n"))
    large = materialize(events.filter(F.col("n") > WINDOW_ROWS).select("booking_id"))
    if large.isEmpty():
        return _count_newer_in_blocks(rows)
    few = F.broadcast(large)
    return _count_newer_in_blocks(rows.join(few, "booking_id", "left_anti")).unionByName(
        _count_newer_in_ranges(rows.join(few, "booking_id", "left_semi"))
    )


def _count_newer_in_blocks(rows: DataFrame) -> DataFrame:
    """The count as a running window over each block in business-time order.

    A query sorts before the data at equal times, so only strictly newer events count.
    """
    newer = (
        Window.partitionBy(*BLOCK)
        .orderBy(F.col("event_timestamp").desc(), F.col("is_data").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    arrival = F.when(F.col("is_data") == 1, F.col("_ingested_at"))
    counted = rows.withColumns({"newer": F.sum("is_data").over(newer), "first_newer_arrival": F.min(arrival).over(newer)})
    return counted.filter("is_data = 0").select("event_id", "newer", "first_newer_arrival")


def _count_newer_in_ranges(rows: DataFrame) -> DataFrame:
    """The same count for bookings with so many events that a block may be too large for one task.

    A block of a hot booking can hold half of its events, so blocks above ``WINDOW_ROWS`` data
    rows are cut into business-time ranges at approximate quantiles, as many as the
    largest block needs to keep its ranges at that size. Data rows in newer ranges
    are counted from per-range totals, rows in the query's own range from a running
    window over that range alone. Equal times always share a range.
    """
    block = BLOCK
    micros = F.unix_micros("event_timestamp")
    data = rows.filter(F.col("is_data") == 1)
    sizes = data.groupBy(*block).agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.agg(F.max("n")).first()[0] or 0
    ranges = largest // WINDOW_ROWS + 2
    fractions = [i / ranges for i in range(1, ranges)]
    cuts = (
        data.join(sizes.filter(F.col("n") > WINDOW_ROWS), block, "left_semi")
        .groupBy(*block)
        .agg(F.percentile_approx(micros, fractions, 10 * ranges).alias("cuts"))
    )
    ranged = rows.join(cuts, block, "left").withColumn(
        "time_range",
        F.size(F.filter(F.coalesce(F.col("cuts"), F.array().cast("array<bigint>")), lambda c: c <= micros)),
    ).drop("cuts")
    in_range = (
        Window.partitionBy(*block, "time_range")
        .orderBy(F.col("event_timestamp").desc(), F.col("is_data").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    data_arrival = F.when(F.col("is_data") == 1, F.col("_ingested_at"))
    counted = ranged.withColumn("newer_here", F.sum("is_data").over(in_range)).withColumn(
        "first_here", F.min(data_arrival).over(in_range)
    )
    per_range = ranged.groupBy(*block, "time_range").agg(
        F.sum("is_data").alias("range_rows"), F.min(data_arrival).alias("range_first")
    )
    above = Window.partitionBy(*block).orderBy(F.col("time_range").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = per_range.select(
        *block,
        "time_range",
        F.coalesce(F.sum("range_rows").over(above), F.lit(0)).alias("newer_above"),
        F.min("range_first").over(above).alias("first_above"),
    )
    queries = counted.filter(F.col("is_data") == 0).join(prefix, [*block, "time_range"], "left")
    return queries.select(
        "event_id",
        (F.col("newer_here") + F.coalesce(F.col("newer_above"), F.lit(0))).alias("newer"),
        F.least(F.col("first_here"), F.col("first_above")).alias("first_newer_arrival"),
    )


def conflicting_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids whose valid deliveries differ in at least one event field.

    Deliveries are first grouped per distinct payload (a partial aggregate), then
    per event id; a field differs when its least and greatest values (NULL being
    a value) are not equal.
    """
    valid = bookings.valid_events(raw_events(spark, tables_dir))
    fields = bookings.EVENT_FIELDS
    payload_fields = [f for f in fields if f != "event_id"]
    per_payload = valid.groupBy(*fields).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.struct("_ingested_at", "_source_file", "_ingestion_date")).alias("best"),
    )
    winner_key = F.struct(
        F.col("best._ingested_at"),
        F.col("event_timestamp"),
        F.col("best._source_file"),
        *[F.col(f) for f in payload_fields if f != "event_timestamp"],
        F.col("best._ingestion_date"),
    )
    per_event = per_payload.groupBy("event_id").agg(
        F.sum("copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("distinct_payloads"),
        F.max(winner_key).alias("winner"),
        *[
            (F.min(F.struct(F.col(f))) != F.max(F.struct(F.col(f)))).alias(f"d_{f}")
            for f in payload_fields
        ],
    )
    differing = F.filter(
        F.array(*[F.when(F.col(f"d_{f}"), F.lit(f)) for f in payload_fields]),
        lambda v: v.isNotNull(),
    )
    return per_event.filter(F.col("distinct_payloads") > 1).select(
        "event_id",
        "copies",
        "distinct_payloads",
        differing.alias("differing_fields"),
        F.col("winner._source_file").alias("winner_source_file"),
    )


def booking_state_as_of(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Each booking's state as of a business time, from clean events up to it."""
    clean = clean_events(spark, tables_dir)
    upto = clean.filter(F.col("event_timestamp") <= F.lit(as_of))
    state = bookings.current_state(upto)
    return state.select(
        "booking_id",
        F.col("event_id").alias("current_event_id"),
        "event_timestamp",
        "event_type",
        "booking_status",
        "departure_date",
        "flight_number",
        "passenger_count",
        "amount",
    )


# Reference SQL (DuckDB) stating what each job returns; the tests compare with it.
_ORDERED = """
ordered AS (
  SELECT *, row_number() OVER (
      PARTITION BY booking_id
      ORDER BY event_timestamp DESC NULLS LAST, _ingested_at DESC NULLS LAST,
               event_id DESC NULLS LAST) AS pos_desc,
    row_number() OVER (
      PARTITION BY booking_id
      ORDER BY event_timestamp ASC NULLS FIRST, _ingested_at ASC NULLS FIRST,
               event_id ASC NULLS FIRST) AS pos_asc
  FROM clean
)"""

BOOKING_LIFECYCLE_SQL = event_sql.with_chain(
    event_sql.CLEAN,
    """
SELECT c.booking_id,
  CAST(count(*) AS BIGINT) AS event_count,
  CAST(count(*) FILTER (WHERE c.event_type = 'BOOKING_CREATED') AS BIGINT) AS created_count,
  CAST(count(*) FILTER (WHERE c.event_type = 'BOOKING_UPDATED') AS BIGINT) AS updated_count,
  CAST(count(*) FILTER (WHERE c.event_type = 'BOOKING_CANCELLED') AS BIGINT) AS cancelled_count,
  min(c.event_timestamp) AS first_event_at, max(c.event_timestamp) AS last_event_at,
  any_value(s.event_id) AS current_event_id, any_value(s.booking_status) AS current_status
FROM clean c JOIN state s USING (booking_id)
GROUP BY c.booking_id
""",
)

REACTIVATED_BOOKINGS_SQL = event_sql.with_chain(
    event_sql.CLEAN + "," + _ORDERED,
    """
SELECT s.booking_id, s.event_id AS current_event_id,
       arg_min(o.event_id, o.pos_desc) AS last_cancel_event_id,
       arg_min(o.event_timestamp, o.pos_desc) AS last_cancel_at
FROM state s JOIN ordered o ON o.booking_id = s.booking_id
WHERE s.booking_status = 'ACTIVE' AND o.event_type = 'BOOKING_CANCELLED' AND o.pos_desc > 1
GROUP BY s.booking_id, s.event_id
""",
)

BOOKINGS_WITHOUT_CREATION_SQL = event_sql.with_chain(
    event_sql.CLEAN,
    """
SELECT c.booking_id, CAST(count(*) AS BIGINT) AS event_count,
       min(c.event_timestamp) AS first_event_at, any_value(s.booking_status) AS current_status
FROM clean c JOIN state s USING (booking_id)
GROUP BY c.booking_id
HAVING count(*) FILTER (WHERE c.event_type = 'BOOKING_CREATED') = 0
""",
)

AMOUNT_CHANGES_SQL = event_sql.with_chain(
    event_sql.CLEAN + "," + _ORDERED,
    """
SELECT f.booking_id, f.event_id AS first_event_id, f.amount AS first_amount,
       l.event_id AS current_event_id, l.amount AS current_amount,
       CAST(l.amount - f.amount AS DECIMAL(11,2)) AS amount_change,
       CAST(l.passenger_count - f.passenger_count AS INTEGER) AS passenger_change
FROM ordered f JOIN ordered l ON f.booking_id = l.booking_id
WHERE f.pos_asc = 1 AND l.pos_desc = 1
""",
)

LATE_ARRIVAL_WINNERS_SQL = event_sql.with_chain(
    event_sql.CLEAN,
    """
SELECT s.booking_id, s.event_id AS current_event_id, s._ingested_at AS winner_ingested_at,
       max(c._ingested_at) AS last_ingested_at,
       CAST(count(*) FILTER (WHERE c._ingested_at > s._ingested_at) AS BIGINT) AS later_arrivals
FROM state s JOIN clean c USING (booking_id)
GROUP BY s.booking_id, s.event_id, s._ingested_at
HAVING s._ingested_at < max(c._ingested_at)
""",
)

EVENT_TIME_TIES_SQL = event_sql.with_chain(
    event_sql.CLEAN,
    """
, top AS (
  SELECT c.* FROM clean c
  WHERE c.event_timestamp = (SELECT max(event_timestamp) FROM clean x WHERE x.booking_id = c.booking_id)
)
SELECT t.booking_id, CAST(count(*) AS BIGINT) AS tied_events,
  CASE WHEN count(*) FILTER (WHERE t._ingested_at = (SELECT max(_ingested_at) FROM top y
                                                      WHERE y.booking_id = t.booking_id)) = 1
       THEN 'ingested_at' ELSE 'event_id' END AS decided_by,
  any_value(s.event_id) AS current_event_id
FROM top t JOIN state s USING (booking_id)
GROUP BY t.booking_id
HAVING count(*) >= 2
""",
)

# The brute-force pairing below is the oracle for the dyadic counting of late_events.
LATE_EVENTS_SQL = event_sql.with_chain(
    event_sql.CLEAN,
    """
SELECT e.event_id, e.booking_id, e.event_timestamp, e._ingested_at,
       CAST(count(*) AS BIGINT) AS overtaken_by,
       CAST(floor((epoch_us(e._ingested_at) - min(epoch_us(f._ingested_at))) / 1000000) AS BIGINT)
         AS lateness_seconds
FROM clean e JOIN clean f
  ON f.booking_id = e.booking_id AND f.event_timestamp > e.event_timestamp
 AND f._ingested_at < e._ingested_at
GROUP BY e.event_id, e.booking_id, e.event_timestamp, e._ingested_at
""",
)

CONFLICTING_REDELIVERIES_SQL = event_sql.with_chain(
    event_sql.CLEAN,
    """
SELECT v.event_id, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT (v.event_type, v.event_timestamp, v.booking_id, v.flight_number,
       v.departure_airport, v.arrival_airport, v.departure_date, v.passenger_count, v.amount,
       v.currency, v.booking_channel)) AS BIGINT) AS distinct_payloads,
  list_filter([
    CASE WHEN count(DISTINCT (v.event_type,)) > 1 THEN 'event_type' END,
    CASE WHEN count(DISTINCT (v.event_timestamp,)) > 1 THEN 'event_timestamp' END,
    CASE WHEN count(DISTINCT (v.booking_id,)) > 1 THEN 'booking_id' END,
    CASE WHEN count(DISTINCT (v.flight_number,)) > 1 THEN 'flight_number' END,
    CASE WHEN count(DISTINCT (v.departure_airport,)) > 1 THEN 'departure_airport' END,
    CASE WHEN count(DISTINCT (v.arrival_airport,)) > 1 THEN 'arrival_airport' END,
    CASE WHEN count(DISTINCT (v.departure_date,)) > 1 THEN 'departure_date' END,
    CASE WHEN count(DISTINCT (v.passenger_count,)) > 1 THEN 'passenger_count' END,
    CASE WHEN count(DISTINCT (v.amount,)) > 1 THEN 'amount' END,
    CASE WHEN count(DISTINCT (v.currency,)) > 1 THEN 'currency' END,
    CASE WHEN count(DISTINCT (v.booking_channel,)) > 1 THEN 'booking_channel' END
  ], lambda x: x IS NOT NULL)::VARCHAR[] AS differing_fields,
  any_value(c._source_file) AS winner_source_file
FROM valid v JOIN clean c USING (event_id)
GROUP BY v.event_id
HAVING count(DISTINCT (v.event_type, v.event_timestamp, v.booking_id, v.flight_number,
       v.departure_airport, v.arrival_airport, v.departure_date, v.passenger_count, v.amount,
       v.currency, v.booking_channel)) > 1
""",
)

BOOKING_STATE_AS_OF_SQL = event_sql.with_chain(
    event_sql.CLEAN,
    """
SELECT booking_id, event_id AS current_event_id, event_timestamp, event_type,
       CASE WHEN event_type = 'BOOKING_CANCELLED' THEN 'CANCELLED' ELSE 'ACTIVE' END
         AS booking_status,
       departure_date, flight_number, passenger_count, amount
FROM clean
WHERE event_timestamp <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
QUALIFY row_number() OVER (
  PARTITION BY booking_id
  ORDER BY event_timestamp DESC NULLS LAST, _ingested_at DESC NULLS LAST,
           event_id DESC NULLS LAST) = 1
""",
)
