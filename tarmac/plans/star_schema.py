"""The star computed from raw events: dimensions, fact and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.checks import Check, enforce, run_checks
from tarmac.plans import bookings, event_sql
from tarmac.plans.refine import current_booking_state
from tarmac.sources.store import materialize


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per departure date of the current booking state."""
    return bookings.dim_date(current_booking_state(spark, tables_dir))


def dim_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hash-keyed row per flight number and route of the current state."""
    return bookings.dim_flight(current_booking_state(spark, tables_dir))


def fact_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current booking with dimension keys, status and measures."""
    return bookings.fact_booking(current_booking_state(spark, tables_dir))


def star_join_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The computed fact widened with its date and flight attributes, one row per booking."""
    wide = bookings.fact_with_attributes(current_booking_state(spark, tables_dir))
    return wide.select(
        "booking_id",
        "booking_status",
        "departure_date",
        "year",
        "month",
        "day_of_week",
        "flight_number",
        "route",
        "passenger_count",
        "amount",
        "booking_channel",
    )


def dropped_from_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bookings the fact leaves out, with the reason.

    The fact keeps a booking exactly when its departure date and all three
    flight columns are present, so the dropped set is the complementary filter
    of the same state, with no join.
    """
    state = current_booking_state(spark, tables_dir)
    dropped = state.filter(
        ~(
            F.col("departure_date").isNotNull()
            & F.col("flight_number").isNotNull()
            & F.col("departure_airport").isNotNull()
            & F.col("arrival_airport").isNotNull()
        )
    )
    return dropped.select(
        "booking_id",
        F.col("event_id").alias("current_event_id"),
        F.when(F.col("flight_number").isNull(), F.lit("null_flight_number"))
        .otherwise(F.lit("no_dimension_match"))
        .alias("reason"),
        "booking_status",
    )


def star_suite(date_table: str, flight_table: str, fact_table: str) -> list[Check]:
    """The 14 star checks in suite order, naming the three tables as given."""
    d, f, b = "dim_date", "dim_flight", "fact_booking"
    return [
        Check(d, "not_empty", table_name=date_table),
        Check(f, "not_empty", table_name=flight_table),
        Check(b, "not_empty", table_name=fact_table),
        Check(d, "not_null", ("date_key", "departure_date"), table_name=date_table),
        Check(f, "not_null", tuple(bookings.DIM_FLIGHT_COLUMNS), table_name=flight_table),
        Check(
            b,
            "not_null",
            ("booking_id", "current_event_id", "date_key", "flight_key", "booking_status",
             "passenger_count", "amount", "currency"),
            table_name=fact_table,
        ),
        Check(d, "unique", ("date_key",), table_name=date_table),
        Check(d, "unique", ("departure_date",), table_name=date_table),
        Check(f, "unique", ("flight_key",), table_name=flight_table),
        Check(f, "unique", tuple(bookings.FLIGHT_NATURAL_KEY), table_name=flight_table),
        Check(b, "unique", ("booking_id",), table_name=fact_table),
        Check(b, "foreign_key", ("date_key",), d, ("date_key",), table_name=fact_table),
        Check(b, "foreign_key", ("flight_key",), f, ("flight_key",), table_name=fact_table),
        Check(b, "non_negative", ("passenger_count", "amount"), table_name=fact_table),
    ]


def star_report(
    dates: DataFrame,
    flights: DataFrame,
    facts: DataFrame,
    names: tuple[str, str, str] = ("dim_date", "dim_flight", "fact_booking"),
) -> DataFrame:
    """The 14-check report over a date dimension, flight dimension and fact."""
    tables = {"dim_date": dates, "dim_flight": flights, "fact_booking": facts}
    return run_checks(star_suite(*names), tables)


def validate_star_tables(
    dates: DataFrame,
    flights: DataFrame,
    facts: DataFrame,
    names: tuple[str, str, str] = ("dim_date", "dim_flight", "fact_booking"),
) -> DataFrame:
    """Evaluate all 14 checks, raise on the first failure, return the report."""
    report = star_report(dates, flights, facts, names)
    enforce(report)
    return report


def validate_computed_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14-check report on the star freshly computed from raw events.

    The state feeding all three tables is materialized once, so the 14 check
    branches read it instead of each deriving it from raw events. The report
    lists every check with its violations; pass it to
    ``tarmac.operators.checks.enforce`` (or call ``validate_star_tables``) to
    raise ``DataQualityError`` naming the first failed check in suite order.
    """
    state = materialize(current_booking_state(spark, tables_dir))
    return star_report(
        bookings.dim_date(state), bookings.dim_flight(state), bookings.fact_booking(state)
    )


# Reference SQL (DuckDB) stating what each job returns; the tests compare with it.
DIM_DATE_SQL = event_sql.with_chain(event_sql.STAR, "SELECT * FROM dim_date")

DIM_FLIGHT_SQL = event_sql.with_chain(event_sql.STAR, "SELECT * FROM dim_flight")

FACT_BOOKING_SQL = event_sql.with_chain(event_sql.STAR, "SELECT * FROM fact")

STAR_JOIN_BOOKINGS_SQL = event_sql.with_chain(
    event_sql.STAR,
    """
SELECT booking_id, booking_status, departure_date, year, month, day_of_week, flight_number,
       route, passenger_count, amount, booking_channel
FROM fact_wide
""",
)

DROPPED_FROM_FACT_SQL = event_sql.with_chain(
    event_sql.STAR,
    """
SELECT s.booking_id, s.event_id AS current_event_id,
       CASE WHEN s.flight_number IS NULL THEN 'null_flight_number' ELSE 'no_dimension_match' END
         AS reason,
       s.booking_status
FROM state s ANTI JOIN fact f ON s.booking_id = f.booking_id
""",
)


def star_checks_sql(dim_date: str, dim_flight: str, fact: str, names: tuple[str, str, str]) -> str:
    """The 14 checks as one UNION ALL over three relations (DuckDB)."""
    nd, nf, nb = names

    def row(pos, table, kind, cols, expr):
        return (
            f"SELECT CAST({pos} AS INTEGER) AS position, '{table}' AS table_name, "
            f"'{kind}' AS check_name, '{cols}' AS columns, CAST(({expr}) AS BIGINT) AS violations"
        )

    def not_null(rel, cols):
        cond = " OR ".join(f"{c} IS NULL" for c in cols)
        return f"SELECT count(*) FROM {rel} WHERE {cond}"

    def unique(rel, cols):
        keys = ", ".join(cols)
        return f"SELECT count(*) FROM (SELECT {keys} FROM {rel} GROUP BY ALL HAVING count(*) > 1)"

    def fk(col, rel):
        return (
            f"SELECT count(*) FROM (SELECT DISTINCT {col} FROM {fact}) x "
            f"WHERE NOT EXISTS (SELECT 1 FROM {rel} d WHERE d.{col} = x.{col})"
        )

    flight_cols = ["flight_key", "flight_number", "departure_airport", "arrival_airport", "route"]
    fact_cols = ["booking_id", "current_event_id", "date_key", "flight_key", "booking_status",
                 "passenger_count", "amount", "currency"]
    rows = [
        row(1, nd, "not_empty", "", f"SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM {dim_date}"),
        row(2, nf, "not_empty", "", f"SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM {dim_flight}"),
        row(3, nb, "not_empty", "", f"SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM {fact}"),
        row(4, nd, "not_null", "date_key,departure_date", not_null(dim_date, ["date_key", "departure_date"])),
        row(5, nf, "not_null", ",".join(flight_cols), not_null(dim_flight, flight_cols)),
        row(6, nb, "not_null", ",".join(fact_cols), not_null(fact, fact_cols)),
        row(7, nd, "unique", "date_key", unique(dim_date, ["date_key"])),
        row(8, nd, "unique", "departure_date", unique(dim_date, ["departure_date"])),
        row(9, nf, "unique", "flight_key", unique(dim_flight, ["flight_key"])),
        row(10, nf, "unique", "flight_number,departure_airport,arrival_airport",
            unique(dim_flight, ["flight_number", "departure_airport", "arrival_airport"])),
        row(11, nb, "unique", "booking_id", unique(fact, ["booking_id"])),
        row(12, nb, "foreign_key", "date_key", fk("date_key", dim_date)),
        row(13, nb, "foreign_key", "flight_key", fk("flight_key", dim_flight)),
        row(14, nb, "non_negative", "passenger_count,amount",
            f"SELECT count(*) FROM {fact} WHERE passenger_count < 0 OR amount < 0"),
    ]
    return (
        "SELECT *, violations = 0 AS passed FROM (\n"
        + "\nUNION ALL\n".join(rows)
        + "\n) ORDER BY position"
    )


VALIDATE_COMPUTED_STAR_SQL = event_sql.with_chain(
    event_sql.STAR,
    star_checks_sql("dim_date", "dim_flight", "fact", ("dim_date", "dim_flight", "fact_booking")),
)
