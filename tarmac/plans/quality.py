"""Checks and diagnostics of the stored star tables.

The stored star is read as it is, defects included: repeated rows, orphan keys
and stale facts are what these jobs are meant to expose.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.checks import DataQualityError, orphan_key_values
from tarmac.plans import bookings, event_sql
from tarmac.plans.refine import current_booking_state
from tarmac.plans.star_schema import star_checks_sql, star_report
from tarmac.plans.tables import (
    STORED_DIM_DATE,
    STORED_DIM_FLIGHT,
    STORED_FACT,
    MartTables,
)

STORED_NAMES = (STORED_DIM_DATE, STORED_DIM_FLIGHT, STORED_FACT)

# Declared keys of the stored star: (table, key columns).
DECLARED_KEYS = [
    (STORED_DIM_DATE, ["date_key"]),
    (STORED_DIM_DATE, ["departure_date"]),
    (STORED_DIM_FLIGHT, ["flight_key"]),
    (STORED_DIM_FLIGHT, ["flight_number", "departure_airport", "arrival_airport"]),
    (STORED_FACT, ["booking_id"]),
]

# Fact key columns and the dimension key each must find: (fact column, dimension, column).
FACT_REFERENCES = [
    ("date_key", STORED_DIM_DATE, "date_key"),
    ("flight_key", STORED_DIM_FLIGHT, "flight_key"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (repeats counted), passed."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return _union(parts).withColumn("passed", F.col("row_count") > 0)


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per stored star table; raises naming the first empty table.

    The three counts are read from Parquet metadata and collected (three numbers),
    so the error can be raised before the report is returned.
    """
    tables = MartTables(spark, tables_dir)
    counts = table_row_counts({name: tables.read(name) for name in STORED_NAMES})
    rows = counts.collect()
    for r in rows:
        if not r["passed"]:
            raise DataQualityError(f"table {r['table_name']} is empty")
    return spark.createDataFrame(rows, counts.schema)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """NULLs per column of one table in a single aggregate, one row per column."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    per_column = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return agg.select(per_column.alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.null_rows"
    )


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count per column of every stored star table (8 + 5 + 10 rows)."""
    tables = MartTables(spark, tables_dir)
    parts = [null_counts(tables.read(name), name) for name in STORED_NAMES]
    return _union(parts).withColumn("passed", F.col("null_rows") == 0)


def key_uniqueness(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """duplicated_keys and excess_rows of one key (NULLs group together)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.agg(
        F.count_if(F.col("rows") > 1).alias("duplicated_keys"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("excess_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.col("duplicated_keys"),
        F.coalesce(F.col("excess_rows"), F.lit(0).cast("bigint")).alias("excess_rows"),
    )


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated values of each declared key of the stored star."""
    tables = MartTables(spark, tables_dir)
    parts = [key_uniqueness(tables.read(t), t, keys) for t, keys in DECLARED_KEYS]
    return _union(parts).withColumn("passed", F.col("duplicated_keys") == 0)


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored fact with a negative passenger count or amount."""
    fact = MartTables(spark, tables_dir).fact_booking
    measures = ["passenger_count", "amount"]
    agg = fact.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in measures])
    per_measure = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("negative_rows")) for c in measures]
        )
    )
    return (
        agg.select(per_measure.alias("r"))
        .select("r.column_name", "r.negative_rows")
        .withColumn("passed", F.col("negative_rows") == 0)
    )


def foreign_key_report(
    fact: DataFrame,
    dimension: DataFrame,
    fact_columns: list[str],
    dimension_columns: list[str],
    dimension_table: str,
) -> DataFrame:
    """orphan_keys (distinct orphan values) and orphan_rows (fact rows holding them)."""
    orphans = orphan_key_values(fact, dimension, fact_columns, dimension_columns)
    return orphans.agg(
        F.count(F.lit(1)).alias("orphan_keys"),
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
    ).select(
        F.lit(",".join(fact_columns)).alias("fact_column"),
        F.lit(dimension_table).alias("dimension_table"),
        "orphan_keys",
        "orphan_rows",
    )


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan keys of the stored fact in each stored dimension."""
    tables = MartTables(spark, tables_dir)
    parts = [
        foreign_key_report(tables.fact_booking, tables.read(dim), [col], [dim_col], dim)
        for col, dim, dim_col in FACT_REFERENCES
    ]
    return _union(parts).withColumn("passed", F.col("orphan_keys") == 0)


def validate_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14-check report on the stored star tables.

    Every check is evaluated; ``tarmac.operators.checks.enforce`` on the report
    raises naming the first failed check with its table, count and columns.
    """
    t = MartTables(spark, tables_dir)
    return star_report(t.dim_date, t.dim_flight, t.fact_booking, STORED_NAMES)


def duplicate_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking ids stored more than once, with row and distinct-row counts.

    Full rows are counted per distinct value first (a partial aggregate), then
    rolled up per booking id.
    """
    fact = MartTables(spark, tables_dir).fact_booking
    per_row = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_booking = per_row.groupBy("booking_id").agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_booking.filter(F.col("row_count") > 1)


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored fact key value without a dimension row, with its fact rows."""
    tables = MartTables(spark, tables_dir)
    parts = [
        orphan_key_values(tables.fact_booking, tables.read(dim), [col], [dim_col]).select(
            F.lit(col).alias("fact_column"),
            F.col(col).cast("string").alias("key_value"),
            F.col("fact_rows"),
        )
        for col, dim, dim_col in FACT_REFERENCES
    ]
    return _union(parts)


def unused_dimension_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored dimension keys that no stored fact row references."""
    tables = MartTables(spark, tables_dir)
    fact = tables.fact_booking
    parts = []
    for col, dim, dim_col in FACT_REFERENCES:
        per_key = tables.read(dim).groupBy(dim_col).agg(F.count(F.lit(1)).alias("stored_rows"))
        used = fact.select(F.col(col).alias(dim_col)).filter(F.col(dim_col).isNotNull()).distinct()
        unused = per_key.join(used, on=dim_col, how="left_anti")
        parts.append(
            unused.select(
                F.lit(dim).alias("table_name"),
                F.col(dim_col).cast("string").alias("key_value"),
                "stored_rows",
            )
        )
    return _union(parts)


def fact_drift(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Bookings whose stored fact rows differ from the computed fact.

    A full outer join on booking_id pairs every stored copy with the computed
    row; per booking, one aggregate counts copies and flags differing columns
    (NULL equal to NULL).
    """
    columns = bookings.FACT_COLUMNS
    others = [c for c in columns if c != "booking_id"]
    s = stored.select(
        "booking_id", *[F.col(c).alias(f"s_{c}") for c in others], F.lit(True).alias("s_present")
    )
    c = computed.select(
        "booking_id", *[F.col(x).alias(f"c_{x}") for x in others], F.lit(True).alias("c_present")
    )
    paired = s.join(c, on="booking_id", how="full_outer")
    differs = {
        x: F.max(
            F.when(
                F.col("s_present") & F.col("c_present") & ~F.col(f"s_{x}").eqNullSafe(F.col(f"c_{x}")),
                1,
            ).otherwise(0)
        )
        for x in others
    }
    per_booking = paired.groupBy("booking_id").agg(
        F.count_if(F.col("s_present")).alias("stored_rows"),
        F.max(F.coalesce(F.col("c_present"), F.lit(False))).alias("has_computed"),
        *[expr.alias(f"d_{x}") for x, expr in differs.items()],
    )
    changed_list = F.filter(
        F.array(*[F.when(F.col(f"d_{x}") == 1, F.lit(x)) for x in others]),
        lambda v: v.isNotNull(),
    )
    kind = (
        F.when(~F.col("has_computed"), F.lit("stored_only"))
        .when(F.col("stored_rows") == 0, F.lit("computed_only"))
        .otherwise(F.lit("changed"))
    )
    result = per_booking.select(
        "booking_id",
        kind.alias("drift_kind"),
        F.when(kind == "changed", changed_list)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
        F.col("stored_rows").cast("bigint").alias("stored_rows"),
    )
    return result.filter(
        (F.col("drift_kind") != "changed")
        | (F.col("stored_rows") != 1)
        | (F.size("changed_columns") > 0)
    )


def star_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the stored booking fact with the fact recomputed from raw events."""
    stored = MartTables(spark, tables_dir).fact_booking
    computed = bookings.fact_booking(current_booking_state(spark, tables_dir))
    return fact_drift(stored, computed)


# Reference SQL (DuckDB) stating what each job returns; the tests compare with it.
CHECK_NOT_EMPTY_SQL = """
SELECT 'star_dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) > 0 AS passed
FROM star_dim_date
UNION ALL
SELECT 'star_dim_flight', CAST(count(*) AS BIGINT), count(*) > 0 FROM star_dim_flight
UNION ALL
SELECT 'star_fact_booking', CAST(count(*) AS BIGINT), count(*) > 0 FROM star_fact_booking
"""


def _not_null_sql() -> str:
    cols = {
        STORED_DIM_DATE: bookings.DIM_DATE_COLUMNS,
        STORED_DIM_FLIGHT: bookings.DIM_FLIGHT_COLUMNS,
        STORED_FACT: bookings.FACT_COLUMNS,
    }
    parts = []
    for table, names in cols.items():
        for c in names:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()


def _unique_sql() -> str:
    parts = []
    for table, keys in DECLARED_KEYS:
        k = ", ".join(keys)
        parts.append(
            f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
            f"CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys, "
            f"CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows, "
            f"count(*) FILTER (WHERE n > 1) = 0 AS passed "
            f"FROM (SELECT {k}, count(*) AS n FROM {table} GROUP BY ALL)"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_SQL = _unique_sql()

CHECK_NON_NEGATIVE_SQL = """
SELECT 'passenger_count' AS column_name,
       CAST(count(*) FILTER (WHERE passenger_count < 0) AS BIGINT) AS negative_rows,
       count(*) FILTER (WHERE passenger_count < 0) = 0 AS passed
FROM star_fact_booking
UNION ALL
SELECT 'amount', CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT),
       count(*) FILTER (WHERE amount < 0) = 0
FROM star_fact_booking
"""


def _orphans_sql(col: str, dim: str, dim_col: str) -> str:
    return (
        f"SELECT {col} AS key_value, count(*) AS fact_rows FROM star_fact_booking f "
        f"WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{dim_col} = f.{col}) GROUP BY {col}"
    )


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{col}' AS fact_column, '{dim}' AS dimension_table, "
    f"CAST(count(*) AS BIGINT) AS orphan_keys, CAST(coalesce(sum(fact_rows), 0) AS BIGINT) AS orphan_rows, "
    f"count(*) = 0 AS passed FROM ({_orphans_sql(col, dim, dim_col)})"
    for col, dim, dim_col in FACT_REFERENCES
)

VALIDATE_STAR_SQL = star_checks_sql(
    "star_dim_date", "star_dim_flight", "star_fact_booking", STORED_NAMES
)

DUPLICATE_FACT_KEYS_SQL = """
SELECT booking_id, CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT booking_id, current_event_id, date_key, flight_key, event_timestamp, booking_status,
             passenger_count, amount, currency, booking_channel, count(*) AS copies
      FROM star_fact_booking GROUP BY ALL)
GROUP BY booking_id
HAVING sum(copies) > 1
"""

ORPHAN_FACT_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{col}' AS fact_column, CAST(key_value AS VARCHAR) AS key_value, "
    f"CAST(fact_rows AS BIGINT) AS fact_rows FROM ({_orphans_sql(col, dim, dim_col)})"
    for col, dim, dim_col in FACT_REFERENCES
)

UNUSED_DIMENSION_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{dim}' AS table_name, CAST({dim_col} AS VARCHAR) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS stored_rows FROM {dim} d "
    f"WHERE NOT EXISTS (SELECT 1 FROM star_fact_booking f WHERE f.{col} = d.{dim_col}) "
    f"GROUP BY {dim_col}"
    for col, dim, dim_col in FACT_REFERENCES
)


def _drift_sql() -> str:
    others = [c for c in bookings.FACT_COLUMNS if c != "booking_id"]
    flags = ",\n  ".join(
        f"max(CASE WHEN s.booking_id IS NOT NULL AND c.booking_id IS NOT NULL "
        f"AND s.{x} IS DISTINCT FROM c.{x} THEN 1 ELSE 0 END) AS d_{x}"
        for x in others
    )
    names = ", ".join(f"CASE WHEN d_{x} = 1 THEN '{x}' END" for x in others)
    return event_sql.with_chain(
        event_sql.STAR,
        f"""
, paired AS (
  SELECT coalesce(s.booking_id, c.booking_id) AS booking_id,
  count(s.booking_id) AS stored_rows,
  bool_or(c.booking_id IS NOT NULL) AS has_computed,
  {flags}
  FROM star_fact_booking s FULL OUTER JOIN fact c ON s.booking_id = c.booking_id
  GROUP BY coalesce(s.booking_id, c.booking_id)
), kinds AS (
  SELECT booking_id,
    CASE WHEN NOT has_computed THEN 'stored_only'
         WHEN stored_rows = 0 THEN 'computed_only' ELSE 'changed' END AS drift_kind,
    list_filter([{names}], lambda v: v IS NOT NULL)::VARCHAR[] AS diff_list,
    CAST(stored_rows AS BIGINT) AS stored_rows
  FROM paired
)
SELECT booking_id, drift_kind,
       CASE WHEN drift_kind = 'changed' THEN diff_list ELSE []::VARCHAR[] END AS changed_columns,
       stored_rows
FROM kinds
WHERE drift_kind <> 'changed' OR stored_rows <> 1 OR len(diff_list) > 0
""",
    )


STAR_DRIFT_SQL = _drift_sql()
