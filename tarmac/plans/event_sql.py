"""Reference SQL (DuckDB dialect) for the event chain, used to test the Spark jobs.

The statements read the mart's tables as views named like the Parquet files
(``booking_events``, ``star_fact_booking``, ...). Each public constant is a CTE
list that later statements extend; ``with_chain`` assembles a full statement.
DuckDB differs from Spark in a few places, handled here: ``trim`` is told to
strip only spaces, the airport pattern spells out Java's optional final line
terminator, Sunday is day 0, and the mean is computed in integer cents.
"""

from __future__ import annotations

# Normalized raw rows with a 0/1 failure flag per rule.
RULED = r"""
raw AS (
  SELECT * FROM booking_events
),
normalized AS (
  SELECT
    trim(event_id, ' ') AS event_id,
    upper(trim(event_type, ' ')) AS event_type,
    event_timestamp,
    trim(booking_id, ' ') AS booking_id,
    upper(trim(flight_number, ' ')) AS flight_number,
    upper(trim(departure_airport, ' ')) AS departure_airport,
    upper(trim(arrival_airport, ' ')) AS arrival_airport,
    departure_date,
    passenger_count,
    amount,
    upper(trim(currency, ' ')) AS currency,
    lower(trim(booking_channel, ' ')) AS booking_channel,
    _source_file,
    _ingested_at,
    _ingestion_date
  FROM raw
),
flagged AS (
  SELECT *,
    CASE WHEN coalesce(length(event_id) > 0, false) THEN 0 ELSE 1 END AS r1,
    CASE WHEN coalesce(length(booking_id) > 0, false) THEN 0 ELSE 1 END AS r2,
    CASE WHEN coalesce(event_type IN ('BOOKING_CREATED', 'BOOKING_UPDATED', 'BOOKING_CANCELLED'), false) THEN 0 ELSE 1 END AS r3,
    CASE WHEN event_timestamp IS NOT NULL THEN 0 ELSE 1 END AS r4,
    CASE WHEN departure_date IS NOT NULL THEN 0 ELSE 1 END AS r5,
    CASE WHEN coalesce(regexp_matches(departure_airport, '^[A-Z]{3}(\n|\r\n|\r|\x{85}|\x{2028}|\x{2029})?$'), false) THEN 0 ELSE 1 END AS r6,
    CASE WHEN coalesce(regexp_matches(arrival_airport, '^[A-Z]{3}(\n|\r\n|\r|\x{85}|\x{2028}|\x{2029})?$'), false) THEN 0 ELSE 1 END AS r7,
    CASE WHEN coalesce(departure_airport <> arrival_airport, false) THEN 0 ELSE 1 END AS r8,
    CASE WHEN coalesce(passenger_count > 0, false) THEN 0 ELSE 1 END AS r9,
    CASE WHEN coalesce(amount >= 0, false) THEN 0 ELSE 1 END AS r10,
    CASE WHEN coalesce(currency = 'EUR', false) THEN 0 ELSE 1 END AS r11
  FROM normalized
),
ruled AS (
  SELECT * EXCLUDE (r1, r2, r3, r4, r5, r6, r7, r8, r9, r10, r11),
    list_filter([
      CASE WHEN r1 = 1 THEN 'event_id_required' END,
      CASE WHEN r2 = 1 THEN 'booking_id_required' END,
      CASE WHEN r3 = 1 THEN 'valid_event_type' END,
      CASE WHEN r4 = 1 THEN 'event_timestamp_required' END,
      CASE WHEN r5 = 1 THEN 'departure_date_required' END,
      CASE WHEN r6 = 1 THEN 'valid_departure_airport' END,
      CASE WHEN r7 = 1 THEN 'valid_arrival_airport' END,
      CASE WHEN r8 = 1 THEN 'different_airports' END,
      CASE WHEN r9 = 1 THEN 'positive_passenger_count' END,
      CASE WHEN r10 = 1 THEN 'non_negative_amount' END,
      CASE WHEN r11 = 1 THEN 'currency_is_eur' END
    ], lambda x: x IS NOT NULL)::VARCHAR[] AS failed_rules,
    (r1 + r2 + r3 + r4 + r5 + r6 + r7 + r8 + r9 + r10 + r11) = 0 AS is_valid
  FROM flagged
)"""

_RAW_COLS = (
    "event_id, event_type, event_timestamp, booking_id, flight_number, departure_airport, "
    "arrival_airport, departure_date, passenger_count, amount, currency, booking_channel, "
    "_source_file, _ingested_at, _ingestion_date"
)

# Valid rows, clean events (last arrival per event_id) and the current state.
CLEAN = (
    RULED
    + f""",
valid AS (
  SELECT {_RAW_COLS} FROM ruled WHERE is_valid
),
clean AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY _ingested_at DESC NULLS LAST, event_timestamp DESC NULLS LAST,
             _source_file DESC NULLS LAST, event_type DESC NULLS LAST,
             booking_id DESC NULLS LAST, flight_number DESC NULLS LAST,
             departure_airport DESC NULLS LAST, arrival_airport DESC NULLS LAST,
             departure_date DESC NULLS LAST, passenger_count DESC NULLS LAST,
             amount DESC NULLS LAST, currency DESC NULLS LAST,
             booking_channel DESC NULLS LAST, _ingestion_date DESC NULLS LAST) = 1
),
state AS (
  SELECT *, CASE WHEN event_type = 'BOOKING_CANCELLED' THEN 'CANCELLED' ELSE 'ACTIVE' END
         AS booking_status
  FROM clean
  QUALIFY row_number() OVER (
    PARTITION BY booking_id
    ORDER BY event_timestamp DESC NULLS LAST, _ingested_at DESC NULLS LAST,
             event_id DESC NULLS LAST) = 1
)"""
)

# The computed star: date and flight dimensions and the fact joined to them.
STAR = (
    CLEAN
    + r""",
dim_date AS (
  SELECT DISTINCT
    CAST(strftime(departure_date, '%Y%m%d') AS INTEGER) AS date_key,
    departure_date,
    CAST(year(departure_date) AS INTEGER) AS year,
    CAST(quarter(departure_date) AS INTEGER) AS quarter,
    CAST(month(departure_date) AS INTEGER) AS month,
    strftime(departure_date, '%B') AS month_name,
    CAST(day(departure_date) AS INTEGER) AS day_of_month,
    CAST(dayofweek(departure_date) + 1 AS INTEGER) AS day_of_week
  FROM state WHERE departure_date IS NOT NULL
),
dim_flight AS (
  SELECT sha256(concat_ws('||', flight_number, departure_airport, arrival_airport)) AS flight_key,
         flight_number, departure_airport, arrival_airport,
         departure_airport || '-' || arrival_airport AS route
  FROM (SELECT DISTINCT flight_number, departure_airport, arrival_airport FROM state)
),
fact AS (
  SELECT s.booking_id, s.event_id AS current_event_id, d.date_key, f.flight_key,
         s.event_timestamp, s.booking_status, s.passenger_count, s.amount, s.currency,
         s.booking_channel
  FROM state s
  JOIN dim_date d ON s.departure_date = d.departure_date
  JOIN dim_flight f ON s.flight_number = f.flight_number
                   AND s.departure_airport = f.departure_airport
                   AND s.arrival_airport = f.arrival_airport
),
fact_wide AS (
  SELECT f.*, d.departure_date, d.year, d.quarter, d.month, d.day_of_week,
         fl.flight_number, fl.departure_airport, fl.arrival_airport, fl.route
  FROM fact f
  JOIN dim_date d USING (date_key)
  JOIN dim_flight fl USING (flight_key)
)"""
)


def with_chain(chain: str, select: str) -> str:
    """A full statement: the CTE ``chain`` followed by ``select``."""
    return f"WITH {chain.strip()}\n{select.strip()}\n"


def rounded_mean_sql(cents_sum: str, rows: str) -> str:
    """Mean in cents rounded half away from zero to 6 places, then to 2, as DECIMAL(11,2).

    ``cents_sum`` and ``rows`` are integer expressions; all arithmetic is exact.
    """
    micro = (
        f"(sign({cents_sum}) * ((abs({cents_sum}) * 20000 + {rows}) // (2 * {rows})))"
    )
    cents = f"(sign({micro}) * ((abs({micro}) * 2 + 10000) // 20000))"
    return f"CAST(CAST({cents} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(11,2))"


def utc_text_sql(col: str) -> str:
    """Canonical UTC text of a timestamp, trailing zeros of the fraction dropped."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE "
        f"strftime({col} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN microsecond({col}) % 1000000 = 0 THEN '' ELSE "
        f"'.' || rtrim(lpad(CAST(microsecond({col}) % 1000000 AS VARCHAR), 6, '0'), '0') END END"
    )


def over_raw(chain: str, raw_select: str) -> str:
    """``chain`` with its raw rows taken from ``raw_select`` instead of ``booking_events``."""
    original = "raw AS (\n  SELECT * FROM booking_events\n)"
    assert original in chain
    return chain.replace(original, f"raw AS (\n{raw_select}\n)")
