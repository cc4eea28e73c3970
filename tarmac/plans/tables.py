"""Locations of the booking mart's tables.

A deployment keeps its tables as Parquet datasets under one folder, named like
``booking_events.parquet``. ``MartTables`` opens them by name; every reader is
lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_EVENTS = "booking_events"
LANDING_LINES = "landing_lines"
INGEST_COMMITS = "ingest_commits"
STORED_DIM_DATE = "star_dim_date"
STORED_DIM_FLIGHT = "star_dim_flight"
STORED_FACT = "star_fact_booking"


@dataclass(frozen=True)
class MartTables:
    """The tables of one booking mart under ``root``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def raw_events(self) -> DataFrame:
        return self.read(RAW_EVENTS)

    @property
    def landing_lines(self) -> DataFrame:
        return self.read(LANDING_LINES)

    @property
    def ingest_commits(self) -> DataFrame:
        return self.read(INGEST_COMMITS)

    @property
    def dim_date(self) -> DataFrame:
        return self.read(STORED_DIM_DATE)

    @property
    def dim_flight(self) -> DataFrame:
        return self.read(STORED_DIM_FLIGHT)

    @property
    def fact_booking(self) -> DataFrame:
        return self.read(STORED_FACT)
