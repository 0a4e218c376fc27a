"""The warehouse as one lazily built chain of DataFrames.

``Warehouse`` reads the raw tables of a folder and exposes every layer
(staged tables, dimensions, the fact, the star view) as DataFrames. Nothing
is computed until an action runs, so a query that needs only the user
dimension never touches the readings. Jobs that publish tables write these
frames with ``pulsemart.sources.tables``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pulsemart.operators.calendar import dim_dates, dim_times
from pulsemart.operators.joins import broadcast_if_small
from pulsemart.plans import serving, staging
from pulsemart.sources.raw import RawTables
from pulsemart.sources.tables import read_published


class Warehouse:
    """All layers of the heart-rate warehouse over one folder of raw tables."""

    def __init__(self, spark: SparkSession, raw_dir: str, as_of: str | None = serving.DEFAULT_AS_OF,
                 cutoff: int = staging.READING_CUTOFF):
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        self.as_of = as_of
        self.cutoff = cutoff

    @cached_property
    def staged_readings(self) -> DataFrame:
        return staging.stage_readings(self.raw.hr_raw, self.cutoff)

    @cached_property
    def staged_users(self) -> DataFrame:
        return staging.stage_users(self.raw.user_changes)

    @cached_property
    def staged_activities(self) -> DataFrame:
        return staging.stage_activities(self.raw.activity_changes)

    @cached_property
    def dim_users(self) -> DataFrame:
        return serving.dim_users(self.staged_users)

    @cached_property
    def dim_activities(self) -> DataFrame:
        return serving.dim_activities(self.staged_activities)

    @cached_property
    def dim_users_corrected(self) -> DataFrame:
        return serving.dim_users(self.staged_users, delete_policy="preceding_version")

    @cached_property
    def dim_activities_corrected(self) -> DataFrame:
        return serving.dim_activities(self.staged_activities, delete_policy="preceding_version")

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dim_dates(self.spark)

    @cached_property
    def dim_times(self) -> DataFrame:
        return dim_times(self.spark)

    @cached_property
    def activities_small(self) -> bool:
        """Whether the activity dimension passed its broadcast size check (checked once)."""
        return broadcast_if_small(self.dim_activities, serving.ACTIVITY_BROADCAST_ROWS)[1]

    @cached_property
    def fact(self) -> DataFrame:
        return serving.fact_heart_rates(self.staged_readings, self.dim_users, self.dim_activities,
                                        as_of=self.as_of, broadcast_activities=self.activities_small)

    @cached_property
    def fact_corrected(self) -> DataFrame:
        # The corrected dimension has at most as many rows as the default one.
        return serving.fact_heart_rates(self.staged_readings, self.dim_users_corrected,
                                        self.dim_activities_corrected, as_of=self.as_of,
                                        bounds="half_open", how="left",
                                        broadcast_activities=self.activities_small)

    @cached_property
    def star(self) -> DataFrame:
        return serving.star_view(self.fact, self.dim_users, self.dim_activities,
                                 broadcast_activities=self.activities_small)


class PublishedWarehouse:
    """The serving layer as last published by ``nightly_build`` under a warehouse folder.

    Analyses over a large warehouse read these stored tables (the fact
    partitioned by event date, the dimensions sorted for data skipping)
    instead of rebuilding the fact from raw readings for every query.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.warehouse = warehouse
        self._read = lambda name: read_published(spark, warehouse, f"serving.{name}")

    @cached_property
    def dim_users(self) -> DataFrame:
        return self._read("dim_users").select(*serving.DIM_USERS_COLUMNS)

    @cached_property
    def dim_activities(self) -> DataFrame:
        return self._read("dim_activities").select(*serving.DIM_ACTIVITIES_COLUMNS)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return self._read("dim_dates")

    @cached_property
    def dim_times(self) -> DataFrame:
        return self._read("dim_times")

    @cached_property
    def fact(self) -> DataFrame:
        return self._read("fct_heart_rates").select(*serving.FACT_COLUMNS)

    @cached_property
    def star(self) -> DataFrame:
        return serving.star_view(self.fact, self.dim_users, self.dim_activities)
