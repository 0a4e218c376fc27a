"""Reading the raw tables of the warehouse from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` in the folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE_NAMES = ("hr_raw", "hr_messages", "user_changes", "user_snapshots",
                   "activity_changes", "country_codes")

#: Declared column sets of the three raw tables (loader envelope + payload).
ENVELOPE_COLUMNS = ["_raw_id", "_extracted_at", "_ingest_meta"]
CDC_COLUMNS = ["_cdc_position", "_cdc_updated_at", "_cdc_deleted_at"]
HR_RAW_COLUMNS = [*ENVELOPE_COLUMNS, "_source_file", "_source_modified_at", "meta", "user_id",
                  "timestamp", "heart_rate"]
USER_CHANGES_COLUMNS = [*ENVELOPE_COLUMNS, *CDC_COLUMNS, "user_id", "first_name", "last_name",
                        "date_of_birth", "sex", "height", "weight", "blood_type", "race",
                        "origin_country_code", "origin_country_name", "address",
                        "address_country_code", "address_country_name", "last_update"]
ACTIVITY_CHANGES_COLUMNS = [*ENVELOPE_COLUMNS, *CDC_COLUMNS, "activity_id", "activity_name",
                            "last_update"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a raw folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class RawTables:
    """Lazy handles on the raw tables of one folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLE_NAMES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
