"""Batch readers for the fleet tables.

Every table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
files).  Readers select only the columns a job needs so that the Parquet scan
prunes the rest, and filters written after them are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = (
    "devices", "polls", "telemetry_records", "plan_files", "xconnect_state", "control_requests",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one fleet table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
