"""Raw landing tables: one Parquet dataset per source table, under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "temperature_lines", "energy_docs", "energy_changes", "energy_export_lines", "policy_records",
    "disaster_events", "disaster_countries", "disaster_regions", "disaster_subgroups",
    "disaster_types", "disaster_subtypes", "continents",
)


def read_landing_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
