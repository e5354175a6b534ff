"""Intermediate tables written as compressed Parquet to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from climetric.session import new_run_folder


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` and read it back.

    Like a checkpoint this cuts the lineage and survives lost executors; columns
    make it several times smaller, and later readers take only those they need.
    """
    folder = new_run_folder(df.sparkSession, "tables")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
