"""Keep the yearly mean temperature table up to date as daily files land.

Running sums and counts per (region, country, year) live in the streaming
aggregation's checkpointed state, so a late file for an old year updates that
year, and a restart resumes without counting a file twice.  Each batch
publishes its updated groups under its own batch id; the table is the latest
published row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from climetric.operators.keys import latest_by_key
from climetric.operators.temperature import aggregate_kept
from climetric.streaming.sinks import batch_writer, start_stateful

LINE_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("file_name", StringType()),
    StructField("line", StringType()),
])

GROUP = ("region", "country", "year")


def running_totals(lines: DataFrame) -> DataFrame:
    """Sum and count of kept readings per group (groups with a kept reading only)."""
    return aggregate_kept(lines, list(GROUP), reading_sum=F.sum)


def stream_temperature_yearly_means(spark: SparkSession, landing_dir: str, table_path: str,
                                    checkpoint: str, files_per_batch: int = 100) -> StreamingQuery:
    """Add landed files to the running means, up to ``files_per_batch`` of a backlog at a time."""
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(
        landing_dir)
    return start_stateful(lines, running_totals(lines).writeStream.outputMode("update")
                          .foreachBatch(batch_writer(lambda b: b, table_path))
                          .option("checkpointLocation", checkpoint)
                          .trigger(availableNow=True))


def read_yearly_means(spark: SparkSession, table_path: str) -> DataFrame:
    updates = spark.read.parquet(table_path)
    latest = latest_by_key(updates, GROUP, "batch_id", columns=["reading_sum", "readings"])
    return latest.select(*GROUP, (F.col("reading_sum") / F.col("readings")).alias("avgtemperature"))
