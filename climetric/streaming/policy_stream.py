"""Apply policy records to the keyed policy table as they arrive.

Every batch quarantines its invalid records and merges its valid ones into a
table divided by key hash.  A record replaces a stored one only if its record_no
is higher, so replays and out-of-order batches don't change the outcome.  A
batch rewrites only the buckets it touches, under its own batch id, and the feed
position is committed by the checkpoint after the batch is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from climetric.operators.keys import latest_by_key
from climetric.operators.policies import POLICY_COLUMNS, POLICY_KEY, parse_policy_records, valid_policy_records
from climetric.operators.rows import rows_where
from climetric.sources.bucketed import BucketedTable
from climetric.streaming.sinks import write_batch_partitions

RECORD_SCHEMA = StructType(
    [StructField("record_no", LongType())]
    + [StructField(c, StringType()) for c in ("policy_index", "policy_raw", "policy_year", "ipcc_region",
                                              "policy_type", "sector", "bm25_score_first", "short_name")]
)


def _latest(records: DataFrame) -> DataFrame:
    return latest_by_key(records, POLICY_KEY, "record_no").select("record_no", *POLICY_COLUMNS)


def policy_table(spark: SparkSession, table_path: str, buckets: int = 16) -> BucketedTable:
    return BucketedTable(spark, f"{table_path}/policies", POLICY_KEY, _latest, buckets)


def stream_policy_upserts(spark: SparkSession, landing_dir: str, table_path: str,
                          checkpoint: str, buckets: int = 16) -> StreamingQuery:
    table = policy_table(spark, table_path, buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rejects = rows_where(parse_policy_records(batch), F.col("reason").isNotNull(), ["record_no", "reason"])
        write_batch_partitions(rejects, f"{table_path}/rejects", batch_id)
        table.upsert(valid_policy_records(batch), batch_id)

    return (spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing_dir)
            .writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def read_policy_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current keyed policy table."""
    stored = policy_table(spark, table_path).read()
    if stored is None:
        stored = valid_policy_records(spark.createDataFrame([], RECORD_SCHEMA))
    return stored.select(*POLICY_COLUMNS)
