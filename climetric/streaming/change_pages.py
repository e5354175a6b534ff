"""Follow the energy store's change feed from its JSON pages, and account for every change.

A page is one text file with up to 500 changes.  Each change is written once,
with its outcome: a loaded document with its energy columns, or the reason why
nothing was loaded.  So the log of outcomes and the table of loaded documents
are one dataset, divided by outcome and year, and a batch writes both at once.
Pages may come twice or out of order: the stream remembers which positions of
the feed it has applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from climetric.operators.energy import ENERGY_COLUMNS, energy_values, reject_reason
from climetric.sources.files import parse_change_pages
from climetric.streaming.energy_feed import BACKLOG_PAGES
from climetric.streaming.sinks import batch_writer, start_stateful

LOADED = "loaded"


def change_outcomes(changes: DataFrame) -> DataFrame:
    """Each change of ``parse_change_pages`` with its outcome and, if loaded, its energy columns.

    The outcome is 'deleted', 'no_document', the reason for which a backfill
    would skip the document, or 'loaded'.
    """
    outcome = (F.when(F.col("deleted"), "deleted")
               .when(F.col("doc").isNull(), "no_document")
               .otherwise(F.coalesce(reject_reason(F.col("doc_id"), F.col("doc")), F.lit(LOADED))))
    judged = changes.withColumn("outcome", outcome)
    return judged.select("seq", "doc_id", "rev", "outcome",
                         *energy_values(F.when(F.col("outcome") == LOADED, F.col("doc"))))


def follow_change_pages(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                        available_now: bool = True, processing_time: str = "5 seconds",
                        pages_per_batch: int = BACKLOG_PAGES) -> StreamingQuery:
    """Write the outcome of every change that lands in ``landing_dir``, up to ``pages_per_batch`` pages at a time.

    The position in the feed is saved when a batch of pages is written; after a
    stop, an unfinished batch is written again in its own place.  A damaged page ends the
    query before its position is saved, so that it can be delivered again.
    """
    pages = (spark.readStream.option("wholetext", True).option("maxFilesPerTrigger", pages_per_batch).text(landing_dir))
    changes = parse_change_pages(pages).dropDuplicates(["seq"])
    writer = (changes.writeStream
              .foreachBatch(batch_writer(change_outcomes, table_path, ("outcome", "year")))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return start_stateful(changes, writer)


def read_change_log(spark: SparkSession, table_path: str) -> DataFrame:
    """What became of every change: seq, doc_id, rev and outcome."""
    return spark.read.parquet(table_path).select("seq", "doc_id", "rev", "outcome")


def read_loaded_changes(spark: SparkSession, table_path: str) -> DataFrame:
    """The energy change table: every loaded document version; reads no other outcome's files."""
    return (spark.read.parquet(table_path).filter(F.col("outcome") == LOADED)
            .select("seq", "doc_id", "rev", *ENERGY_COLUMNS))
