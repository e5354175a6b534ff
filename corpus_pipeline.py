"""From raw documents to training sequences, one stage after another.

Every stage reads the documents that the one before it wrote, so a stage can be
repeated by itself.  The first four return documents with all their columns;
the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.llm.line_dedup import remove_repeated_lines
from climetric.llm.mixing import mix_documents
from climetric.llm.packing import pack_documents
from climetric.llm.quality_outliers import quality_verdicts
from climetric.llm.simhash_neardup import simhash_groups
from climetric.session import new_run_folder
from climetric.sources.landing import read_landing_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id isn't among ``dropped``, a one-column table."""
    return docs.join(dropped.toDF("dropped_id"), F.col("doc_id") == F.col("dropped_id"), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _without(docs, quality_verdicts(docs).filter(~F.col("kept")).select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each line kept where it occurs first."""
    return remove_repeated_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return _without(docs, simhash_groups(docs, shingle_words=3, max_bits=2)
                    .filter(F.col("component_id") != F.col("doc_id")).select("doc_id"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents at the rates that leave plain text only: toxic and poor ones go, and none comes twice."""
    return mix_documents(docs, read_landing_table(spark, sf_dir, "labels"), {"plain": 1.0, "poor": 0.0, "toxic": 0.0},
                         most_copies=1)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing to target weights", mix_to_targets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a landing folder."""
    docs = read_landing_table(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        written = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
