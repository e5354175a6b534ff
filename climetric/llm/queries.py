"""The text operators applied to whole tables of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.llm.embedding_neardup import embedding_groups
from climetric.llm.inner_product_search import largest_products
from climetric.llm.license_scan import scan_licences
from climetric.llm.line_dedup import remove_repeated_lines
from climetric.llm.lm_scoring import backoff_scores
from climetric.llm.mixing import mixing_rates
from climetric.llm.packing import pack_documents
from climetric.llm.quality_outliers import quality_verdicts
from climetric.llm.simhash_neardup import simhash_groups
from climetric.llm.token_alignment import align_tokenizers
from climetric.llm.token_counts import token_counts
from climetric.sources.landing import read_landing_table


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in training sequences of 2,048 tokens."""
    return pack_documents(read_landing_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds 1,024 tokens."""
    return token_counts(read_landing_table(spark, source_dir, "documents"))


def document_simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_landing_table(spark, source_dir, "documents"))


def document_quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_verdicts(read_landing_table(spark, source_dir, "documents"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(read_landing_table(spark, source_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without lines that occur before in the corpus, exactly or nearly."""
    return remove_repeated_lines(read_landing_table(spark, source_dir, "documents"))


def document_mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates that leave 90 % plain, 8 % poor and 2 % toxic text by expected tokens."""
    return mixing_rates(read_landing_table(spark, source_dir, "documents"),
                        read_landing_table(spark, source_dir, "labels"),
                        {"plain": 0.90, "poor": 0.08, "toxic": 0.02})


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_groups(read_landing_table(spark, source_dir, "embeddings"))


def document_wording_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stupid-backoff score of every document against the whole corpus."""
    return backoff_scores(read_landing_table(spark, source_dir, "documents"))


def document_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary align in every document, with a digest of the groups."""
    return align_tokenizers(read_landing_table(spark, source_dir, "documents"), groups=F.sha2("groups", 256)
                            ).withColumnRenamed("groups", "groups_sha256")


def most_similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product."""
    return largest_products(read_landing_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
