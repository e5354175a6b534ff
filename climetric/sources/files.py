"""Readers for the raw feeds as files, producing the landing-table shapes.

* daily temperature text files -> (line_id, file_name, line)
* policy CSV files (``;``-separated, ``"``-quoted, read by header) -> policy records
* JSON document envelopes (bulk ``docs``, snapshot ``rows[].doc``, change pages
  ``results[]``) -> (doc_id, rev, body) or change rows

Line and record order is taken at the scan, before any shuffle: Spark reads a
text split, and a multi-line CSV file, in order within one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from climetric.functions.documents import json_string, with_json

# Policy CSV header names and the landing-table columns they fill.
POLICY_CSV_COLUMNS = {
    "Index": "policy_index",
    "Policy_raw": "policy_raw",
    "Year": "policy_year",
    "IPCC_Region": "ipcc_region",
    "Policy_Type": "policy_type",
    "sector": "sector",
    "bm25_score_first": "bm25_score_first",
    "Short_name": "short_name",
}


def read_daily_temperature_files(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of the daily temperature files, with their file and position."""
    lines = spark.read.text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )


def read_policy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Policy records read by header name, every field as raw text, with record_no in file order.

    Quoted fields may hold the separator, doubled quotes and line breaks.  A
    record missing columns gets NULLs, so validation rejects it instead of the
    whole import failing.  Empty fields stay ``''`` (as the source writes them).
    """
    raw = (spark.read.option("sep", ";").option("header", True).option("quote", '"')
           .option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE")
           .option("nullValue", "\u0000").option("emptyValue", "")
           .csv(path))
    present = set(raw.columns)
    # Spark reads large files first; a file is never split here, so row numbers rise within it.
    files = F.array(*map(F.lit, sorted(raw.inputFiles())))
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return raw.select(
        (F.array_position(files, F.input_file_name()) * F.lit(1 << 33) + position).alias("record_no"),
        *[(F.col(f"`{header}`") if header in present else F.lit(None).cast("string")).alias(name)
          for header, name in POLICY_CSV_COLUMNS.items()],
    )


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("wholetext", True).text(path).select(
        F.try_parse_json("value").alias("file"))


def _documents(items: DataFrame) -> DataFrame:
    body = F.to_json(F.col("doc"))
    return items.filter(F.col("doc").isNotNull()).select(
        json_string(F.col("doc"), "$._id").alias("doc_id"),
        json_string(F.col("doc"), "$._rev").alias("rev"),
        body.alias("body"))


def read_bulk_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of bulk files ``{"docs": [doc, ...]}`` as (doc_id, rev, body)."""
    files = _whole_files(spark, path)
    docs = files.select(F.explode(F.try_variant_get("file", "$.docs", "array<variant>")).alias("doc"))
    return _documents(docs)


def read_document_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Documents of exported snapshot pages ``{"rows": [{"doc": doc}, ...]}``; rows without a doc are skipped."""
    files = _whole_files(spark, path)
    rows = files.select(F.explode(F.try_variant_get("file", "$.rows", "array<variant>")).alias("row"))
    return _documents(rows.select(F.try_variant_get("row", "$.doc", "variant").alias("doc")))


def parse_change_pages(pages: DataFrame, page_col: str = "value") -> DataFrame:
    """Changes of feed pages ``{"results": [{"seq", "id", "changes", "deleted", "doc"}], "last_seq"}``.

    Returns seq, doc_id, rev, deleted and doc (VARIANT; NULL when the page left
    the document out).  A page that isn't JSON is an error: skipping it would
    lose its changes.
    """
    parsed = with_json(pages, "page", page_col, strict=True)
    results = parsed.select(F.explode(F.try_variant_get("page", "$.results", "array<variant>")).alias("c"))
    doc = F.try_variant_get("c", "$.doc", "variant")
    return results.select(
        F.try_variant_get("c", "$.seq", "bigint").alias("seq"),
        F.try_variant_get("c", "$.id", "string").alias("doc_id"),
        F.coalesce(F.try_variant_get("c", "$.changes[0].rev", "string"), json_string(doc, "$._rev")).alias("rev"),
        F.coalesce(F.try_variant_get("c", "$.deleted", "boolean"), F.lit(False)).alias("deleted"),
        F.when(~F.is_variant_null(doc), doc).alias("doc"))


def read_change_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Changes of landed feed pages: seq, doc_id, rev, deleted and body (NULL when the page left it out)."""
    pages = spark.read.option("wholetext", True).text(path)
    return parse_change_pages(pages).withColumn("body", F.to_json("doc")).drop("doc")


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with one JSON document each: ``line_id`` and ``line``.

    Large files are read by several tasks.  ``line_id`` orders lines by file name
    and place in the file; it is a struct, since a task can't know how many lines
    stand before its part of a file.
    """
    return spark.read.text(path).select(
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("line_id"),
        F.col("value").alias("line"))
