"""Validation and upsert of raw climate-policy records.

Records arrive by header name as raw text.  Numbers are typed strictly (no
padding, no decimals for integers, decimal comma for the score).  Invalid
records go to quarantine with the first failing test instead of ending the
import; valid records are upserted on (ipcc_region, year, index), the record
latest in file order winning whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from climetric.functions.text import decimal_comma, strict_int
from climetric.operators.keys import latest_by_key
from climetric.operators.rows import rows_where

POLICY_KEY = ("ipcc_region", "year", "index")
POLICY_COLUMNS = ("ipcc_region", "year", "index", "bm25_score_first", "policy_raw",
                  "policy_type", "sector", "pays")


def parse_policy_records(records: DataFrame, extra: tuple = ()) -> DataFrame:
    """Typed policy columns plus ``record_no`` and the first rejection ``reason``.

    ``extra`` lists raw columns to carry along, as (name, alias) pairs.
    """
    index = strict_int("policy_index")
    year = strict_int("policy_year")
    region = F.col("ipcc_region")
    reason = (
        F.when(index.isNull(), F.lit("index"))
        .when(year.isNull(), F.lit("year"))
        .when(region.isNull() | (region == ""), F.lit("region"))
    )
    return records.select(
        F.col("record_no"),
        region.alias("ipcc_region"),
        year.alias("year"),
        index.alias("index"),
        decimal_comma("bm25_score_first").alias("bm25_score_first"),
        F.coalesce(F.col("policy_raw"), F.lit("")).alias("policy_raw"),
        F.coalesce(F.col("policy_type"), F.lit("")).alias("policy_type"),
        F.coalesce(F.col("sector"), F.lit("")).alias("sector"),
        F.coalesce(F.col("short_name"), F.lit("")).alias("pays"),
        reason.alias("reason"),
        *[F.col(name).alias(alias) for name, alias in extra],
    )


def valid_policy_records(records: DataFrame) -> DataFrame:
    """Valid records: record_no and the typed policy columns."""
    return rows_where(parse_policy_records(records), F.col("reason").isNull(), ["record_no", *POLICY_COLUMNS])


def policy_record_rejects(records: DataFrame) -> DataFrame:
    """record_no and reason of every invalid record."""
    return rows_where(parse_policy_records(records), F.col("reason").isNotNull(), ["record_no", "reason"])


def upsert_policies(valid: DataFrame) -> DataFrame:
    """One row per key: the valid record with the highest record_no."""
    return latest_by_key(valid, POLICY_KEY, "record_no").select(*POLICY_COLUMNS)


def current_policies(records: DataFrame, with_text: bool = True) -> DataFrame:
    """Raw records to the keyed policy table; without the text, which is most of its size, if nobody reads it."""
    columns = [c for c in POLICY_COLUMNS if with_text or c != "policy_raw"]
    valid = rows_where(parse_policy_records(records), F.col("reason").isNull(), ["record_no", *columns])
    return latest_by_key(valid, POLICY_KEY, "record_no").select(*columns)


def policy_key_conflicts(records: DataFrame) -> DataFrame:
    """Keys claimed by two or more valid records, with the winning record_no.

    ``distinct_versions`` compares the raw payload (NULL counted as a value).
    Counting goes through a (key, version) aggregation first, so a key with
    many repeats is reduced map-side before the shuffle on the key.
    """
    payload = ("policy_raw", "policy_type", "sector", "bm25_score_first", "short_name")
    extra = tuple((c, f"raw_{c}") for c in payload)
    per_version = (
        parse_policy_records(records, extra)
        .filter(F.col("reason").isNull())
        .groupBy(*POLICY_KEY, *[f"raw_{c}" for c in payload])
        .agg(F.count("*").alias("n"), F.max("record_no").alias("last_no"))
    )
    return (
        per_version.groupBy(*POLICY_KEY)
        .agg(F.sum("n").alias("records"), F.count("*").alias("distinct_versions"),
             F.max("last_no").alias("winning_record_no"))
        .filter(F.col("records") >= 2)
        .select(*POLICY_KEY, "records", "distinct_versions", "winning_record_no")
    )
