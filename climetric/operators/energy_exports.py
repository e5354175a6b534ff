"""Full exports of the energy store, one JSON document per line.

Every line gets one outcome, so that an export can be accounted for: of several
lines with one document id, the last counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from climetric.functions.documents import is_object, json_string
from climetric.functions.text import strip_whitespace
from climetric.operators.energy import ENERGY_COLUMNS, energy_values, reject_reason, with_document
from climetric.operators.rows import rows_where

LOADED = "loaded"


def export_documents(lines: DataFrame) -> DataFrame:
    """The outcome of each line of ``lines(line_id, line)``, and the document of a loaded one.

    Returns line_id, doc_id, outcome, rev and the energy columns.  The outcome is
    'empty', 'not_json' (no JSON object), 'no_id' (``_id`` isn't text),
    'repeated' (a later line has the id), the reason for which a backfill would
    skip the document, or 'loaded'.  The last two groups have rev.
    """
    text = lines.select("line_id", strip_whitespace("line").alias("body"))
    parsed = with_document(text).select(
        "line_id", (F.coalesce("body", F.lit("")) == "").alias("is_empty"), "doc",
        F.when(is_object("doc"), json_string("doc", "$._id")).alias("doc_id"), is_object("doc").alias("is_object"))
    # Lines without an id have no later copy; numbering them spreads them over all tasks.
    copies = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("line_id")))
    judged = parsed.withColumn("last", F.max("line_id").over(copies)).withColumn(
        "outcome",
        F.when(F.col("is_empty"), "empty").when(~F.col("is_object"), "not_json").when(F.col("doc_id").isNull(), "no_id")
        .when(F.col("line_id") < F.col("last"), "repeated")
        .otherwise(F.coalesce(reject_reason(F.col("doc_id"), F.col("doc")), F.lit(LOADED))))
    return judged.select("line_id", "doc_id", "outcome", json_string("doc", "$._rev").alias("rev"),
                         *energy_values(F.when(F.col("outcome") == LOADED, F.col("doc"))))


def exported_bodies(lines: DataFrame) -> DataFrame:
    """The last body of every document id in an export, whatever it holds: ``doc_id`` and ``body``."""
    parsed = with_document(lines.select("line_id", strip_whitespace("line").alias("body")))
    named = parsed.select("line_id", "body", F.when(is_object("doc"), json_string("doc", "$._id")).alias("doc_id"))
    last = named.groupBy("doc_id").agg(F.max(F.struct("line_id", "body")).alias("last"))
    return rows_where(last.select("doc_id", "last.body"), F.col("doc_id").isNotNull(), ["doc_id", "body"])


def loaded_documents(outcomes: DataFrame) -> DataFrame:
    """The loaded documents among the rows of ``export_documents``."""
    return rows_where(outcomes, F.col("outcome") == LOADED, ["doc_id", "rev", *ENERGY_COLUMNS])
