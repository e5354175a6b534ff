"""Data-quality and audit reports over the raw feeds and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from climetric.functions.text import normalize_name
from climetric.operators.disasters import DisasterStar
from climetric.operators.temperature import REJECT_REASONS, classify_lines


def temperature_file_quality(lines: DataFrame) -> DataFrame:
    """Per raw file: all lines, kept lines and dropped lines by reason."""
    classified = classify_lines(lines)
    by_reason = [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    return classified.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count_if(F.col("reason").isNull()).alias("kept"), *by_reason)


def disaster_orphan_references(star: DisasterStar) -> DataFrame:
    """NULL and unknown lookup ids of disasters, one row per kind of reference.

    The fact table is first reduced to counts per combination of ids (a
    map-side combined aggregation), so the lookup joins see one row per
    distinct combination rather than one per disaster, however skewed the ids.
    Each lookup then contributes a marker column via a left join, and all ten
    counts come from one aggregation.
    """
    kinds = ("country", "region", "subgroup", "type", "subtype")
    id_cols = [star.lookup(kind)[0] for kind in kinds]
    events = star.events.groupBy(*id_cols).agg(F.count("*").alias("_n"))
    counts = []
    for kind in kinds:
        id_col, table = star.lookup(kind)
        known = table.select(F.col(id_col), F.lit(True).alias(f"_known_{kind}")).dropDuplicates([id_col])
        events = events.join(known, id_col, "left")
        unknown = F.col(id_col).isNotNull() & F.col(f"_known_{kind}").isNull()
        counts += [
            F.sum(F.when(F.col(id_col).isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias(f"{kind}_null"),
            F.sum(F.when(unknown, F.col("_n")).otherwise(0)).cast("bigint").alias(f"{kind}_unknown"),
        ]
    totals = events.agg(*counts)
    stack = ", ".join(f"'{k}', {k}_null, {k}_unknown" for k in kinds)
    return totals.selectExpr(f"stack({len(kinds)}, {stack}) as (reference, null_ids, unknown_ids)")


def duplicate_energy_country_years(energy: DataFrame) -> DataFrame:
    return (
        energy.filter(F.col("country").isNotNull() & F.col("year").isNotNull())
        .groupBy("country", "year").agg(F.count_distinct("doc_id").alias("documents"))
        .filter(F.col("documents") >= 2)
    )


def energy_year_gaps(energy: DataFrame) -> DataFrame:
    per_country = (
        energy.filter(F.col("country").isNotNull() & F.col("year").isNotNull())
        .groupBy("country")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
             F.count_distinct("year").alias("years_present"))
    )
    return per_country.withColumn(
        "missing_years",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("years_present")).cast("bigint"))


def energy_feed_daily_summary(changes: DataFrame) -> DataFrame:
    """Per UTC landing day: rows, distinct changes, replays, deletions, missing bodies, documents.

    Copies of a change are reduced per (day, seq) first, so the daily
    aggregation sees each change once.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    per_change = changes.groupBy(day.alias("landed_date"), "seq").agg(
        F.count("*").alias("copies"),
        F.max("deleted").alias("deleted"),
        F.max(F.col("body").isNull()).alias("missing_body"),
        F.first("doc_id").alias("doc_id"),
    )
    return (
        per_change.groupBy("landed_date")
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_changes"),
             F.count_if("deleted").alias("deletions"), F.count_if("missing_body").alias("missing_bodies"),
             F.count_distinct("doc_id").alias("documents"))
        .select("landed_date", "rows", "distinct_changes",
                (F.col("rows") - F.col("distinct_changes")).alias("replays"),
                "deletions", "missing_bodies", "documents")
    )


def country_name_mismatches(sources: dict[str, DataFrame], countries: DataFrame) -> DataFrame:
    """Names in each source that equal no lookup country exactly, with the likely intended name.

    ``sources`` maps a source label to a DataFrame with a ``name`` column.
    """
    counted = None
    for label, df in sources.items():
        c = (df.filter(F.col("name").isNotNull()).groupBy("name").agg(F.count("*").alias("rows"))
             .withColumn("source", F.lit(label)))
        counted = c if counted is None else counted.unionByName(c)
    lookup = countries.select("name").filter(F.col("name").isNotNull()).distinct()
    unmatched = counted.join(lookup, "name", "left_anti")
    normalized = lookup.groupBy(normalize_name("name").alias("_norm")).agg(
        F.min("name").alias("matched_name"))
    return (
        unmatched.withColumn("_norm", normalize_name("name"))
        .join(normalized, "_norm", "left")
        .select("source", "name", "matched_name", "rows")
    )
