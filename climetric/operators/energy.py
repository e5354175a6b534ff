"""Cleaning and current state of energy JSON documents.

A document is one country-year of energy use.  Bodies are parsed once into
VARIANT; every rule is then a built-in expression on that value.  Snapshot
rows and change-feed rows share the same rules, so batch backfill, the stream
follower and the current-state view cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from climetric.operators.rows import rows_where
from climetric.functions.documents import (
    is_object,
    is_present,
    json_falsy,
    json_integer,
    json_measure,
    json_missing_or_null,
    json_string,
    json_type,
    with_json,
)

MEASURE_PATHS = {
    "hydro_twh": "$.renewable.hydro_twh",
    "solar_twh": "$.renewable.solar_twh",
    "wind_twh": "$.renewable.wind_twh",
    "coal_ton": "$.fossil.coal_ton",
    "gas_m3": "$.fossil.gas_m3",
    "oil_m3": "$.fossil.oil_m3",
    "nuclear_twh": "$.nuclear_twh",
}
# Emissions key, and the misspelt key older documents use instead.
EMISSIONS_PATH = "$.gas_emissions_ton"
LEGACY_EMISSIONS_PATH = "$.gas_emmissions_ton"

ENERGY_COLUMNS = ("country", "region", "hydro_twh", "solar_twh", "wind_twh", "coal_ton",
                  "gas_m3", "oil_m3", "nuclear_twh", "gas_emissions_ton", "population", "year")
REJECT_REASONS = ("not_json", "design", "deleted", "bad_group")


def with_document(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse the JSON body once into a VARIANT column ``doc`` (NULL when not JSON).

    The parser stops after the first value it finds.  An end mark behind the body
    shows whether that value was all of it.
    """
    closed = with_json(df, "closed_body", F.concat(F.lit("["), F.col(body_col), F.lit(',"end"]')))
    whole = ((F.try_variant_get("closed_body", "$[1]", "string") == "end")
             & F.try_variant_get("closed_body", "$[2]", "variant").isNull())
    return (closed.withColumn("doc", F.when(whole, F.try_variant_get("closed_body", "$[0]", "variant")))
            .drop("closed_body"))


def reject_reason(doc_id: Column, doc: Column) -> Column:
    """First skip rule that applies, or NULL when the document is usable."""
    deleted = (json_type(doc, "$._deleted") == "BOOLEAN") & F.coalesce(
        F.try_variant_get(doc, "$._deleted", "boolean"), F.lit(False))

    def bad_group(path: str) -> Column:
        return is_present(doc, path) & ~is_object(doc, path)

    return (
        F.when(~is_object(doc), F.lit("not_json"))
        .when(F.coalesce(doc_id.startswith("_design/"), F.lit(False)), F.lit("design"))
        .when(deleted, F.lit("deleted"))
        .when(bad_group("$.renewable") | bad_group("$.fossil"), F.lit("bad_group"))
    )


def emissions(doc: Column, keep_zero: bool = False) -> Column:
    """Emissions with the fallback to the misspelt key.

    By default the misspelt key is used whenever the right one is falsy
    (missing, null, false, 0 or ''), so a recorded 0 falls through.  With
    ``keep_zero`` only a missing or null value falls through.
    """
    primary = json_measure(doc, EMISSIONS_PATH)
    legacy = json_measure(doc, LEGACY_EMISSIONS_PATH)
    falls_through = (json_missing_or_null(doc, EMISSIONS_PATH) if keep_zero
                     else json_falsy(doc, EMISSIONS_PATH))
    return F.when(falls_through, legacy).otherwise(primary)


def energy_values(doc: Column, keep_zero: bool = False) -> list[Column]:
    """The twelve typed energy columns of a document, in table order."""
    cols = {
        "country": json_string(doc, "$.country"),
        "region": json_string(doc, "$.region"),
        **{name: json_measure(doc, path) for name, path in MEASURE_PATHS.items()},
        "gas_emissions_ton": emissions(doc, keep_zero),
        "population": json_integer(doc, "$.population", "bigint"),
        "year": json_integer(doc, "$.year", "int"),
    }
    return [cols[name].alias(name) for name in ENERGY_COLUMNS]


def classify_documents(docs: DataFrame, id_col: str = "doc_id", body_col: str = "body") -> DataFrame:
    """Add ``doc`` (VARIANT) and ``reason`` (NULL when usable)."""
    parsed = with_document(docs, body_col)
    return parsed.withColumn("reason", reject_reason(F.col(id_col), F.col("doc")))


def clean_documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), keep_zero: bool = False,
                    id_col: str = "doc_id", body_col: str = "body") -> DataFrame:
    """Usable documents flattened to ``keep`` columns plus the energy columns.

    The body is parsed once per document: values and skip reason are computed
    from the same parsed value, then usable rows are selected.
    """
    classified = classify_documents(docs, id_col, body_col)
    values = classified.select(*[F.col(c) for c in keep], *energy_values(F.col("doc"), keep_zero), "reason")
    return rows_where(values, F.col("reason").isNull(), [*keep, *ENERGY_COLUMNS])


def document_rejects(docs: DataFrame) -> DataFrame:
    """doc_id and first skip reason of every unusable snapshot document."""
    return rows_where(classify_documents(docs), F.col("reason").isNotNull(), ["doc_id", "reason"])


def clean_current(latest: DataFrame) -> DataFrame:
    """Cleaned documents from ``latest(doc_id, last_change, last_body)``: doc_id, rev (the body's _rev), energy columns.

    The latest change decides whether a document is deleted; the body is the
    latest that any change carried.
    """
    bodies = latest.filter(~F.col("last_change.deleted") & F.col("last_body").isNotNull()).select(
        "doc_id", F.col("last_body.body").alias("body"))
    parsed = with_document(bodies)
    values = parsed.select("doc_id", json_string(F.col("doc"), "$._rev").alias("rev"),
                           *energy_values(F.col("doc")),
                           reject_reason(F.col("doc_id"), F.col("doc")).alias("reason"))
    return rows_where(values, F.col("reason").isNull(), ["doc_id", "rev", *ENERGY_COLUMNS])


def current_documents(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Cleaned current state after the snapshot and every feed change.

    Replays and re-sends change nothing.  One hash aggregation on doc_id over
    the union of both inputs; ``max(struct)`` combines map-side.
    """
    events = snapshot.select(
        "doc_id", F.lit(-1).cast("bigint").alias("pos"), F.lit(False).alias("deleted"), "body"
    ).unionByName(changes.select("doc_id", F.col("seq").alias("pos"), "deleted", "body"))
    return clean_current(events.groupBy("doc_id").agg(
        F.max(F.struct("pos", "deleted")).alias("last_change"),
        F.max(F.when(F.col("body").isNotNull(), F.struct("pos", "body"))).alias("last_body")))


def applied_changes(changes: DataFrame) -> DataFrame:
    """Each distinct seq once (replayed copies of a change are identical rows)."""
    return changes.dropDuplicates(["seq"])


def feed_rows(changes: DataFrame) -> DataFrame:
    """Rows the change follower appends: one per applied seq with a usable body."""
    usable = applied_changes(changes).filter(~F.col("deleted") & F.col("body").isNotNull())
    return clean_documents(usable, keep=("seq", "doc_id", "rev"))


def append_log_as_written(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot rows plus one row per delivered change body, duplicates included.

    Every delivered copy of a change counts (replays and re-sends too); a
    deletion adds nothing and removes nothing.
    """
    base = clean_documents(snapshot, keep=())
    delivered = clean_documents(changes.filter(~F.col("deleted") & F.col("body").isNotNull()), keep=())
    return base.unionByName(delivered)


def backfill_then_follow_rows(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot rows, then feed rows whose (doc_id, rev) was not loaded before.

    Overlap between snapshot and feed, re-sends and replays are removed by
    document id and revision; a feed row carries the lowest seq of its
    (doc_id, rev).
    """
    loaded = clean_documents(snapshot, keep=("doc_id", "rev")).withColumn(
        "seq", F.lit(None).cast("bigint"))
    first_delivery = (
        changes.filter(~F.col("deleted") & F.col("body").isNotNull())
        .groupBy("doc_id", "rev")
        .agg(F.min(F.struct("seq", "body")).alias("first"))
        .select("doc_id", "rev", "first.seq", "first.body")
        .join(snapshot.select("doc_id", "rev"), ["doc_id", "rev"], "left_anti")
    )
    followed = clean_documents(first_delivery, keep=("doc_id", "rev", "seq"))
    return loaded.unionByName(followed).select("doc_id", "rev", "seq", *ENERGY_COLUMNS)
