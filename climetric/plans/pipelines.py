"""End-to-end loading jobs: raw feeds to warehouse tables.

Each job takes DataFrames of raw records and a ``Warehouse``; it quarantines
what it rejects, publishes what it keeps, and returns the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from climetric.operators import energy as energy_ops
from climetric.operators.disasters import DisasterStar, disaster_details
from climetric.plans import analyses
from climetric.operators.energy import ENERGY_COLUMNS
from climetric.operators.energy_exports import export_documents, exported_bodies, loaded_documents
from climetric.operators.materialize import materialize
from climetric.operators.policies import (
    POLICY_COLUMNS, policy_record_rejects, upsert_policies, valid_policy_records,
)
from climetric.operators.temperature import rejected_lines, yearly_temperature
from climetric.sources.files import read_daily_temperature_files, read_document_snapshot, read_policy_csv
from climetric.sources.jdbc import read_jdbc_table
from climetric.sources.warehouse import Warehouse, write_temperature_csv
from climetric.streaming import energy_feed

TEMPERATURE_SCHEMA = StructType([
    StructField("region", StringType()), StructField("country", StringType()),
    StructField("year", IntegerType()), StructField("avgtemperature", DoubleType()),
])

ENERGY_SCHEMA = StructType(
    [StructField("doc_id", StringType()), StructField("rev", StringType()), StructField("seq", LongType()),
     StructField("country", StringType()), StructField("region", StringType())]
    + [StructField(c, DoubleType()) for c in ENERGY_COLUMNS[2:10]]
    + [StructField("population", LongType()), StructField("year", IntegerType())]
)

# Warehouse names of the relational disaster tables, by source table.
DISASTER_TABLES = {
    "disaster_events": "disaster",
    "disaster_countries": "country",
    "disaster_regions": "disaster_region",
    "disaster_subgroups": "disastersubgroup",
    "disaster_types": "disastertype",
    "disaster_subtypes": "disastersubtype",
    "continents": "continent",
}


def ingest_temperatures(lines: DataFrame, wh: Warehouse, table: str = "temperature") -> DataFrame:
    """Daily lines -> yearly means, written as CSV text under an external text table."""
    wh.publish_parquet("temperature_line_rejects", rejected_lines(lines))
    path = wh.new_version_path(table)
    write_temperature_csv(yearly_temperature(lines), path)
    return wh.register_external(table, path, "csv", schema=TEMPERATURE_SCHEMA, header="true")


def ingest_policies(records: DataFrame, wh: Warehouse, table: str = "policies",
                    merge_existing: bool = False) -> DataFrame:
    """Policy records -> quarantine for rejects, keyed Parquet snapshot for the rest.

    A full load (the default) builds the keyed table from ``records`` alone.
    With ``merge_existing`` the records are upserted into the stored snapshot
    (stored rows lose to any incoming record of the same key).  Either way a
    new snapshot version is published; the one being read is never written.
    """
    wh.publish_parquet("policy_record_rejects", policy_record_rejects(records))
    incoming = valid_policy_records(records)
    full = wh.table_name(table)
    if merge_existing and wh.spark.catalog.tableExists(full):
        stored = wh.spark.table(full).withColumn("record_no", F.lit(-1).cast("bigint"))
        incoming = stored.unionByName(incoming.select("record_no", *POLICY_COLUMNS))
    return wh.publish_parquet(table, upsert_policies(incoming))


def backfill_energy(docs: DataFrame, wh: Warehouse, table: str = "energy",
                    keep_zero: bool = False) -> DataFrame:
    """Append snapshot documents to the year-partitioned energy table; skipped documents are reported.

    The table is the one that ``load_energy`` replaces: a row for each loaded
    revision, with the seq of its change (NULL from a snapshot).  Revisions that
    it holds already are not added again, so a rerun changes nothing.
    """
    wh.publish_parquet("energy_document_rejects", energy_ops.document_rejects(docs))
    stored = wh.create_partitioned(table, ENERGY_SCHEMA, "year").select("doc_id", "rev")
    rows = energy_ops.clean_documents(docs, keep=("doc_id", "rev"), keep_zero=keep_zero)
    wh.append_partitioned(table, rows.withColumn("seq", F.lit(None).cast("bigint"))
                          .join(materialize(stored), ["doc_id", "rev"], "left_anti"))
    return wh.spark.table(wh.table_name(table))


def replicate_tables(tables: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Copy each source table whole to a managed table; returns (table_name, row_count)."""
    counts = []
    for source, df in tables.items():
        name = DISASTER_TABLES.get(source, source.lower())
        copy = wh.replace_managed(name, df)
        counts.append(copy.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_energy(docs: DataFrame, changes: DataFrame, wh: Warehouse, table: str = "energy") -> DataFrame:
    """Snapshot plus the whole landed feed, each (doc_id, rev) once, partitioned by year.

    The batch counterpart of following the feed to its end: a rerun publishes
    a new version instead of appending again.
    """
    rows = energy_ops.backfill_then_follow_rows(docs, changes)
    return wh.publish_parquet(table, rows, partition_by=("year",))


def publish_current_energy(documents: DataFrame, wh: Warehouse, table: str = "energy_current") -> DataFrame:
    """Replace the table of current energy documents, one row each.

    It is divided by year and sorted by country, so that a lookup opens one
    year's files and skips those of other countries.
    """
    ordered = documents.repartitionByRange("year", "country").sortWithinPartitions("year", "country")
    return wh.publish_parquet(table, ordered, partition_by=("year",)).select("doc_id", "rev", *ENERGY_COLUMNS)


def stored_energy(docs: DataFrame, changes: DataFrame, wh: Warehouse, table: str = "energy_current") -> DataFrame:
    """The stored table of current documents, built again only if the files of its sources have changed."""
    files = docs.select("_metadata").unionByName(changes.select("_metadata"))
    source = files.select(F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
                          .alias("file")).distinct().agg(
        F.count("*").alias("files"), F.sum(F.xxhash64("file").cast("decimal(38,0)")).alias("digest")).first()
    mark = f"{source.files} files {source.digest}"
    if wh.source_of(table) != mark:
        publish_current_energy(energy_ops.current_documents(docs, changes), wh, table)
        wh.mark_source(table, mark)
    return wh.spark.table(wh.table_name(table)).select("doc_id", "rev", *ENERGY_COLUMNS)


def load_energy_export(lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Replace the current energy documents by those of a full export; returns every line's outcome.

    Skipped lines and their reasons stay in the table ``energy_export_rejects``.
    """
    outcomes = materialize(export_documents(lines))
    publish_current_energy(loaded_documents(outcomes), wh)
    found = outcomes.select("line_id", "doc_id", "outcome")
    wh.publish_parquet("energy_export_rejects", found.filter(F.col("outcome") != "loaded"))
    return found


def reload_energy(lines: DataFrame, landing_dir: str, run_folder: str, wh: Warehouse) -> DataFrame:
    """Replace the current energy documents by a full export's, brought up to date from the feed.

    ``lines`` has the feed position of the export in ``as_of_seq``.  It is stored
    with the exported documents before the landed changes after it are followed.
    A stopped run goes on where it was if it gets the same ``run_folder``.
    """
    outcomes = export_documents(lines).select("line_id", "doc_id", "outcome")
    wh.publish_parquet("energy_export_rejects", outcomes.filter(F.col("outcome") != "loaded"))
    state = f"{run_folder}/state"
    energy_feed.stream_current_energy_state(
        wh.spark, exported_bodies(lines), landing_dir, state, f"{run_folder}/checkpoint",
        start_after_seq=lines.agg(F.max("as_of_seq")).first()[0]).awaitTermination()
    return publish_current_energy(energy_feed.read_current_energy_state(wh.spark, state), wh)


VIEW_NAMES = {
    "harmonized_temperature": "temperature_h_ext_harm",
    "disaster_details": "vw_disaster_details",
    "fossil_vs_disasters": "v_energy_variation_catastrophe",
    "policy_effect_on_energy": "vw_policy_effect_on_energy",
}


def register_views(temperature: DataFrame, policies: DataFrame, energy: DataFrame,
                   star: DisasterStar) -> list[str]:
    """Create or replace the four named views over warehouse tables."""
    details = disaster_details(star)
    views = {
        "harmonized_temperature": analyses.harmonized_temperature(temperature),
        "disaster_details": details,
        "fossil_vs_disasters": analyses.fossil_vs_disasters(energy, details),
        "policy_effect_on_energy": analyses.policy_effect_on_energy(energy, policies),
    }
    for key, df in views.items():
        df.createOrReplaceTempView(VIEW_NAMES[key])
    return list(VIEW_NAMES.values())


def refresh_warehouse(inputs, wh: Warehouse) -> DataFrame:
    """Rebuild every warehouse table from the raw sources and register the views.

    ``inputs`` is a ``WarehouseInputs`` over the landing folder.  Returns
    (table_name, row_count) for every warehouse table.
    """
    sizes = {}
    sizes["temperature"] = ingest_temperatures(inputs.temperature_lines(), wh)
    sizes["policies"] = ingest_policies(inputs.policy_records(), wh)
    sizes["energy"] = load_energy(inputs.energy_docs(), inputs.energy_changes(), wh)
    replicated = replicate_tables({name: inputs.raw(name) for name in DISASTER_TABLES}, wh)
    copy = {DISASTER_TABLES[k]: wh.spark.table(wh.table_name(DISASTER_TABLES[k])) for k in DISASTER_TABLES}
    star = DisasterStar(events=copy["disaster"], countries=copy["country"],
                        regions=copy["disaster_region"], subgroups=copy["disastersubgroup"],
                        types=copy["disastertype"], subtypes=copy["disastersubtype"])
    # The stored energy table keeps every revision; the views count each document once.
    register_views(sizes["temperature"], sizes["policies"], materialize(inputs.energy()), star)
    counted = None
    for name, table in sizes.items():
        c = table.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        counted = c if counted is None else counted.unionByName(c)
    return counted.unionByName(replicated)


# ---------------------------------------------------------------- from files

def ingest_temperature_files(spark, path: str, wh: Warehouse) -> DataFrame:
    """Daily temperature text files -> the yearly temperature text table."""
    return ingest_temperatures(read_daily_temperature_files(spark, path), wh)


def ingest_policy_csv(spark, path: str, wh: Warehouse, merge_existing: bool = True) -> DataFrame:
    """Policy CSV files -> quarantine plus keyed snapshot (upserted into the stored one)."""
    return ingest_policies(read_policy_csv(spark, path), wh, merge_existing=merge_existing)


def backfill_energy_files(spark, path: str, wh: Warehouse, table: str = "energy") -> DataFrame:
    """Exported snapshot pages (``{"rows": [{"doc": ...}]}``) -> the year-partitioned energy table."""
    return backfill_energy(read_document_snapshot(spark, path), wh, table)


def replicate_from_jdbc(spark, url: str, properties: dict[str, str], wh: Warehouse,
                        tables: dict[str, str] | None = None,
                        fact_partitioning: dict | None = None) -> DataFrame:
    """Copy the relational disaster tables over JDBC; connection settings come from the caller.

    ``tables`` maps source table names to landing names (default: the seven
    disaster tables under their landing names).  ``fact_partitioning`` holds
    ``partition_column``, ``lower_bound``, ``upper_bound`` and ``num_partitions``
    for a parallel read of the fact table.
    """
    names = tables or {name: name for name in DISASTER_TABLES}
    frames = {}
    for source, landing in names.items():
        split = fact_partitioning if landing == "disaster_events" else None
        frames[landing] = read_jdbc_table(spark, url, source, properties, **(split or {}))
    return replicate_tables(frames, wh)
