"""Job entry points: each takes a session and the folder of raw landing tables.

These are what a scheduler calls.  Each reads only the landing tables it
needs, runs one analysis or loading job, performs the job's side effects
(views, exports, quarantine tables) and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from climetric.operators import energy as energy_ops
from climetric.operators import energy_history, heat_waves
from climetric.operators import policies as policy_ops
from climetric.operators import temperature as temperature_ops
from climetric.operators.disasters import disaster_details as details_of
from climetric.operators.disasters import disaster_details_as_written as details_as_written_of
from climetric.operators.materialize import materialize
from climetric.plans import analyses, approx, models, pipelines, quality, report_run, reports
from climetric.plans.inputs import WarehouseInputs
from climetric.plans.policy_search import search_policies
from climetric.plans.text_similarity import near_duplicate_pairs
from climetric.sources.warehouse import Warehouse

VIEW_NAMES = pipelines.VIEW_NAMES


def _register(spark: SparkSession, df: DataFrame, view: str) -> DataFrame:
    df.createOrReplaceTempView(view)
    return spark.table(view)


def _register_and_export(spark: SparkSession, df: DataFrame, view: str) -> DataFrame:
    """Register the view, export its whole content for reporting, return the exported rows.

    The result is read back from the export, so the analysis runs once.
    """
    path = Warehouse.open(spark).export(view, _register(spark, df, view))
    return spark.read.parquet(path)


# ------------------------------------------------------------------ the views

def harmonized_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return _register(spark, analyses.harmonized_temperature(w.temperature()),
                     VIEW_NAMES["harmonized_temperature"])


def disaster_details(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return _register(spark, details_of(w.star()), VIEW_NAMES["disaster_details"])


def disaster_details_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    return details_as_written_of(WarehouseInputs(spark, source_dir).star())


def fossil_vs_disasters(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return _register_and_export(spark, analyses.fossil_vs_disasters(w.energy(), details_of(w.star())),
                                VIEW_NAMES["fossil_vs_disasters"])


def fossil_vs_disasters_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return analyses.fossil_vs_disasters_as_written(w.energy(), w.star())


def policy_effect_on_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    w = WarehouseInputs(spark, source_dir)
    return _register_and_export(spark, analyses.policy_effect_on_energy(w.energy(), w.policies()),
                                VIEW_NAMES["policy_effect_on_energy"])


# ------------------------------------------------------------------ analyses

def policy_counts_with_temperature(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return analyses.policy_counts_with_temperature(w.policies(), w.temperature())


def warming_vs_disasters(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return analyses.warming_vs_disasters(w.temperature(), w.star())


def warming_vs_disasters_full(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return analyses.warming_vs_disasters_full(w.temperature(), w.star())


def warming_vs_disasters_by_region(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return reports.warming_vs_disasters_by_region(w.temperature(), w.star())


def disasters_before_after_first_policy(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return analyses.disasters_before_after_first_policy(w.star(), w.policies())


def disasters_before_after_first_policy_full(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return analyses.disasters_before_after_first_policy_full(w.star(), w.policies())


def energy_around_disasters(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return analyses.energy_around_disasters(w.star(), materialize(w.energy()))


def energy_around_disasters_skip_nulls(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return analyses.energy_around_disasters(w.star(), materialize(w.energy()), skip_nulls=True)


def disasters_and_policies(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return analyses.disasters_and_policies(w.star(), w.policies())


def temperature_range_by_disaster_type(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return analyses.temperature_range_by_disaster_type(w.star(), w.temperature())


def policy_emission_delay(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return analyses.policy_emission_delay(w.policies(), materialize(w.energy()))


def policy_response_delay(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return analyses.policy_response_delay(w.star(), w.policies())


# ------------------------------------------------------------------- reports

def warming_trend_by_country(spark, source_dir):
    return reports.warming_trend_by_country(WarehouseInputs(spark, source_dir).temperature())


def temperature_anomaly_by_country_year(spark, source_dir):
    return reports.temperature_anomaly_by_country_year(WarehouseInputs(spark, source_dir).temperature())


def hottest_years_by_country(spark, source_dir):
    return reports.hottest_years_by_country(WarehouseInputs(spark, source_dir).temperature())


def monthly_mean_temperature(spark, source_dir):
    return reports.monthly_mean_temperature(WarehouseInputs(spark, source_dir).temperature_lines())


def city_yearly_mean_temperature(spark, source_dir):
    return reports.city_yearly_mean_temperature(WarehouseInputs(spark, source_dir).temperature_lines())


def yearly_temperature_with_subzero(spark, source_dir, min_value: float = -98.0):
    return WarehouseInputs(spark, source_dir).temperature(min_value=min_value)


def emissions_per_capita_by_country_year(spark, source_dir):
    return reports.emissions_per_capita_by_country_year(WarehouseInputs(spark, source_dir).energy())


def energy_totals_by_region_year(spark, source_dir):
    return reports.energy_totals_by_region_year(WarehouseInputs(spark, source_dir).energy())


def top_emitters_by_year(spark, source_dir):
    return reports.top_emitters_by_year(WarehouseInputs(spark, source_dir).energy())


def energy_year_over_year_by_country(spark, source_dir):
    return reports.energy_year_over_year_by_country(WarehouseInputs(spark, source_dir).energy())


def policy_counts_by_region_year(spark, source_dir):
    return reports.policy_counts_by_region_year(WarehouseInputs(spark, source_dir).policies())


def first_policy_year_by_country(spark, source_dir):
    return reports.first_policy_year_by_country(WarehouseInputs(spark, source_dir).policies())


def disaster_subgroup_counts_by_region_year(spark, source_dir):
    details = details_of(WarehouseInputs(spark, source_dir).star())
    return reports.disaster_subgroup_counts_by_region_year(details)


def disaster_warming_correlation(spark, source_dir):
    return reports.disaster_warming_correlation(warming_vs_disasters_by_region(spark, source_dir))


def fossil_disaster_correlation(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return reports.fossil_disaster_correlation(
        analyses.fossil_vs_disasters(w.energy(), details_of(w.star())))


def heat_waves_by_city(spark, source_dir):
    return heat_waves.heat_waves_by_city(WarehouseInputs(spark, source_dir).temperature_lines())


def temperature_records_by_region_year(spark, source_dir):
    return heat_waves.temperature_records(WarehouseInputs(spark, source_dir).temperature_lines())


def fill_energy_gaps(spark, source_dir):
    return reports.fill_energy_gaps(WarehouseInputs(spark, source_dir).energy())


def policy_effect_against_control(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return reports.policy_effect_against_control(w.policies(), w.energy())


def search_policy_texts(spark, source_dir, search: str = "flood early warning", k: int = 20):
    """The policies whose texts match ``search`` best."""
    return search_policies(WarehouseInputs(spark, source_dir).policies(with_text=True), search, k)


def country_year_profile(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return reports.country_year_profile(w.temperature(), w.energy(), w.policies(), w.star())


def run_warehouse_reports(spark, source_dir):
    """Load the warehouse tables once, run the twelve analyses on them and store every result."""
    wh = Warehouse.open(spark)
    return report_run.store_reports(report_run.load_tables(WarehouseInputs(spark, source_dir), wh), wh)


# ------------------------------------------------------------------- quality

def temperature_line_rejects(spark, source_dir):
    lines = WarehouseInputs(spark, source_dir).temperature_lines()
    return Warehouse.open(spark).publish_parquet(
        "temperature_line_rejects", temperature_ops.rejected_lines(lines))


def temperature_file_quality(spark, source_dir):
    return quality.temperature_file_quality(WarehouseInputs(spark, source_dir).temperature_lines())


def policy_record_rejects(spark, source_dir):
    records = WarehouseInputs(spark, source_dir).policy_records()
    return Warehouse.open(spark).publish_parquet(
        "policy_record_rejects", policy_ops.policy_record_rejects(records))


def policy_key_conflicts(spark, source_dir):
    return policy_ops.policy_key_conflicts(WarehouseInputs(spark, source_dir).policy_records())


def energy_document_rejects(spark, source_dir):
    return energy_ops.document_rejects(WarehouseInputs(spark, source_dir).energy_docs())


def disaster_orphan_references(spark, source_dir):
    return quality.disaster_orphan_references(WarehouseInputs(spark, source_dir).star())


def duplicate_energy_country_years(spark, source_dir):
    return quality.duplicate_energy_country_years(WarehouseInputs(spark, source_dir).energy())


def energy_year_gaps(spark, source_dir):
    return quality.energy_year_gaps(WarehouseInputs(spark, source_dir).energy())


def energy_feed_daily_summary(spark, source_dir):
    return quality.energy_feed_daily_summary(WarehouseInputs(spark, source_dir).energy_changes())


def country_name_mismatches(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    sources = {
        "temperature": w.temperature().select(F.col("country").alias("name")),
        "energy": w.energy().select(F.col("country").alias("name")),
        "policies": w.policies().select(F.col("pays").alias("name")),
    }
    return quality.country_name_mismatches(sources, w.raw("disaster_countries"))


# -------------------------------------------------------------------- approx

def approx_distinct_cities_by_country_year(spark, source_dir):
    return approx.approx_distinct_cities_by_country_year(WarehouseInputs(spark, source_dir).temperature_lines())


def approx_temperature_quantiles_by_country_year(spark, source_dir):
    return approx.approx_temperature_quantiles_by_country_year(
        WarehouseInputs(spark, source_dir).temperature_lines())


def approx_top_event_names(spark, source_dir):
    return approx.approx_top_event_names(WarehouseInputs(spark, source_dir).raw("disaster_events"))


def policy_text_near_duplicates(spark, source_dir, threshold: float = 0.8):
    """Pairs of policy texts whose word 3-shingle Jaccard similarity is at least ``threshold``."""
    return near_duplicate_pairs(WarehouseInputs(spark, source_dir).policy_records(), threshold)


def energy_mix_clusters(spark, source_dir, k: int = 4):
    return models.energy_mix_clusters(WarehouseInputs(spark, source_dir).energy(), k=k)


def policy_type_classifier(spark, source_dir):
    return models.policy_type_classifier(WarehouseInputs(spark, source_dir).policies(with_text=True))


def disaster_count_forecast(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    by_region = reports.warming_vs_disasters_by_region(w.temperature(), w.star())
    fossil = analyses.energy_region_totals(w.energy()).select(
        "region", "year", F.col("fossil").alias("total_fossil"))
    return models.disaster_count_forecast(by_region, fossil)


# ---------------------------------------------------------- energy documents

def current_energy_documents(spark, source_dir):
    return WarehouseInputs(spark, source_dir).energy()


def energy_document_history(spark, source_dir):
    """Every version of each energy document with the period in which it was valid."""
    w = WarehouseInputs(spark, source_dir)
    return energy_history.document_history(w.energy_docs(), w.energy_changes())


def reconcile_energy_export(spark, source_dir):
    """Documents in which the change feed's state and the later full export differ."""
    w = WarehouseInputs(spark, source_dir)
    return energy_history.export_differences(w.energy_docs(), w.energy_changes(), w.energy_export_lines())


def find_energy_by_country_year(spark, source_dir, country: str = "Quelmora", year: int = 2010):
    """Current energy rows of one country and year (exact text match), from the stored table."""
    w = WarehouseInputs(spark, source_dir)
    energy = pipelines.stored_energy(w.energy_docs(), w.energy_changes(), Warehouse.open(spark))
    return energy.filter((F.col("country") == F.lit(country)) & (F.col("year") == F.lit(year)))


def energy_append_log_as_written(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    return energy_ops.append_log_as_written(w.energy_docs(), w.energy_changes())


def backfill_energy_keep_zero(spark, source_dir):
    docs = WarehouseInputs(spark, source_dir).energy_docs()
    return energy_ops.clean_documents(docs, keep=("doc_id",), keep_zero=True)


def backfill_energy_documents(spark, source_dir):
    """Backfill the year-partitioned energy table; returns the snapshot's usable documents."""
    docs = WarehouseInputs(spark, source_dir).energy_docs()
    pipelines.backfill_energy(docs, Warehouse.open(spark))
    return energy_ops.clean_documents(docs)


def bulk_load_energy_export(spark, source_dir):
    """Load the store's full export into the energy table and account for every line."""
    lines = WarehouseInputs(spark, source_dir).energy_export_lines()
    return pipelines.load_energy_export(lines, Warehouse.open(spark))


def preview_rows(spark, source_dir, n: int = 10):
    return WarehouseInputs(spark, source_dir).temperature_lines().limit(n)


# ------------------------------------------------------------------ loading

def ingest_daily_temperatures(spark, source_dir):
    lines = WarehouseInputs(spark, source_dir).temperature_lines()
    return pipelines.ingest_temperatures(lines, Warehouse.open(spark))


def ingest_policy_records(spark, source_dir):
    records = WarehouseInputs(spark, source_dir).policy_records()
    wh = Warehouse.open(spark)
    return pipelines.ingest_policies(records, wh)


def replicate_disaster_tables(spark, source_dir):
    w = WarehouseInputs(spark, source_dir)
    tables = {name: w.raw(name) for name in pipelines.DISASTER_TABLES}
    return pipelines.replicate_tables(tables, Warehouse.open(spark))


def backfill_then_follow_energy(spark, source_dir):
    """Snapshot plus the feed drained to its end, each (doc_id, rev) loaded once."""
    w = WarehouseInputs(spark, source_dir)
    return pipelines.load_energy(w.energy_docs(), w.energy_changes(), Warehouse.open(spark)).select(
        "doc_id", "rev", "seq", *energy_ops.ENERGY_COLUMNS)


def refresh_warehouse(spark, source_dir):
    """Rebuild the warehouse, register the four views, and report each table's size."""
    return pipelines.refresh_warehouse(WarehouseInputs(spark, source_dir), Warehouse.open(spark))
