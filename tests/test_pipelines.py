"""Loading pipelines: reruns replace rather than duplicate; incremental policy loads upsert."""

import os

from climetric.operators.energy import clean_documents
from climetric.plans import jobs, pipelines

VIEWS = ["temperature_h_ext_harm", "vw_disaster_details", "v_energy_variation_catastrophe",
         "vw_policy_effect_on_energy"]


def test_refresh_twice_gives_same_tables(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    first = dict(tuple(r) for r in jobs.refresh_warehouse(spark, source).collect())
    second = dict(tuple(r) for r in jobs.refresh_warehouse(spark, source).collect())
    assert first == second
    assert set(first) == {"temperature", "policies", "energy", "disaster", "country", "disaster_region",
                          "disastersubgroup", "disastertype", "disastersubtype", "continent"}
    assert first["temperature"] == jobs.ingest_daily_temperatures(spark, source).count()
    assert first["energy"] == jobs.backfill_then_follow_energy(spark, source).count()
    assert first["disaster"] == spark.read.parquet(f"{source}/disaster_events.parquet").count()
    for view in VIEWS:
        assert spark.catalog.tableExists(view)


def test_lookups_read_one_year_of_the_stored_table(spark, data_dir, scratch_dir):
    from contextlib import redirect_stdout
    from io import StringIO

    source = f"{data_dir}/sf0.01"
    found = jobs.find_energy_by_country_year(spark, source, "Quelmora", 2010)
    plan = StringIO()
    with redirect_stdout(plan):
        found.explain()
    assert "PartitionFilters: [isnotnull(year" in plan.getvalue() and "EqualTo(country,Quelmora)" in plan.getvalue()
    files = spark.table("climate.energy_current").inputFiles()
    jobs.find_energy_by_country_year(spark, source, "Quelmora", 2011)
    assert spark.table("climate.energy_current").inputFiles() == files         # not built again
    jobs.find_energy_by_country_year(spark, f"{data_dir}/sf0.001", "Quelmora", 2011)
    assert spark.table("climate.energy_current").inputFiles() != files
