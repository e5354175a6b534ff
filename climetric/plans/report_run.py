"""Run the warehouse analyses over the stored tables and store their results for reporting.

The raw feeds are cleaned once, into the warehouse's tables.  All analyses then
read those tables.  Each result is a table of its own, ``report_<name>``, which
a later run replaces.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from climetric.operators.disasters import DisasterStar, disaster_details
from climetric.plans import analyses, reports
from climetric.plans.inputs import WarehouseInputs
from climetric.plans.pipelines import (
    DISASTER_TABLES, ingest_policies, ingest_temperatures, replicate_tables, stored_energy,
)
from climetric.sources.warehouse import Warehouse


class StoredTables(NamedTuple):
    """The warehouse tables that the analyses read."""
    temperature: DataFrame
    policies: DataFrame
    energy: DataFrame
    star: DisasterStar


REPORTS: dict[str, Callable[[StoredTables], DataFrame]] = {
    "harmonized_temperature": lambda t: analyses.harmonized_temperature(t.temperature),
    "policy_counts_with_temperature": lambda t: analyses.policy_counts_with_temperature(t.policies, t.temperature),
    "warming_vs_disasters_by_region": lambda t: reports.warming_vs_disasters_by_region(t.temperature, t.star),
    "disasters_before_after_first_policy_full":
        lambda t: analyses.disasters_before_after_first_policy_full(t.star, t.policies),
    "energy_around_disasters": lambda t: analyses.energy_around_disasters(t.star, t.energy),
    "disasters_and_policies": lambda t: analyses.disasters_and_policies(t.star, t.policies),
    "temperature_range_by_disaster_type":
        lambda t: analyses.temperature_range_by_disaster_type(t.star, t.temperature),
    "policy_emission_delay": lambda t: analyses.policy_emission_delay(t.policies, t.energy),
    "policy_response_delay": lambda t: analyses.policy_response_delay(t.star, t.policies),
    "disaster_details": lambda t: disaster_details(t.star),
    "fossil_vs_disasters": lambda t: analyses.fossil_vs_disasters(t.energy, disaster_details(t.star)),
    "policy_effect_on_energy": lambda t: analyses.policy_effect_on_energy(t.energy, t.policies),
}


def stored_tables(wh: Warehouse) -> StoredTables:
    """The tables as the last load left them."""
    def table(name: str) -> DataFrame:
        return wh.spark.table(wh.table_name(name))

    return StoredTables(
        table("temperature"), table("policies"), table("energy_current"),
        DisasterStar(events=table("disaster"), countries=table("country"), regions=table("disaster_region"),
                     subgroups=table("disastersubgroup"), types=table("disastertype"),
                     subtypes=table("disastersubtype")))


def load_tables(inputs: WarehouseInputs, wh: Warehouse) -> StoredTables:
    """Clean every raw feed once and replace the warehouse's tables."""
    ingest_temperatures(inputs.temperature_lines(), wh)
    ingest_policies(inputs.policy_records(), wh)
    stored_energy(inputs.energy_docs(), inputs.energy_changes(), wh)
    needed = [name for name in DISASTER_TABLES if name != "continents"]  # no analysis reads those
    replicate_tables({name: inputs.raw(name) for name in needed}, wh)
    return stored_tables(wh)


def store_reports(tables: StoredTables, wh: Warehouse) -> DataFrame:
    """Store each analysis's whole result under its name; returns ``report`` and ``row_count``."""
    counts = [(name, wh.publish_parquet(f"report_{name}", analysis(tables)).count())
              for name, analysis in REPORTS.items()]
    return wh.spark.createDataFrame(counts, "report string, row_count bigint")
