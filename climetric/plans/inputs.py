"""The warehouse inputs of the analyses, derived from raw landing tables.

``WarehouseInputs`` names each cleaned table once.  Every accessor returns a
lazy DataFrame, so an analysis that needs only two tables scans only those
(and only the columns it uses).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climetric.operators.disasters import DisasterStar
from climetric.operators.energy import current_documents
from climetric.operators.materialize import materialize
from climetric.operators.policies import current_policies
from climetric.operators.temperature import yearly_temperature
from climetric.sources.landing import read_landing_table


class WarehouseInputs:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._yearly: dict[float, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_landing_table(self.spark, self.source_dir, name)

    # Raw feeds
    def temperature_lines(self) -> DataFrame:
        return self.raw("temperature_lines")

    def energy_docs(self) -> DataFrame:
        return self.raw("energy_docs")

    def energy_changes(self) -> DataFrame:
        return self.raw("energy_changes")

    def energy_export_lines(self) -> DataFrame:
        return self.raw("energy_export_lines")

    def policy_records(self) -> DataFrame:
        return self.raw("policy_records")

    # Cleaned warehouse tables
    def temperature(self, min_value: float = 0.0) -> DataFrame:
        """Yearly mean temperature per (region, country, year), materialised once.

        Analyses filter and join this table on its keys; against the lazy plan
        Catalyst would push those predicates into the parsing of every raw
        line and parse again.  The materialised table is small (one row per
        country-year) and is shared by every use in this job.
        """
        if min_value not in self._yearly:
            self._yearly[min_value] = materialize(
                yearly_temperature(self.temperature_lines(), min_value=min_value))
        return self._yearly[min_value]

    def policies(self, with_text: bool = False) -> DataFrame:
        """Keyed policy table (last valid record per key), with ``policy_raw`` only on request."""
        return current_policies(self.policy_records(), with_text)

    def energy(self) -> DataFrame:
        """Current cleaned energy documents."""
        return current_documents(self.energy_docs(), self.energy_changes())

    def star(self) -> DisasterStar:
        return DisasterStar(
            events=self.raw("disaster_events"),
            countries=self.raw("disaster_countries"),
            regions=self.raw("disaster_regions"),
            subgroups=self.raw("disaster_subgroups"),
            types=self.raw("disaster_types"),
            subtypes=self.raw("disaster_subtypes"),
        )
