"""The relational disaster schema: one fact table and its id-to-name lookups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from climetric.functions.regions import DISASTER, harmonize_region

SUBGROUP_NAMES = ("Biological", "Climatological", "Geophysical", "Hydrological", "Meteorological")


@dataclass(frozen=True)
class DisasterStar:
    """Disaster events plus lookups, each lookup being (id, name)."""

    events: DataFrame
    countries: DataFrame
    regions: DataFrame
    subgroups: DataFrame
    types: DataFrame
    subtypes: DataFrame

    # (fact id column, lookup) pairs; the lookup's first column is the id.
    def lookup(self, kind: str) -> tuple[str, DataFrame]:
        return {
            "country": ("countryid", self.countries),
            "region": ("regionid", self.regions),
            "subgroup": ("disastersubgroupid", self.subgroups),
            "type": ("disastertypeid", self.types),
            "subtype": ("disastersubtypeid", self.subtypes),
        }[kind]

    def resolve(self, names: dict[str, str], how: str = "inner",
                events: DataFrame | None = None) -> DataFrame:
        """Attach lookup names by id; ``names`` maps lookup kind -> output column.

        Inner joins drop NULL and orphan ids; left joins keep them with NULL names.
        The lookups are small dimension tables: Catalyst broadcasts them when
        their measured size is under the broadcast threshold, so the fact table
        is never shuffled for them.
        """
        out = self.events if events is None else events
        for kind, alias in names.items():
            id_col, table = self.lookup(kind)
            dim = table.select(F.col(id_col), F.col("name").alias(alias))
            out = out.join(dim, id_col, how)
        return out


def disaster_details(star: DisasterStar) -> DataFrame:
    """Disasters with every id resolved; any NULL or orphan id drops the disaster."""
    resolved = star.resolve({
        "subgroup": "disaster_subgroup", "type": "disaster_type", "subtype": "disaster_subtype",
        "region": "region_name", "country": "country_name",
    })
    return resolved.select("year", "region_name", "country_name", "disaster_type",
                           "disaster_subtype", "disaster_subgroup")


def disaster_details_as_written(star: DisasterStar) -> DataFrame:
    """Details where every disaster with a non-NULL subgroup id is paired with every subgroup row.

    This reproduces a join whose condition compares a column with itself.  The
    pairing is with the subgroup lookup, a small dimension, so the product
    grows only linearly with the fact table; Catalyst broadcasts the lookup
    when its measured size is under the broadcast threshold.
    """
    resolved = star.resolve(
        {"type": "disaster_type", "subtype": "disaster_subtype",
         "region": "region_name", "country": "country_name"},
        events=star.events.filter(F.col("disastersubgroupid").isNotNull()),
    )
    every_subgroup = star.subgroups.select(F.col("name").alias("disaster_subgroup"))
    return resolved.crossJoin(every_subgroup).select(
        "year", "region_name", "country_name", "disaster_type", "disaster_subtype",
        "disaster_subgroup")


def with_continent(details: DataFrame) -> DataFrame:
    """Add ``region``: the disaster sub-region rolled up to a continent."""
    return details.withColumn("region", harmonize_region("region_name", DISASTER))


def subgroup_counts(details: DataFrame) -> DataFrame:
    """Per (region, year): all disasters and the five named subgroups (0 when absent)."""
    named = [
        F.count_if(F.col("disaster_subgroup") == name).alias(f"{name.lower()}_disasters")
        for name in SUBGROUP_NAMES
    ]
    return with_continent(details).groupBy("region", "year").agg(
        F.count("*").alias("total_disasters"), *named)
