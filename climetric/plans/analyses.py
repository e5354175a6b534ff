"""The twelve warehouse analyses and their documented variants.

Every function maps cleaned warehouse DataFrames to a result DataFrame.  Where
the plain statement would join raw rows on a low-cardinality key (a country,
a region), the plan counts each side per key first and multiplies counts, so
the result is unchanged while the shuffled data stays proportional to the
number of distinct keys rather than to the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from climetric.functions.regions import ENERGY, IPCC, TEMPERATURE, harmonize_region
from climetric.functions.rowmath import row_greatest, row_least, row_total
from climetric.operators.disasters import (
    DisasterStar,
    SUBGROUP_NAMES,
    disaster_details,
    disaster_details_as_written,
    subgroup_counts,
    with_continent,
)
from climetric.operators.temporal import band_weighted_mean, with_previous_year

FOSSIL = ("coal_ton", "gas_m3", "oil_m3")
RENEWABLE = ("hydro_twh", "solar_twh", "wind_twh")


# --------------------------------------------------------------------------- views

def harmonized_temperature(temperature: DataFrame) -> DataFrame:
    """Yearly temperatures under common continent names; nothing re-aggregated."""
    return temperature.select(
        harmonize_region("region", TEMPERATURE).alias("region"),
        "country", "year", "avgtemperature")


def energy_region_totals(energy: DataFrame) -> DataFrame:
    """Per (continent, year): fossil and renewable (nuclear included) totals.

    A row with a NULL part adds nothing to a total; a total is NULL when no
    row adds.  Fossil totals add tonnes to cubic metres, as the source does.
    """
    return (
        energy.withColumn("region", harmonize_region("region", ENERGY))
        .groupBy("region", "year")
        .agg(F.sum(row_total(*FOSSIL)).alias("fossil"),
             F.sum(row_total(*RENEWABLE, "nuclear_twh")).alias("renewable"))
    )


def policy_counts_by_continent(policies: DataFrame) -> DataFrame:
    return (
        policies.withColumn("region", harmonize_region("ipcc_region", IPCC))
        .groupBy("region", "year").agg(F.count("*").alias("policy_count"))
    )


def policy_effect_on_energy(energy: DataFrame, policies: DataFrame) -> DataFrame:
    """Yearly change of fossil and renewable use per continent, next to its new policies."""
    totals = with_previous_year(energy_region_totals(energy), ["region"], ["fossil", "renewable"])
    deltas = totals.select(
        "region", "year",
        (F.col("fossil") - F.col("prev_fossil")).alias("fossil_delta"),
        (F.col("renewable") - F.col("prev_renewable")).alias("renewable_delta"),
    )
    return deltas.join(policy_counts_by_continent(policies), ["region", "year"], "left").select(
        "region", "year", "policy_count", "fossil_delta", "renewable_delta")


def fossil_vs_disasters(energy: DataFrame, details: DataFrame) -> DataFrame:
    """Per (continent, year) present on both sides: fossil total and disaster counts by subgroup."""
    fossil = energy_region_totals(energy).select("region", "year", F.col("fossil").alias("total_fossil"))
    counts = subgroup_counts(details)
    return fossil.join(counts, ["region", "year"]).select(
        "region", "year", "total_fossil", "total_disasters",
        *[f"{name.lower()}_disasters" for name in SUBGROUP_NAMES])


def fossil_vs_disasters_as_written(energy: DataFrame, star: DisasterStar) -> DataFrame:
    """As ``fossil_vs_disasters`` over the subgroup cross pairing.

    Counts the kept disasters per (continent, year) first, then multiplies by
    the subgroup rows, instead of materialising one row per pair.
    """
    kept = disaster_details_as_written_counts(star)
    subgroup_rows = star.subgroups.select(F.col("name").alias("disaster_subgroup"))
    weighted = kept.crossJoin(subgroup_rows)
    named = [
        F.sum(F.when(F.col("disaster_subgroup") == name, F.col("kept")).otherwise(0))
        .alias(f"{name.lower()}_disasters")
        for name in SUBGROUP_NAMES
    ]
    counts = weighted.groupBy("region", "year").agg(
        F.sum("kept").alias("total_disasters"), *named)
    fossil = energy_region_totals(energy).select("region", "year", F.col("fossil").alias("total_fossil"))
    return fossil.join(counts, ["region", "year"]).select(
        "region", "year", "total_fossil", "total_disasters",
        *[f"{name.lower()}_disasters" for name in SUBGROUP_NAMES])


def disaster_details_as_written_counts(star: DisasterStar) -> DataFrame:
    """Disasters kept by the as-written view (non-NULL subgroup id), per (continent, year)."""
    resolved = star.resolve(
        {"type": "disaster_type", "subtype": "disaster_subtype",
         "region": "region_name", "country": "country_name"},
        events=star.events.filter(F.col("disastersubgroupid").isNotNull()),
    )
    return with_continent(resolved).groupBy("region", "year").agg(F.count("*").alias("kept"))


# ------------------------------------------------------------------------ queries

def policy_counts_with_temperature(policies: DataFrame, temperature: DataFrame) -> DataFrame:
    """Policies per type, sector, country and year, next to each matching yearly temperature."""
    counted = policies.groupBy("policy_type", "sector", "pays", "year").agg(F.count("*").alias("n"))
    temps = temperature.select(F.col("country").alias("pays"), "year", "avgtemperature")
    return (
        counted.join(temps, ["pays", "year"])
        .groupBy("policy_type", "sector", F.col("pays").alias("country"), "year", "avgtemperature")
        .agg(F.sum("n").alias("policy_count"))
        .orderBy("year", "country", "policy_type", "sector")
    )


def _warming_sides(temperature: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counted temperatures ``a1`` of each region and year, and ``a2`` of the year before."""
    t1 = temperature.groupBy("region", "year", F.col("avgtemperature").alias("a1")).agg(
        F.count("*").alias("m1"))
    t2 = temperature.groupBy("region", (F.col("year").cast("bigint") + 1).alias("year"),
                             F.col("avgtemperature").alias("a2")).agg(F.count("*").alias("m2"))
    return t1, t2


def _warming_pairs(t1: DataFrame, t2: DataFrame) -> DataFrame:
    return t1.join(t2, ["region", "year"], "left").select(
        "region", "year", (F.col("a1") - F.col("a2")).alias("temp_increase"),
        (F.col("m1") * F.coalesce(F.col("m2"), F.lit(1))).alias("m"))


def _named_disasters(star: DisasterStar) -> DataFrame:
    """Disasters per region, year, event name, subgroup, type and subtype."""
    return (
        star.resolve({"region": "region"}, how="inner")
        .transform(lambda d: star.resolve(
            {"subgroup": "subgroup", "type": "type", "subtype": "subtype"}, how="left", events=d))
        .groupBy("region", "year", "eventname", "subgroup", "type", "subtype")
        .agg(F.count("disasterid").alias("cnt"))
    )


def _warming_with_disasters(pairs: DataFrame, disasters: DataFrame) -> DataFrame:
    return pairs.join(disasters, ["region", "year"], "left").select(
        "region", "year", "temp_increase", "eventname", "subgroup", "type", "subtype",
        (F.col("m") * F.coalesce(F.col("cnt"), F.lit(0))).cast("bigint").alias("disaster_count"),
    )


def warming_vs_disasters_full(temperature: DataFrame, star: DisasterStar) -> DataFrame:
    """Every group of: region warming (t1 minus any same-region t2 of year - 1) against disasters.

    Pairs are formed across countries.  Both temperature sides are counted per
    (region, year, value) and disasters per output key before joining, so the
    result equals the row-level statement with counts multiplied.
    """
    return _warming_with_disasters(_warming_pairs(*_warming_sides(temperature)), _named_disasters(star))


WARMING_ORDER = ("region", "year", "temp_increase", "eventname", "subgroup", "type", "subtype",
                 "disaster_count")


def warming_vs_disasters(temperature: DataFrame, star: DisasterStar, limit: int = 50) -> DataFrame:
    """First ``limit`` rows of the full result, all columns ascending, NULLs first.

    They are found without the full result: of each region and year, only
    temperatures, pairs and disasters are joined that fewer than ``limit``
    others come before.  Ties stay, so the rows are the same.
    """
    def first(rows: DataFrame, *order: Column | str) -> DataFrame:
        place = F.rank().over(Window.partitionBy("region", "year").orderBy(*order))
        return rows.withColumn("place", place).filter(F.col("place") <= limit).drop("place")

    t1, t2 = _warming_sides(temperature)
    lowest = t1.groupBy("region", "year").agg(F.min("a1").alias("lowest"))
    highest = t2.groupBy("region", "year").agg(F.max("a2").alias("highest"))
    t1 = first(t1.join(highest, ["region", "year"], "left"), F.col("a1") - F.col("highest"))
    t2 = first(t2.join(lowest, ["region", "year"]), F.col("lowest") - F.col("a2"))
    pairs = first(_warming_pairs(t1, t2), "temp_increase")
    disasters = first(_named_disasters(star), "eventname", "subgroup", "type", "subtype")
    return _warming_with_disasters(pairs, disasters).orderBy(*WARMING_ORDER).limit(limit)


def first_policy_years(policies: DataFrame) -> DataFrame:
    return policies.groupBy("pays").agg(F.min("year").alias("first_policy_year"),
                                        F.count("*").alias("policy_count"))


def disasters_before_after_first_policy_full(star: DisasterStar, policies: DataFrame) -> DataFrame:
    """Disasters per country, period (before/after the first policy), subgroup and type."""
    counted = star.events.groupBy("countryid", "year", "disastersubgroupid", "disastertypeid").agg(
        F.count("*").alias("n"))
    named = star.resolve(
        {"country": "country", "subgroup": "disaster_subgroup", "type": "disaster_type"},
        events=counted)
    firsts = first_policy_years(policies).select(F.col("pays").alias("country"), "first_policy_year")
    period = F.when(F.col("year") < F.col("first_policy_year"), "before").otherwise("after")
    return (
        named.join(firsts, "country")
        .groupBy("country", period.alias("policy_period"), "disaster_subgroup", "disaster_type")
        .agg(F.sum("n").alias("disaster_count"))
    )


def disasters_before_after_first_policy(star: DisasterStar, policies: DataFrame,
                                        limit: int = 50) -> DataFrame:
    return disasters_before_after_first_policy_full(star, policies).orderBy(
        "country", "policy_period", "disaster_subgroup", "disaster_type").limit(limit)


ENERGY_EXTREMES = ("max_renewable", "min_renewable", "max_fossil", "min_fossil")


def energy_extremes(energy: DataFrame, skip_nulls: bool = False) -> DataFrame:
    return energy.select(
        "country", "year",
        row_greatest(*RENEWABLE, skip_nulls=skip_nulls).alias("max_renewable"),
        row_least(*RENEWABLE, skip_nulls=skip_nulls).alias("min_renewable"),
        row_greatest(*FOSSIL, skip_nulls=skip_nulls).alias("max_fossil"),
        row_least(*FOSSIL, skip_nulls=skip_nulls).alias("min_fossil"),
    )


def energy_around_disasters(star: DisasterStar, energy: DataFrame,
                            skip_nulls: bool = False) -> DataFrame:
    """For each disaster country-year, energy extremes of the year before and the year after."""
    events = star.resolve({"region": "region_name", "country": "country_name"}).select(
        "year", "region_name", "country_name").distinct()
    ext = energy_extremes(energy, skip_nulls)

    def side(prefix: str, shift: int) -> DataFrame:
        return ext.select(
            F.col("country").alias("country_name"),
            (F.col("year").cast("bigint") + shift).alias("year"),
            F.col("year").alias(f"{prefix}_year"),
            *[F.col(c).alias(f"{prefix}_{c}") for c in ENERGY_EXTREMES])

    return (
        events.join(side("previous", 1), ["country_name", "year"])
        .join(side("next", -1), ["country_name", "year"])
        .select("year", "region_name", "country_name",
                "previous_year", *[f"previous_{c}" for c in ENERGY_EXTREMES],
                "next_year", *[f"next_{c}" for c in ENERGY_EXTREMES])
    )


def disasters_and_policies(star: DisasterStar, policies: DataFrame) -> DataFrame:
    """Disasters per country-year next to its policies per type (NULLs without policy)."""
    counted = star.events.groupBy("regionid", "countryid", "year").agg(F.count("*").alias("n"))
    disasters = (
        star.resolve({"region": "region_name", "country": "country_name"}, events=counted)
        .groupBy("year", "country_name").agg(F.sum("n").alias("disaster_count"))
    )
    per_type = policies.groupBy("year", F.col("pays").alias("country_name"), "policy_type").agg(
        F.count("*").alias("policy_count"))
    return disasters.join(per_type, ["year", "country_name"], "left").select(
        "year", "country_name", "disaster_count", "policy_type", "policy_count")


def temperature_range_by_disaster_type(star: DisasterStar, temperature: DataFrame) -> DataFrame:
    """Range of the yearly means of the country-years in which each disaster type occurred."""
    occurrences = star.resolve(
        {"country": "country", "type": "disaster_type"},
        events=star.events.select("countryid", "disastertypeid", "year").distinct(),
    ).select("country", "year", "disaster_type").distinct()
    temps = temperature.filter(F.col("avgtemperature").isNotNull()).select(
        "country", "year", "avgtemperature")
    return occurrences.join(temps, ["country", "year"]).groupBy("disaster_type").agg(
        F.min("avgtemperature").alias("min_temp"), F.max("avgtemperature").alias("max_temp"))


def policy_emission_delay(policies: DataFrame, energy: DataFrame, horizon: int = 5) -> DataFrame:
    """Mean years until emissions fall below the policy year's minimum, per policy type.

    Every qualifying year in the horizon counts, not just the first.
    """
    emissions = energy.filter(F.col("gas_emissions_ton").isNotNull()).select(
        "country", "year", "gas_emissions_ton")
    baseline = emissions.groupBy("country", "year").agg(F.min("gas_emissions_ton").alias("baseline"))
    counted = policies.groupBy(F.col("pays").alias("country"), "year", "policy_type").agg(
        F.count("*").alias("n"))
    with_base = counted.join(baseline, ["country", "year"])
    below = emissions.withColumn("n", F.lit(1))
    return band_weighted_mean(
        with_base, below, "country", 0, horizon, ["policy_type"],
        residual=F.col("gas_emissions_ton") < F.col("baseline"),
    ).orderBy("avg_delay_years")


def policy_response_delay(star: DisasterStar, policies: DataFrame, horizon: int = 5) -> DataFrame:
    """Mean (policy year - disaster year) per disaster type and policy type, within the horizon."""
    counted = star.events.groupBy("countryid", "disastertypeid", "year").agg(F.count("*").alias("n"))
    disasters = star.resolve({"type": "disaster_type", "country": "country"}, events=counted).select(
        "country", "year", "disaster_type", "n")
    per_type = policies.groupBy(F.col("pays").alias("country"), "year", "policy_type").agg(
        F.count("*").alias("n"))
    return band_weighted_mean(
        disasters, per_type, "country", -horizon, horizon, ["disaster_type", "policy_type"],
    ).orderBy("avg_delay_years")


__all__ = [
    "harmonized_temperature", "policy_effect_on_energy", "fossil_vs_disasters",
    "fossil_vs_disasters_as_written", "disaster_details", "disaster_details_as_written",
    "policy_counts_with_temperature", "warming_vs_disasters", "warming_vs_disasters_full",
    "disasters_before_after_first_policy", "disasters_before_after_first_policy_full",
    "energy_around_disasters", "disasters_and_policies", "temperature_range_by_disaster_type",
    "policy_emission_delay", "policy_response_delay", "energy_region_totals",
]
