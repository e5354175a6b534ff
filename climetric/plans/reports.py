"""Reports over the cleaned warehouse tables: trends, rankings, totals, correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from climetric.functions.regions import DISASTER, ENERGY, IPCC, harmonize_region
from climetric.functions.rowmath import row_total
from climetric.functions.text import normalize_name
from climetric.operators.disasters import DisasterStar, with_continent
from climetric.operators.materialize import materialize
from climetric.operators.temperature import aggregate_kept
from climetric.operators.temporal import with_previous_value, with_previous_year
from climetric.plans.analyses import FOSSIL, RENEWABLE, harmonized_temperature

MEASURES = ("hydro_twh", "solar_twh", "wind_twh", "nuclear_twh", "coal_ton", "gas_m3", "oil_m3",
            "gas_emissions_ton")


# ----------------------------------------------------------------- temperature

def warming_trend_by_country(temperature: DataFrame, min_years: int = 5) -> DataFrame:
    """Least-squares warming rate per (region, country), in degrees per decade."""
    return (
        temperature.filter(F.col("year").isNotNull())
        .groupBy("region", "country")
        .agg(F.count("*").alias("years"),
             F.count_distinct("year").alias("_distinct_years"),
             F.min("year").alias("first_year"), F.max("year").alias("last_year"),
             (F.regr_slope("avgtemperature", "year") * 10).alias("slope_per_decade"))
        .filter(F.col("_distinct_years") >= min_years)
        .select("region", "country", "years", "first_year", "last_year", "slope_per_decade")
    )


def temperature_anomaly_by_country_year(temperature: DataFrame, first: int = 1995,
                                        last: int = 2004) -> DataFrame:
    """Each country-year's departure from the country's own baseline period mean.

    The baseline is a window aggregate over the country's rows, so the yearly
    table is computed once and never joined with itself.
    """
    country = Window.partitionBy("region", "country")
    in_period = F.col("year").between(first, last)
    baseline = F.avg(F.when(in_period, F.col("avgtemperature"))).over(country)
    return (
        temperature.withColumn("baseline", baseline)
        .filter(F.col("year").isNotNull() & F.col("baseline").isNotNull())
        .select("region", "country", "year", "avgtemperature", "baseline",
                (F.col("avgtemperature") - F.col("baseline")).alias("anomaly"))
    )


def hottest_years_by_country(temperature: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` hottest years per (region, country), ties to the earlier year."""
    w = Window.partitionBy("region", "country").orderBy(F.desc("avgtemperature"), F.asc("year"))
    return (
        temperature.filter(F.col("year").isNotNull() & F.col("avgtemperature").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("region", "country", "rank", "year", "avgtemperature")
    )


def monthly_mean_temperature(lines: DataFrame) -> DataFrame:
    """Mean of kept readings per (region, country, year, month), from raw lines."""
    keys = ["region", "country", "year", "month"]
    return aggregate_kept(lines, keys, avgtemperature=F.avg).select(*keys, "avgtemperature", "readings")


def city_yearly_mean_temperature(lines: DataFrame) -> DataFrame:
    """Mean of kept readings per (region, country, state, city, year), from raw lines."""
    keys = ["region", "country", "state", "city", "year"]
    return aggregate_kept(lines, keys, avgtemperature=F.avg).select(*keys, "avgtemperature", "readings")


# ---------------------------------------------------------------------- energy

def emissions_per_capita_by_country_year(energy: DataFrame) -> DataFrame:
    e = energy.filter(F.col("country").isNotNull() & F.col("year").isNotNull())
    agg = e.groupBy("country", "year").agg(F.sum("gas_emissions_ton").alias("emissions"),
                                            F.sum("population").alias("population"))
    per_person = F.when(F.col("population") != 0, F.col("emissions") / F.col("population"))
    return agg.select("country", "year", "emissions", "population",
                      per_person.alias("emissions_per_person"))


def energy_totals_by_region_year(energy: DataFrame) -> DataFrame:
    """Every measure summed per continent and year (NULL groups kept)."""
    return (
        energy.withColumn("region", harmonize_region("region", ENERGY))
        .groupBy("region", "year")
        .agg(F.count("*").alias("documents"), *[F.sum(m).alias(m) for m in MEASURES])
    )


def top_emitters_by_year(energy: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` countries by yearly emissions, ties by country text."""
    totals = (
        energy.filter(F.col("country").isNotNull() & F.col("year").isNotNull()
                      & F.col("gas_emissions_ton").isNotNull())
        .groupBy("year", "country").agg(F.sum("gas_emissions_ton").alias("emissions"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("emissions"), F.asc("country"))
    return (
        totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
        .select("year", "rank", "country", "emissions")
    )


def energy_year_over_year_by_country(energy: DataFrame) -> DataFrame:
    """Year-on-year change of fossil use, renewable output and emissions per country."""
    per_year = (
        energy.filter(F.col("country").isNotNull() & F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(F.sum(row_total(*FOSSIL)).alias("fossil"),
             F.sum(row_total(*RENEWABLE, "nuclear_twh")).alias("renewable"),
             F.sum("gas_emissions_ton").alias("emissions"))
    )
    paired = with_previous_year(per_year, ["country"], ["fossil", "renewable", "emissions"])
    return paired.select(
        "country", "year",
        *[(F.col(m) - F.col(f"prev_{m}")).alias(f"{m}_delta")
          for m in ("fossil", "renewable", "emissions")])


# --------------------------------------------------------- policies, disasters

def policy_counts_by_region_year(policies: DataFrame) -> DataFrame:
    return (
        policies.withColumn("region", harmonize_region("ipcc_region", IPCC))
        .groupBy("region", "year")
        .agg(F.count("*").alias("policies"), F.count_distinct("pays").alias("countries"),
             F.count_distinct("policy_type").alias("policy_types"))
    )


def first_policy_year_by_country(policies: DataFrame) -> DataFrame:
    return policies.groupBy(F.col("pays").alias("country")).agg(
        F.min("year").alias("first_policy_year"), F.count("*").alias("policy_count"))


def disaster_subgroup_counts_by_region_year(details: DataFrame) -> DataFrame:
    return with_continent(details).groupBy("region", "year", "disaster_subgroup").agg(
        F.count("*").alias("disasters"))


def warming_vs_disasters_by_region(temperature: DataFrame, star: DisasterStar) -> DataFrame:
    """Continent warming (countries averaged first) against the continent's disaster count."""
    per_region = (
        harmonized_temperature(temperature)
        .filter(F.col("region").isNotNull() & F.col("year").isNotNull())
        .groupBy("region", "year").agg(F.avg("avgtemperature").alias("avg_temperature"))
    )
    counted = star.events.groupBy("regionid", "year").agg(F.count("*").alias("n"))
    disasters = (
        star.resolve({"region": "region_name"}, events=counted)
        .withColumn("region", harmonize_region("region_name", DISASTER))
        .groupBy("region", "year").agg(F.sum("n").alias("disaster_count"))
    )
    return (
        with_previous_value(per_region, ["region"], "avg_temperature")
        .join(disasters, ["region", "year"], "left")
        .select("region", "year", "avg_temperature",
                (F.col("avg_temperature") - F.col("prev_avg_temperature")).alias("temp_increase"),
                F.coalesce(F.col("disaster_count"), F.lit(0)).cast("bigint").alias("disaster_count"))
    )


def pearson_by_region(df: DataFrame, x: str, y: str, min_rows: int = 3) -> DataFrame:
    """Pearson correlation per region over rows with non-NULL ``x``; NULL on zero variance."""
    rows = df.filter(F.col(x).isNotNull()).select(
        "region", F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    constant = (F.min("_x") == F.max("_x")) | (F.min("_y") == F.max("_y"))
    pearson = F.try_divide(F.covar_pop("_x", "_y"), F.stddev_pop("_x") * F.stddev_pop("_y"))
    return (
        rows.groupBy("region")
        .agg(F.count("*").alias("years"), F.when(~constant, pearson).alias("correlation"))
        .filter(F.col("years") >= min_rows)
    )


def disaster_warming_correlation(by_region: DataFrame) -> DataFrame:
    return pearson_by_region(by_region, "temp_increase", "disaster_count")


def fossil_disaster_correlation(fossil_vs: DataFrame) -> DataFrame:
    return pearson_by_region(fossil_vs, "total_fossil", "total_disasters")


# ------------------------------------------------------------- all sources

def country_year_profile(temperature: DataFrame, energy: DataFrame, policies: DataFrame,
                         star: DisasterStar) -> DataFrame:
    """Mean temperature, emissions, policies and disasters of each country and year that any source covers.

    No source leads: each is reduced to a row per country and year, and these rows
    are put together by one more aggregation instead of three outer joins.
    Measures that no source row has are NULL, counts are 0.  Countries compare by
    exact text; rows without a country or year are left out.
    """
    measures = {"avgtemperature": "double", "gas_emissions_ton": "double", "policy_count": "bigint",
                "disaster_count": "bigint"}

    def part(rows: DataFrame, country: str, measure: str, total: Column) -> DataFrame:
        known = rows.filter((F.col(country) != "") & F.col("year").isNotNull())
        return known.groupBy(F.col(country).alias("country"), "year").agg(total.alias("total")).select(
            "country", "year", *[(F.col("total") if name == measure else F.lit(None)).cast(kind).alias(name)
                                 for name, kind in measures.items()])

    disasters = star.events.groupBy("countryid", "year").agg(F.count("*").alias("n")).join(
        star.countries.select("countryid", "name"), "countryid")
    parts = (part(temperature, "country", "avgtemperature", F.avg("avgtemperature"))
             .unionByName(part(energy, "country", "gas_emissions_ton", F.sum("gas_emissions_ton")))
             .unionByName(part(policies, "pays", "policy_count", F.count("*")))
             .unionByName(part(disasters, "name", "disaster_count", F.sum("n"))))
    return parts.groupBy("country", "year").agg(
        F.max("avgtemperature").alias("avgtemperature"), F.max("gas_emissions_ton").alias("gas_emissions_ton"),
        F.coalesce(F.max("policy_count"), F.lit(0)).alias("policy_count"),
        F.coalesce(F.max("disaster_count"), F.lit(0)).alias("disaster_count"))


# ------------------------------------------------------------ gaps and effects

SERIES = ("hydro_twh", "solar_twh", "wind_twh", "coal_ton", "gas_m3", "oil_m3", "nuclear_twh",
          "gas_emissions_ton", "population")


def fill_energy_gaps(energy: DataFrame, first: int = 1990, last: int = 2024) -> DataFrame:
    """Each country's yearly series of every measure, without gaps between its first and last known year.

    A known value is the mean of the country's documents of that year.  A missing
    one lies on the straight line between the known years around it.  Countries
    compare trimmed and in lower case.
    """
    rows = energy.filter(F.col("year").between(first, last)).select(
        normalize_name("country").alias("country"), "year", *[F.col(c).cast("double") for c in SERIES])
    known = (rows.filter(F.col("country") != "").unpivot(["country", "year"], list(SERIES), "measure", "value")
             .groupBy("country", "measure", "year").agg(F.avg("value").alias("value"))
             .filter(F.col("value").isNotNull()))
    series = Window.partitionBy("country", "measure").orderBy("year")
    spans = known.withColumns({"next_year": F.lead("year").over(series), "next_value": F.lead("value").over(series)})
    years = F.explode(F.sequence("year", F.coalesce(F.col("next_year") - 1, "year")))
    step = (F.col("next_value") - F.col("value")) / (F.col("next_year") - F.col("known_year"))
    estimated = F.col("year") > F.col("known_year")
    return spans.withColumn("known_year", F.col("year")).withColumn("year", years).select(
        "country", "measure", "year",
        F.when(estimated, F.col("value") + step * (F.col("year") - F.col("known_year"))).otherwise(F.col("value"))
        .alias("value"), estimated.alias("estimated"))


def policy_effect_against_control(policies: DataFrame, energy: DataFrame, horizon: int = 5) -> DataFrame:
    """How emissions per person develop after a policy, against countries without one of its type that year.

    A country's change for a year is that of its emissions per person over the
    next ``horizon`` years.  An adopter's effect is its change less the median
    change of the countries that adopted no such policy in that year; without
    such countries it has none.  Returns cases and medians per policy type.
    """
    both = energy.filter(F.col("gas_emissions_ton").isNotNull() & F.col("population").isNotNull())
    sums = both.groupBy(normalize_name("country").alias("country"), "year").agg(
        F.sum("gas_emissions_ton").alias("emissions"), F.sum("population").alias("people"))
    rates = materialize(sums.filter((F.col("country") != "") & (F.col("emissions") > 0) & (F.col("people") > 0))
                        .select("country", "year", (F.col("emissions") / F.col("people")).alias("rate")))
    later = rates.select("country", (F.col("year").cast("bigint") - horizon).alias("year"), F.col("rate").alias("later"))
    changes = materialize(rates.join(later, ["country", "year"]).select(
        "country", "year", (F.col("later") / F.col("rate") - 1).alias("change")))
    adopted = materialize(
        policies.select(normalize_name("pays").alias("country"), "year", normalize_name("policy_type").alias("policy_type"))
        .filter((F.col("country") != "") & (F.col("policy_type") != "")).distinct())
    cases = adopted.join(changes, ["country", "year"])
    others = (cases.select("year", "policy_type").distinct().join(changes, "year")
              .join(adopted, ["country", "year", "policy_type"], "left_anti"))
    usual = others.groupBy("year", "policy_type").agg(F.median("change").alias("usual"))
    return cases.join(usual, ["year", "policy_type"]).groupBy("policy_type").agg(
        F.count("*").alias("cases"), F.median("change").alias("median_change"),
        F.median(F.col("change") - F.col("usual")).alias("median_effect"))
