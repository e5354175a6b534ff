"""Unusual days of cities: heat waves, and records for the time of year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from climetric.functions.regions import TEMPERATURE, harmonize_region
from climetric.operators.temperature import daily_temperature

CITY = ("region", "country", "state", "city")


def heat_waves_by_city(lines: DataFrame, shortest: int = 3) -> DataFrame:
    """Runs of at least ``shortest`` consecutive dates that are hotter than nine tenths of the city's days.

    A city's temperature on a date is its highest kept reading, so lines sent
    again change nothing.  A date is hot if it lies strictly above the value at
    rank ceil(9 n / 10) of the city's n dates in ascending order.  A date without
    a reading ends a run; a new year doesn't.  Readings whose month, day and year
    form no calendar date are left out.

    After the first aggregation a city has at most one row per calendar date, so
    the windows over a city stay small however many lines it sends.
    """
    daily = daily_temperature(lines, {name: F.col(name) for name in CITY}, temperature=F.max)
    city = Window.partitionBy(*CITY)
    rank = F.row_number().over(city.orderBy("temperature"))
    ranked = daily.withColumn("rank", rank).withColumn("dates", F.count("*").over(city))
    threshold = F.max(F.when(F.col("rank") == F.floor((9 * F.col("dates") + 9) / 10), F.col("temperature"))).over(city)
    hot = ranked.withColumn("threshold", threshold).filter(F.col("temperature") > F.col("threshold"))
    # In a run, dates and their numbers grow alike.
    run = F.date_sub("date", F.row_number().over(city.orderBy("date")))
    return (hot.withColumn("run", run).groupBy(*CITY, "run")
            .agg(F.min("date").alias("start_date"), F.count("*").alias("days"),
                 F.max("temperature").alias("max_temperature"))
            .filter(F.col("days") >= shortest).drop("run"))


def temperature_records(lines: DataFrame, min_value: float = -98.0) -> DataFrame:
    """Heat and cold records that cities set, per continent and year.

    A city's day is compared with the same month and day of all earlier years:
    it is a heat record if its highest reading lies strictly above all of theirs,
    and a cold record if its lowest lies strictly below.  Days without an earlier
    year aren't compared.  Cities are told apart without regard to case.
    """
    city = {"region": F.col("region"), **{name: F.lower(name) for name in CITY[1:]}}
    days = daily_temperature(lines, city, min_value, high=F.max, low=F.min)
    earlier = (Window.partitionBy(*CITY, F.month("date"), F.day("date")).orderBy("date")
               .rowsBetween(Window.unboundedPreceding, -1))
    compared = days.select(
        harmonize_region("region", TEMPERATURE).alias("region"), F.year("date").alias("year"), "high", "low",
        F.max("high").over(earlier).alias("highest"), F.min("low").over(earlier).alias("lowest"))
    return compared.filter(F.col("highest").isNotNull()).groupBy("region", "year").agg(
        F.count("*").alias("compared_dates"), F.count_if(F.col("high") > F.col("highest")).alias("heat_records"),
        F.count_if(F.col("low") < F.col("lowest")).alias("cold_records"))
