"""Approximate aggregates stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from climetric.operators.temperature import kept_readings
from climetric.plans import approx
from climetric.sources.landing import read_landing_table


def test_distinct_cities(spark, data_dir):
    lines = read_landing_table(spark, f"{data_dir}/sf0.01", "temperature_lines")
    readings = kept_readings(lines)
    est = approx.approx_distinct_cities_by_country_year(lines)
    exact = readings.groupBy("region", "country", "year").agg(
        F.count_distinct(F.struct("state", "city")).alias("exact"))
    rows = est.join(exact, ["region", "country", "year"], "full").collect()
    assert all(r.approx_cities is not None and r.exact is not None for r in rows)
    small = [r for r in rows if r.exact <= 10]
    assert all(r.approx_cities == r.exact for r in small)
    close = [r for r in rows if abs(r.approx_cities - r.exact) <= 0.1 * r.exact]
    assert len(close) >= 0.99 * len(rows)


def test_quantiles(spark, data_dir):
    lines = read_landing_table(spark, f"{data_dir}/sf0.01", "temperature_lines")
    readings = kept_readings(lines)
    est = {(r.region, r.country, r.year): r for r in
           approx.approx_temperature_quantiles_by_country_year(lines).collect()}
    groups = readings.groupBy("region", "country", "year").agg(
        F.sort_array(F.collect_list("reading")).alias("values")).collect()
    for g in groups:
        values, n = g["values"], len(g["values"])
        row = est[(g.region, g.country, g.year)]
        assert row.readings == n
        tolerance = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, row.median_temp), (0.9, row.p90_temp)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= tolerance


def test_top_event_names(spark, data_dir):
    events = read_landing_table(spark, f"{data_dir}/sf0.01", "disaster_events")
    names = events.select(F.lower(F.trim("eventname")).alias("name")).filter("name is not null and name != ''")
    exact = {r.name: r["count"] for r in names.groupBy("name").count().collect()}
    total = sum(exact.values())
    got = {r.name: r.approx_count for r in approx.approx_top_event_names(events).collect()}
    assert len(got) <= 20
    assert all(n in got for n, c in exact.items() if c > total / 20)
    assert all(abs(c - exact[n]) <= total / 1000 and exact[n] >= total / 100 for n, c in got.items())
