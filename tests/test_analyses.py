"""The twelve analyses on a small hand-worked warehouse."""

import pytest

from climetric.operators.disasters import DisasterStar, disaster_details, disaster_details_as_written
from climetric.plans import analyses

ENERGY_SCHEMA = ("doc_id string, country string, region string, year int, hydro_twh double,"
                 " solar_twh double, wind_twh double, coal_ton double, gas_m3 double, oil_m3 double,"
                 " nuclear_twh double, gas_emissions_ton double, population bigint")


@pytest.fixture(scope="module")
def warehouse(spark):
    """A small warehouse made up for the test, with results worked out by hand."""
    temperature = spark.createDataFrame(
        [("Europe", "Alba", 2000, 50.0), ("Europe", "Alba", 2001, 52.0),
         ("Europe", "Brit", 2000, 40.0), ("Europe", "Brit", 2001, 41.0)],
        "region string, country string, year int, avgtemperature double")
    policies = spark.createDataFrame(
        [("Europe", 2000, 1, 1.0, "t", "Tax", "Energy", "Alba"),
         ("Eurasia", 2001, 2, 1.0, "s", "Subsidy", "Energy", "Alba")],
        "ipcc_region string, year int, index int, bm25_score_first double, policy_raw string,"
        " policy_type string, sector string, pays string")
    energy = spark.createDataFrame([
        ("a0", "Alba", "Europe", 2000, 1.0, 2.0, 3.0, 10.0, 20.0, 30.0, 4.0, 100.0, 1),
        ("a1", "Alba", "Europe", 2001, 2.0, 2.0, 3.0, 10.0, 20.0, 20.0, 4.0, 90.0, 1),
        ("a2", "Alba", "Europe", 2002, 2.0, None, 5.0, 10.0, 10.0, 20.0, 4.0, 95.0, 1),
        ("a4", "Alba", "Europe", 2004, 3.0, 3.0, 3.0, 10.0, 10.0, 10.0, 4.0, 80.0, 1),
        ("b1", "Brit", "Europe/Asia", 2001, 1.0, 1.0, 1.0, 5.0, None, 5.0, 1.0, 50.0, 1),
    ], ENERGY_SCHEMA)
    star = DisasterStar(
        events=spark.createDataFrame(
            [(1, 1999, None, 1, 8, 4, 1, 1), (2, 2001, None, 1, 8, 4, 1, 1), (3, 2001, None, 2, 8, 5, 2, 2)],
            "disasterid bigint, year int, eventname string, countryid bigint, regionid int,"
            " disastersubgroupid int, disastertypeid int, disastersubtypeid int"),
        countries=spark.createDataFrame([(1, "Alba"), (2, "Brit")], "countryid bigint, name string"),
        regions=spark.createDataFrame([(8, "Western Europe")], "regionid int, name string"),
        subgroups=spark.createDataFrame([(4, "Hydrological"), (5, "Meteorological")],
                                        "disastersubgroupid int, name string"),
        types=spark.createDataFrame([(1, "Flood"), (2, "Storm")], "disastertypeid int, name string"),
        subtypes=spark.createDataFrame([(1, "Riverine"), (2, "Convective")],
                                       "disastersubtypeid int, name string"),
    )
    return temperature, policies, energy, star


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_harmonized_temperature(warehouse):
    temperature, *_ = warehouse
    assert rows(analyses.harmonized_temperature(temperature)) == rows(temperature)


def test_policy_counts_with_temperature(warehouse):
    temperature, policies, _, _ = warehouse
    assert rows(analyses.policy_counts_with_temperature(policies, temperature)) == [
        ("Subsidy", "Energy", "Alba", 2001, 52.0, 1), ("Tax", "Energy", "Alba", 2000, 50.0, 1)]


def test_warming_vs_disasters(warehouse):
    temperature, _, _, star = warehouse
    got = analyses.warming_vs_disasters_full(temperature, star).collect()
    assert len(got) == 6 and all(r.disaster_count == 0 for r in got)
    increases = sorted((r.temp_increase for r in got if r.year == 2001))
    assert increases == [-9.0, 1.0, 2.0, 12.0]
    assert [r.temp_increase for r in got if r.year == 2000] == [None, None]


def test_disasters_before_after_first_policy(warehouse):
    _, policies, _, star = warehouse
    assert rows(analyses.disasters_before_after_first_policy(star, policies)) == [
        ("Alba", "after", "Hydrological", "Flood", 1), ("Alba", "before", "Hydrological", "Flood", 1)]


def test_energy_around_disasters(warehouse):
    _, _, energy, star = warehouse
    assert rows(analyses.energy_around_disasters(star, energy)) == [
        (2001, "Western Europe", "Alba", 2000, 3.0, 1.0, 30.0, 10.0, 2002, None, None, 20.0, 10.0)]
    assert rows(analyses.energy_around_disasters(star, energy, skip_nulls=True)) == [
        (2001, "Western Europe", "Alba", 2000, 3.0, 1.0, 30.0, 10.0, 2002, 5.0, 2.0, 20.0, 10.0)]


def test_disasters_and_policies(warehouse):
    _, policies, _, star = warehouse
    got = sorted(rows(analyses.disasters_and_policies(star, policies)), key=str)
    assert got == sorted([(1999, "Alba", 1, None, None), (2001, "Alba", 1, "Subsidy", 1),
                          (2001, "Brit", 1, None, None)], key=str)


def test_temperature_range_by_disaster_type(warehouse):
    temperature, _, _, star = warehouse
    assert rows(analyses.temperature_range_by_disaster_type(star, temperature)) == [
        ("Flood", 52.0, 52.0), ("Storm", 41.0, 41.0)]


def test_policy_emission_delay(warehouse):
    _, policies, energy, _ = warehouse
    got = dict(rows(analyses.policy_emission_delay(policies, energy)))
    assert got == {"Tax": pytest.approx(7 / 3), "Subsidy": 3.0}


def test_policy_response_delay(warehouse):
    _, policies, _, star = warehouse
    assert rows(analyses.policy_response_delay(star, policies)) == [
        ("Flood", "Subsidy", 1.0), ("Flood", "Tax", 0.0)]


def test_disaster_details(warehouse):
    *_, star = warehouse
    assert disaster_details(star).count() == 3
    assert disaster_details_as_written(star).count() == 6


def test_fossil_vs_disasters(warehouse):
    _, _, energy, star = warehouse
    assert rows(analyses.fossil_vs_disasters(energy, disaster_details(star))) == [
        ("Europe", 2001, 50.0, 2, 0, 0, 0, 1, 1)]
    assert rows(analyses.fossil_vs_disasters_as_written(energy, star)) == [
        ("Europe", 2001, 50.0, 4, 0, 0, 0, 2, 2)]


def test_policy_effect_on_energy(warehouse):
    _, policies, energy, _ = warehouse
    assert rows(analyses.policy_effect_on_energy(energy, policies)) == [
        ("Europe", 2001, 1, -10.0, 5.0), ("Europe", 2002, None, -10.0, None)]


def test_first_warming_rows_take_few_pairs(spark, warehouse, monkeypatch):
    """Many countries and disasters, made up for the test with values that tie."""
    star = warehouse[3]
    temperature = spark.range(600).selectExpr(
        "IF(id % 2 = 0, 'Europe', 'Asia') AS region", "concat('c', id) AS country",
        "CAST(2000 + id % 3 AS int) AS year", "CAST(id * 37 % 41 AS double) / 8 AS avgtemperature")
    events = spark.range(900).selectExpr(
        "id AS disasterid", "CAST(2000 + id % 3 AS int) AS year", "IF(id % 5 = 0, NULL, concat('e', id % 70)) AS eventname",
        "1L AS countryid", "8 AS regionid", "4 AS disastersubgroupid", "1 AS disastertypeid", "1 AS disastersubtypeid")
    star = DisasterStar(events=events, countries=star.countries, subgroups=star.subgroups, types=star.types,
                        subtypes=star.subtypes, regions=spark.createDataFrame([(8, "Europe")], "regionid int, name string"))
    expected = analyses.warming_vs_disasters_full(temperature, star).orderBy(*analyses.WARMING_ORDER)
    join, joined = analyses._warming_with_disasters, []

    def counted(pairs, disasters):
        joined.append(pairs.filter("temp_increase IS NOT NULL").groupBy("region", "year").count().agg({"count": "max"}).first()[0])
        return join(pairs, disasters)

    monkeypatch.setattr(analyses, "_warming_with_disasters", counted)
    for limit in (1, 7, 50, 400):
        assert analyses.warming_vs_disasters(temperature, star, limit).collect() == expected.limit(limit).collect()
    assert joined[0] <= 2 and joined[2] <= 60  # of 1,681
