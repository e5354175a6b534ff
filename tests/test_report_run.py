"""Stored reports read the warehouse's tables, and heat waves and profiles on rows worked out by hand."""

from datetime import date, timedelta

from climetric.operators.disasters import DisasterStar
from climetric.operators.heat_waves import heat_waves_by_city
from climetric.plans.reports import country_year_profile


def test_heat_waves_cross_new_year_and_end_at_missing_days(spark):
    # Readings made up for the test: 100 mild days, then hot ones around New Year.
    days = {date(2001, 9, 1) + timedelta(d): 50.0 for d in range(100)}
    hot = {date(2001, 12, 30): 91.0, date(2001, 12, 31): 92.0, date(2002, 1, 1): 93.0, date(2002, 1, 2): 90.0,
           date(2002, 1, 4): 95.0, date(2002, 1, 5): 95.0}        # 3 January is missing

    def line(day, reading, city="A"):
        return f"Europe,Alba,,{city},{day.month},{day.day},{day.year},{reading}"

    lines = [line(d, t) for d, t in (days | hot).items()]
    lines += [line(date(2001, 12, 31), 92.0), line(date(2001, 12, 31), 20.0)]      # sent again; a lower reading
    lines += ["Europe,Alba,,A,2,30,2002,99", "Europe,Alba,,A,x,1,2002,99"]         # no calendar dates
    lines += [line(date(2002, 1, d), 60.0, "B") for d in range(1, 20)]             # never above its own days
    table = spark.createDataFrame([(k, "f", text) for k, text in enumerate(lines)],
                                  "line_id bigint, file_name string, line string")
    assert [tuple(r) for r in heat_waves_by_city(table).collect()] == [
        ("Europe", "Alba", "", "A", date(2001, 12, 30), 4, 93.0)]


def test_threshold_is_an_exact_rank(spark):
    # Of ten days, the ninth in order is the limit: only one day lies above it.
    lines = [(d, "f", f"Europe,Alba,,A,1,{d},2002,{40 + d}") for d in range(1, 11)]
    table = spark.createDataFrame(lines, "line_id bigint, file_name string, line string")
    assert [r.start_date.day for r in heat_waves_by_city(table, shortest=1).collect()] == [10]


def test_a_country_year_of_one_source_appears(spark):
    temperature = spark.createDataFrame([("E", "Alba", 2000, 50.0), ("F", "Alba", 2000, 60.0), ("E", None, 2000, 1.0)],
                                        "region string, country string, year int, avgtemperature double")
    energy = spark.createDataFrame([("Brit", 2001, None), ("Brit", 2002, 5.0), ("Brit", 2002, 6.0), ("", 2002, 6.0)],
                                   "country string, year int, gas_emissions_ton double")
    policies = spark.createDataFrame([("Alba", 2000), ("Alba", 2000), ("Corr", 2003)], "pays string, year int")
    star = DisasterStar(
        events=spark.createDataFrame([(1, 2004), (1, 2004), (9, 2004), (1, None)], "countryid bigint, year int"),
        countries=spark.createDataFrame([(1, "Dale")], "countryid bigint, name string"),
        regions=None, subgroups=None, types=None, subtypes=None)
    rows = country_year_profile(temperature, energy, policies, star).collect()
    assert sorted(map(tuple, rows)) == [
        ("Alba", 2000, 55.0, None, 2, 0), ("Brit", 2001, None, None, 0, 0), ("Brit", 2002, None, 11.0, 0, 0),
        ("Corr", 2003, None, None, 1, 0), ("Dale", 2004, None, None, 0, 2)]
