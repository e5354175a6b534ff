"""Region names of each source under the common continent names, written out by hand."""

import pytest

from climetric.functions.regions import DISASTER, ENERGY, IPCC, TEMPERATURE, harmonize_region

EXPECTED = {
    "temperature": {
        "Africa": ["Africa"], "Asia": ["Asia", "Middle East"], "Europe": ["Europe"], "North America": ["North America"],
        "Oceania": ["Australia/South Pacific"], "South America": ["South/Central America & Carribean"],
        "elsewhere": ["elsewhere"]},
    "energy": {
        "Africa": ["Africa"], "Asia": ["Asia"], "Europe": ["Europe", "Europe/Asia"], "North America": ["North America"],
        "Oceania": ["Oceania"], "South America": ["South America"]},
    "disaster": {
        "Africa": ["Western Africa"], "Asia": ["Eastern Asia", "South-Eastern Asia", "Southern Asia"],
        "Europe": ["Western Europe"], "North America": ["Caribbean", "Central America", "Northern America"],
        "Other": ["Polynesia", "Africa", "Europe", "Western Asia", "caribbean"]},
    "ipcc": {
        "Africa": ["Africa"], "Europe": ["Europe", "Eurasia"], "North America": ["North America"],
        "Asia": ["Asia-Pacific Developed", "Eastern Asia", "Middle East", "South-East Asia and developing Pacific",
                 "Southern Asia"],
        "South America": ["Latin America and Caribbean"], "Other": ["International", ""]},
}


@pytest.mark.parametrize("mapping", [TEMPERATURE, ENERGY, DISASTER, IPCC], ids=lambda m: m.name)
def test_region_names(spark, mapping):
    pairs = sorted((source, target) for target, sources in EXPECTED[mapping.name].items() for source in sources)
    names = spark.createDataFrame([(source,) for source, _ in pairs], "name string")
    assert sorted(tuple(r) for r in names.select("name", harmonize_region("name", mapping)).collect()) == pairs
