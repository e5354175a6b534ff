"""Region vocabularies.

Each source names continents in its own way, and each has its own mapping to
the common continent names.  The mappings disagree on purpose (the Caribbean
is North America for disasters but South America for policies and
temperatures), so they are kept apart.  Literals match by exact text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, functions as F


@dataclass(frozen=True)
class RegionMapping:
    """Exact-text recoding; ``fallback`` None keeps unlisted values as they are."""

    name: str
    rules: dict[str, str]
    fallback: str | None = None

    def apply(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        expr = None
        for target in dict.fromkeys(self.rules.values()):
            sources = [s for s, t in self.rules.items() if t == target]
            cond = c.isin(*sources)
            expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
        otherwise = c if self.fallback is None else F.lit(self.fallback)
        return otherwise if expr is None else expr.otherwise(otherwise)


# Temperature file regions -> common names; anything else (NULL too) is kept.
TEMPERATURE = RegionMapping(
    "temperature",
    {
        "Australia/South Pacific": "Oceania",
        "South/Central America & Carribean": "South America",
        "Middle East": "Asia",
    },
)

# Energy document regions -> common names; anything else is kept.
ENERGY = RegionMapping("energy", {"Europe/Asia": "Europe"})

# Disaster sub-regions -> continents; anything else becomes 'Other'.
DISASTER = RegionMapping(
    "disaster",
    {
        "Caribbean": "North America",
        "Central America": "North America",
        "Northern America": "North America",
        "Eastern Asia": "Asia",
        "South-Eastern Asia": "Asia",
        "Southern Asia": "Asia",
        "Western Africa": "Africa",
        "Western Europe": "Europe",
    },
    fallback="Other",
)

# IPCC policy regions -> continents; anything else becomes 'Other'.
IPCC = RegionMapping(
    "ipcc",
    {
        "Africa": "Africa",
        "Europe": "Europe",
        "North America": "North America",
        "Eastern Asia": "Asia",
        "South-East Asia and developing Pacific": "Asia",
        "Southern Asia": "Asia",
        "Asia-Pacific Developed": "Asia",
        "Middle East": "Asia",
        "Eurasia": "Europe",
        "Latin America and Caribbean": "South America",
    },
    fallback="Other",
)


def harmonize_region(col: Column | str, mapping: RegionMapping) -> Column:
    """Recode a region column with one of the vocabularies above."""
    return mapping.apply(col)
