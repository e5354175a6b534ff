"""Cleaning rules for raw daily city temperature lines.

A line is ``Region,Country,State,City,Month,Day,Year,AvgTemperature`` read by
position after splitting on every comma (quotes are ordinary characters, so a
quoted city holding a comma shifts the later fields).  Each line gets at most
one rejection reason, tested in a fixed order, so the kept lines and the
rejected lines partition the input exactly.

All rules are column expressions over a single scan: no UDF, no shuffle until
the final aggregation, which combines partial sums map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from climetric.functions.text import parse_decimal, strict_int, trim_control
from climetric.operators.rows import rows_where

# Rejection reasons, in the order the tests are applied.
REJECT_REASONS = ("header", "short", "date", "reading", "negative")

FIELD_COUNT = 8


def _field(fields: Column, position: int) -> Column:
    """Field by 1-based position; NULL past the end of the line."""
    return F.get(fields, position - 1)


def classify_lines(lines: DataFrame, line_col: str = "line", min_value: float = 0.0) -> DataFrame:
    """Add parsed fields and a ``reason`` column (NULL for a kept line).

    Output adds: region, country, state, city, month, day, year, reading, reason
    and kept_reading (the reading of a kept line, else NULL).
    The steps are separate projections, each computing a field once; Catalyst
    does not merge a projection into the next when that would evaluate a
    costly expression (a split, a trim, a parse) more than once per line.
    """
    line = F.col(line_col)
    split = lines.select("*", F.split(line, ",", -1).alias("_fields"))
    fields = F.col("_fields")
    raw = split.select(
        *lines.columns,
        F.size(fields).alias("_field_count"),
        *[trim_control(_field(fields, i)).alias(name)
          for i, name in ((1, "region"), (2, "country"), (3, "state"), (4, "city"))],
        _field(fields, 5).alias("_month_raw"), _field(fields, 6).alias("_day_raw"),
        _field(fields, 7).alias("_year_raw"),
        trim_control(_field(fields, 8)).alias("_reading_text"),
    )
    typed = raw.select(
        "*",
        strict_int(trim_control("_month_raw")).alias("month"),
        strict_int(trim_control("_day_raw")).alias("day"),
        strict_int(trim_control("_year_raw")).alias("year"),
        parse_decimal("_reading_text").alias("reading"),
    )

    def bad_date(name: str) -> Column:
        return F.col(name).isin("", "0")

    reason = (
        F.when(F.col(line_col).startswith("Region"), F.lit("header"))
        .when(F.col("_field_count") < FIELD_COUNT, F.lit("short"))
        .when(bad_date("_month_raw") | bad_date("_day_raw") | bad_date("_year_raw"), F.lit("date"))
        .when(F.col("reading").isNull(), F.lit("reading"))
        .when(~(F.col("reading") >= F.lit(min_value)), F.lit("negative"))
    )
    judged = typed.select(*lines.columns, "region", "country", "state", "city", "month", "day", "year",
                          "reading", reason.alias("reason"))
    return judged.withColumn(
        "kept_reading", F.when(F.col("reason").isNull(), F.col("reading")))


def kept_readings(lines: DataFrame, min_value: float = 0.0) -> DataFrame:
    """Readings that pass every test: region, country, state, city, month, year, reading."""
    classified = classify_lines(lines, min_value=min_value)
    return rows_where(classified, F.col("reason").isNull(),
                      ["region", "country", "state", "city", "month", "year", "reading"])


def rejected_lines(lines: DataFrame, min_value: float = 0.0) -> DataFrame:
    """One row per dropped line with the first failing test: line_id, file_name, reason."""
    classified = classify_lines(lines, min_value=min_value)
    return rows_where(classified, F.col("reason").isNotNull(), ["line_id", "file_name", "reason"])


def aggregate_kept(lines: DataFrame, keys: list[str | Column], min_value: float = 0.0, **aggs) -> DataFrame:
    """Aggregate the kept readings of ``lines`` per ``keys``.

    ``aggs`` maps output names to functions of the kept-reading column (NULL
    for dropped lines, which aggregates skip).  Rather than filtering lines
    first, which would make Catalyst repeat the parsing inside the pushed-down
    filter, every line is parsed once and groups without a kept reading are
    dropped after the aggregation.  ``readings`` (the kept count) is always
    returned.
    """
    kept = F.col("kept_reading")
    out = [fn(kept).alias(name) for name, fn in aggs.items()]
    return (
        classify_lines(lines, min_value=min_value)
        .groupBy(*keys)
        .agg(F.count(kept).alias("readings"), *out)
        .filter(F.col("readings") > 0)
    )


def yearly_temperature(lines: DataFrame, min_value: float = 0.0) -> DataFrame:
    """Raw lines to the yearly table: region, country, year, avgtemperature.

    The mean is over all kept readings of the group, repeated lines counted again.
    """
    return aggregate_kept(lines, ["region", "country", "year"], min_value,
                          avgtemperature=F.avg).select("region", "country", "year", "avgtemperature")


def daily_temperature(lines: DataFrame, city: dict[str, Column], min_value: float = 0.0, **aggs) -> DataFrame:
    """One row per city and calendar date: the ``city`` columns, date and ``aggs`` of the kept readings.

    Readings whose month, day and year form no calendar date are left out.
    """
    keys = [column.alias(name) for name, column in city.items()]
    text = F.when(F.col("year") > 0, F.format_string("%04d-%02d-%02d", "year", "month", "day"))
    dated = aggregate_kept(lines, [*keys, "year", "month", "day"], min_value, **aggs).withColumn(
        "date", text.try_cast("date"))
    return rows_where(dated, F.col("date").isNotNull(), [*city, "date", *aggs])
