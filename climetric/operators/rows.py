"""Row selection that keeps an expensive parse from being evaluated twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def rows_where(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """``df.filter(condition).select(columns)``, with the parse above ``df`` run once per row.

    A plain filter on a column computed by a projection is pushed below that
    projection with the column's expression inlined, so a filter on a parsed
    field re-runs the parse.  Emitting the selected columns through a
    generator (``inline`` of a one-element array, or of NULL for rows that do
    not qualify) keeps the predicate above the projection.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(packed))
