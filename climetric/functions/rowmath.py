"""Row-wise maths with explicit NULL rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def any_null(*cols) -> Column:
    return reduce(lambda a, b: a | b, [c.isNull() for c in _cols(cols)])


def row_total(*cols) -> Column:
    """Sum of the columns; NULL when any part is NULL."""
    return reduce(lambda a, b: a + b, _cols(cols))


def row_greatest(*cols, skip_nulls: bool = False) -> Column:
    """Largest value of a row; by default NULL when any input is NULL."""
    cs = _cols(cols)
    if skip_nulls:
        return F.greatest(*cs)
    return F.when(~any_null(*cs), F.greatest(*cs))


def row_least(*cols, skip_nulls: bool = False) -> Column:
    """Smallest value of a row; by default NULL when any input is NULL."""
    cs = _cols(cols)
    if skip_nulls:
        return F.least(*cs)
    return F.when(~any_null(*cs), F.least(*cs))
