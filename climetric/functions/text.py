"""Strict text parsers.

Raw inputs arrive as text.  These expressions type them without Python UDFs
and without the lenient corners of a plain cast (a bare cast to int accepts
padding, and ANSI casts fail the whole job on bad input).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer literal: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Space and every control character below it (code points U+0000 to U+0020).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def trim_control(col: Column | str) -> Column:
    """Strip spaces and control characters (code points up to U+0020) at both ends."""
    return F.btrim(_c(col), F.lit(CONTROL_AND_SPACE))


def strip_whitespace(col: Column | str) -> Column:
    """Strip Unicode white space at both ends."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def normalize_name(col: Column | str) -> Column:
    """Trimmed, lower-cased text (Unicode rules, accents kept) for fuzzy matching."""
    return F.lower(strip_whitespace(col))


def parse_decimal(col: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def strict_int(col: Column | str) -> Column:
    """Text to a 32-bit int: sign and digits only, in range; else NULL.

    ``' 2001'``, ``'2001.0'`` and ``''`` give NULL, as does overflow.
    """
    c = _c(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def decimal_comma(col: Column | str) -> Column:
    """Text with a decimal comma (``'12,5'``) to double; bad input gives NULL."""
    return parse_decimal(strip_whitespace(F.replace(_c(col), F.lit(","), F.lit("."))))
