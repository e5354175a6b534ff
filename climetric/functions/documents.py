"""Typed access to fields of JSON documents held as VARIANT.

Energy documents are loosely typed: any measure may be a number, numeric text,
a boolean, JSON null or missing.  ``from_json`` cannot tell JSON null from a
missing key, and a plain cast cannot tell a number from numeric text, so the
rules below look at the JSON type of each value first.  Everything stays a
built-in expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from climetric.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, strip_whitespace

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_json(df: DataFrame, name: str, text: Column | str, strict: bool = False) -> DataFrame:
    """Add ``text`` parsed into a VARIANT column; text that isn't JSON gives NULL, or an error if ``strict``.

    If an object repeats a key, its last value counts.  The parser takes that
    setting when the column is added, so the session's own value is put back.
    """
    conf = df.sparkSession.conf
    before = conf.get(REPEATED_KEYS, None)
    conf.set(REPEATED_KEYS, "true")
    try:
        return df.withColumn(name, (F.parse_json if strict else F.try_parse_json)(_c(text)))
    finally:
        if before is None:
            conf.unset(REPEATED_KEYS)
        else:
            conf.set(REPEATED_KEYS, before)


def json_type(doc: Column | str, path: str) -> Column:
    """JSON type name of a field: 'STRING', 'BOOLEAN', 'BIGINT', 'VOID' (null), 'OBJECT<..>'; NULL if missing."""
    return F.schema_of_variant(F.try_variant_get(_c(doc), path, "variant"))


def is_object(doc: Column | str, path: str = "$") -> Column:
    return F.coalesce(json_type(doc, path).startswith("OBJECT"), F.lit(False))


def is_present(doc: Column | str, path: str) -> Column:
    return json_type(doc, path).isNotNull()


def json_string(doc: Column | str, path: str) -> Column:
    """The text of a JSON string; NULL for any other type or when missing."""
    d = _c(doc)
    return F.when(json_type(d, path) == "STRING", F.try_variant_get(d, path, "string"))


def json_measure(doc: Column | str, path: str) -> Column:
    """A measure as double: numbers as is, true 1 / false 0, decimal text parsed after trimming."""
    d = _c(doc)
    t = json_type(d, path)
    text = strip_whitespace(F.try_variant_get(d, path, "string"))
    return (
        F.when(t.rlike(_NUMERIC_TYPE) | (t == "BOOLEAN"), F.try_variant_get(d, path, "double"))
        .when((t == "STRING") & text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    )


def json_integer(doc: Column | str, path: str, type_name: str = "bigint") -> Column:
    """An integer: numbers truncated toward zero, true 1, text only if an integer literal.

    Values outside the target type give NULL.
    """
    d = _c(doc)
    t = json_type(d, path)
    text = strip_whitespace(F.try_variant_get(d, path, "string"))
    return (
        F.when(t.rlike(_NUMERIC_TYPE) | (t == "BOOLEAN"), F.try_variant_get(d, path, type_name))
        .when((t == "STRING") & text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
    )


def json_falsy(doc: Column | str, path: str) -> Column:
    """True when the field is missing, null, false, 0 or '' (what a truthiness test skips)."""
    d = _c(doc)
    t = json_type(d, path)
    return (
        t.isNull()
        | (t == "VOID")
        | ((t == "BOOLEAN") & ~F.coalesce(F.try_variant_get(d, path, "boolean"), F.lit(True)))
        | (t.rlike(_NUMERIC_TYPE) & (F.try_variant_get(d, path, "double") == 0))
        | ((t == "STRING") & (F.try_variant_get(d, path, "string") == ""))
    )


def json_missing_or_null(doc: Column | str, path: str) -> Column:
    t = json_type(doc, path)
    return t.isNull() | (t == "VOID")
