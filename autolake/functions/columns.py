"""Column builders shared by the pipelines.

Everything here returns a ``Column`` made of built-in Spark expressions, so
it stays inside whole-stage code generation and works on batch and
streaming DataFrames alike.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string that reads wholly as a decimal number: optional sign, digits,
# optional point and digits, optional exponent.  No surrounding blanks.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def classify(rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Ordered rule classification: the label of the first predicate that holds.

    ``rules`` is a list of ``(label, sql_predicate)``.  A predicate that is
    null falls through to the next rule, as in SQL ``CASE``.
    """
    expr = None
    for label, predicate in rules:
        cond = F.expr(predicate)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def case_sql(rules: Sequence[tuple[str, str]], default: str) -> str:
    """The same classification written as an SQL ``CASE`` expression."""
    arms = " ".join(f"WHEN {pred} THEN '{label}'" for label, pred in rules)
    return f"CASE {arms} ELSE '{default}' END"


def band(col: str | Column, upper_bounds: Sequence[float], labels: Sequence[str],
         above: str, null_label: str | None = None) -> Column:
    """Band a number by inclusive upper bounds.

    ``labels[i]`` applies to values ``<= upper_bounds[i]`` not caught by an
    earlier bound; ``above`` to anything larger.  A null value gets
    ``null_label`` if given, else ``above`` (it fails every comparison).
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    if null_label is not None:
        expr = F.when(c.isNull(), F.lit(null_label))
    for bound, label in zip(upper_bounds, labels, strict=True):
        cond = c <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(above))


def equals_flag(col: str | Column, value: float) -> Column:
    """True only when the value equals ``value``; null gives false, never null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(value), F.lit(False))


def ascii_lower(col: str | Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _UPPER, _LOWER)


def is_blank(line: str | Column) -> Column:
    """True for empty or whitespace-only text."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*$")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def json_object_sql(line: str) -> str:
    """SQL for :func:`json_object` over the SQL expression ``line``."""
    wrapped = f"try_parse_json(concat('[', {line}, ']'))"
    closed = f"(NOT {line} RLIKE '\\\\}}\\\\s*\\\\]' OR try_parse_json(concat('{{\"v\":', {line}, '}}')) IS NOT NULL)"
    return (f"CASE WHEN {line} RLIKE '^\\\\s*\\\\{{' AND {closed} AND try_variant_get({wrapped}, '$[0]') IS NOT NULL "
            f"AND try_variant_get({wrapped}, '$[1]') IS NULL THEN try_variant_get({wrapped}, '$[0]') END")


def json_object(line: str) -> Column:
    """The line as a VARIANT when it holds exactly one JSON object, else null.

    The parser stops after the first complete value, so the line is parsed
    inside ``[...]``: trailing text, a second object or a bare value then
    fails or shows up as an extra element; the one element is an object
    exactly when the text starts with a brace.  A stray ``]`` would close the wrapping
    early, so lines that may have one are also parsed inside ``{...}``.
    """
    return F.expr(json_object_sql(f"`{line}`"))


def _field_path(name: str) -> str:
    return _sql_text("$['" + name.replace("'", "\\'") + "']")


def variant_text_sql(obj: str, field: str) -> str:
    if re.fullmatch(r"\w+", field):
        return f"try_variant_get({obj}, {_field_path(field)}, 'string')"
    # Paths cannot spell every key; a map can.
    return f"try_element_at(try_variant_get({obj}, '$', 'map<string,string>'), {_sql_text(field)})"


def typed_field_sql(obj: str, field: str, data_type: str) -> str:
    """SQL for :func:`typed_field` over the VARIANT SQL expression ``obj``."""
    text = variant_text_sql(obj, field)
    number = f"{text} RLIKE {_sql_text(DECIMAL_TEXT)}"
    if data_type == "bigint":
        exact = f"try_cast({text} AS DECIMAL(38,18))"
        return f"CASE WHEN {number} AND {exact} = floor({exact}) THEN try_cast({exact} AS BIGINT) END"
    if data_type == "double":
        return f"CASE WHEN {number} THEN try_cast({text} AS DOUBLE) END"
    return text


def variant_text(obj: str, field: str) -> Column:
    """A top-level field of a JSON object as text: strings unchanged, numbers as written."""
    return F.expr(variant_text_sql(f"`{obj}`", field))


def variant_kind(obj: str, field: str) -> Column:
    """The JSON kind of a top-level field: number, string, null, other, or null if absent."""
    value = f"try_variant_get(`{obj}`, {_field_path(field)})"
    schema = f"schema_of_variant({value})"
    return F.expr(f"CASE WHEN {value} IS NULL THEN NULL "
                  f"WHEN {schema} IN ('BIGINT', 'DOUBLE', 'FLOAT') OR {schema} LIKE 'DECIMAL%' THEN 'number' "
                  f"WHEN {schema} = 'STRING' THEN 'string' WHEN {schema} = 'VOID' THEN 'null' ELSE 'other' END")


def typed_field(obj: str, field: str, data_type: str) -> Column:
    """Extract one top-level JSON field of the VARIANT column ``obj`` with lenient typing.

    ``bigint`` and ``double`` accept JSON numbers and decimal strings
    (``bigint`` only integral values in range); other values become null.
    ``string`` keeps text unchanged.
    """
    return F.expr(typed_field_sql(f"`{obj}`", field, data_type))


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero on the decimal value, returned as a double.

    A mean such as (7.3 + 8.0) / 2 is 7.6499999999999995 as a double; fixing
    it to nine decimals first gives 7.65, which rounds to 7.7 as on paper.
    """
    return F.round(value.cast("decimal(28,9)"), places).cast("double")


def rounded_mean(col: str | Column, places: int) -> Column:
    """Mean of the non-null values (null if none), rounded half away from zero."""
    return round_half_up(F.avg(col), places)


def rounded_mean_sql(col: str, places: int) -> str:
    """:func:`rounded_mean` as SQL text."""
    return f"CAST(ROUND(CAST(AVG({col}) AS DECIMAL(28,9)), {places}) AS DOUBLE)"
