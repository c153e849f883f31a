"""Spark SQL fragments for wide projections.

A feature table has hundreds of columns. Building them from `Column` objects takes several JVM
calls per column, while a single `selectExpr` over SQL strings has negligible overhead. These
helpers safely quote arbitrary column names and data values.
"""

import json
import math
import re
import string
from collections.abc import Iterable, Sequence

_PLAIN_TEXT = re.compile(r'[\w ,.:"\[\]+-]*', re.ASCII)
_FLOATING_TYPES = ("float", "double")


def name(column: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [name(column) for column in columns]


def text(value: str | None) -> str:
    """Build a string literal, hex-encoding text with characters the parser might reinterpret."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double_literal(value: float | None) -> str:
    """Build a double literal that preserves the full precision of `value`."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def array_literal(values: Sequence, element_type: str) -> str:
    """Build an array literal that Catalyst folds to a single constant regardless of length."""
    values_json = json.dumps(
        [None if value is None else str(value) for value in values]
    )
    return f"CAST(from_json({text(values_json)}, 'array<string>') AS ARRAY<{element_type}>)"


def matrix(rows: Iterable[Iterable[float]]) -> str:
    """Build an `array<array<double>>` literal."""
    return f"from_json({text(json.dumps([list(row) for row in rows]))}, 'array<array<double>>')"


def feature_vector(features: Sequence[str]) -> str:
    """Assemble the feature columns into one array of doubles."""
    return (
        "array(" + ", ".join(f"double({name(feature)})" for feature in features) + ")"
    )


def elements(array_expr: str, features: Sequence[str]) -> list[str]:
    """Unpack an array into one named column per element; the inverse of `feature_vector`."""
    return [
        f"{array_expr}[{index}] AS {name(feature)}"
        for index, feature in enumerate(features)
    ]


def cast_to_string(expr: str, data_type: str) -> str:
    """Cast `expr` to a string that round-trips to the same value, normalizing -0 to 0."""
    if data_type in _FLOATING_TYPES:
        expr = f"{expr} + CAST(0 AS {data_type})"
    return f"CAST({expr} AS STRING)"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values of `expr` with null."""
    return f"IF(abs(double({expr})) < double('inf'), {expr}, NULL)"


def fill_missing(expr: str, fill_value: float | None) -> str:
    """Cast `expr` to double, replacing null, NaN and infinite values with `fill_value`."""
    return f"coalesce(double({finite_or_null(expr)}), {double_literal(fill_value)})"


def min_max(expr: str, low: float | None, high: float | None) -> str:
    """Apply min-max scaling, (expr - low) / (high - low); an empty range gives 0 for every row."""
    if low is None or high <= low:
        return "0D"
    if math.isinf(high - low):
        return min_max(f"({expr}) / 2", low / 2, high / 2)
    return f"(({expr}) - {double_literal(low)}) / {double_literal(high - low)}"


def ordinal_encode(expr: str, categories: Sequence, data_type: str = "string") -> str:
    """Encode `expr` as its 0-based index in `categories`; null and unknown values map to 0."""
    return f"int(greatest(array_position({array_literal(categories, data_type)}, {expr}) - 1, 0))"


def ascii_lower(expr: str) -> str:
    """Lowercase ASCII letters only, so the result does not depend on locale."""
    translate_expr = (
        f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"IF(length({expr}) = octet_length({expr}), lower({expr}), {translate_expr})"
