"""Shared SQL expressions for missing, finite, probability and categorical values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
)

from foldwright.functions.sql import literal, quoted, total

# The category label for missing values, the missingness pattern of a complete row, and the
# separator between column names in all other patterns.
MISSING_MARKER = "__MISSING__"
COMPLETE_PATTERN = "<none>"
PATTERN_SEPARATOR = "|"


def is_numeric(field: StructField) -> bool:
    """Check whether a column has a numeric type. Booleans are not numeric."""
    return isinstance(field.dataType, NumericType)


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)


def nan_to_null(expr: str) -> str:
    """Replace NaN with null."""
    return f"if(isnan({expr}), NULL, {expr})"


def value_or_null(field: StructField) -> str:
    """Normalize a column's missing values (null and NaN) to null."""
    name = quoted(field.name)
    return nan_to_null(name) if _is_floating(field) else name


def is_missing(field: StructField) -> str:
    """Check whether the column is null or NaN. Infinities and empty strings are not missing."""
    return f"({value_or_null(field)} IS NULL)"


def is_finite(expr: str) -> str:
    """Check whether a value is finite. False for null, NaN and both infinities."""
    return f"({expr} IS NOT NULL AND abs(double({expr})) < double('inf'))"


def finite_or_null(expr: str) -> str:
    """Replace non-finite values with null."""
    return f"if({is_finite(expr)}, {expr}, NULL)"


def is_probability(expr: str) -> str:
    """Check whether a value is in [0, 1]. False for null and NaN."""
    return f"({expr} IS NOT NULL AND {expr} >= 0 AND {expr} <= 1)"


def value_to_string(field: StructField) -> str:
    """Format a value as a category string (``7``, ``2.0``, ``inf``, ``True``); null if missing."""
    name = quoted(field.name)
    if isinstance(field.dataType, BooleanType):
        return f"CASE WHEN {name} THEN 'True' WHEN NOT {name} THEN 'False' END"
    if not _is_floating(field):
        return f"string({name})"
    fixed_point = f"string(try_cast({name} AS DECIMAL(38, 21)))"
    # Spark does not use scientific notation in [1e-3, 1e7), so skip the slow decimal cast there.
    return rf"""CASE
        WHEN isnan({name}) THEN NULL
        WHEN abs({name}) = double('inf') THEN if({name} > 0, 'inf', '-inf')
        WHEN {name} = 0 THEN '0.0'
        WHEN abs({name}) >= 1e-3 AND abs({name}) < 1e7 THEN string(double({name}))
        WHEN abs({name}) >= 1e-4 AND abs({name}) < 1e16
            THEN regexp_replace({fixed_point}, r'(\.\d+?)0*$', '$1')
        ELSE string({name}) END"""


def to_category_string(field: StructField) -> str:
    """Format a value as a category string, using ``MISSING_MARKER`` for missing values."""
    return f"coalesce({value_to_string(field)}, {literal(MISSING_MARKER)})"


def missing_count(fields: Sequence[StructField]) -> str:
    """Count the missing values in a row across the given columns.

    The terms must not be identical to the missing-indicator expressions. Catalyst doubles a
    projection's constraints for each term that is also selected on its own, so planning would hang.
    """
    return total([f"if({is_missing(field)}, 1, 0)" for field in fields])


def missing_pattern(fields: Sequence[StructField]) -> str:
    """Concatenate the names of the columns with missing values in a row, in schema order."""
    names = ", ".join(f"if({is_missing(f)}, {literal(f.name)}, NULL)" for f in fields)
    joined = f"concat_ws('{PATTERN_SEPARATOR}', {names})"
    return f"if({missing_count(fields)} = 0, '{COMPLETE_PATTERN}', {joined})"


def feature_struct(fields: Sequence[StructField]) -> str:
    """Build a struct that is equal for two rows if and only if all the given columns match."""
    struct_args = ", ".join(
        f"'f{i}', {value_or_null(field)}" for i, field in enumerate(fields)
    )
    return f"named_struct({struct_args})"


def signature(fields: Sequence[StructField]) -> str:
    """Compute a 64-bit hash of the columns.

    Spark's hash functions skip nulls, so each value is preceded by a missing flag. Without it,
    rows with the same value in different columns would collide.
    """
    return (
        f"xxhash64({', '.join(f'{is_missing(f)}, {value_or_null(f)}' for f in fields)})"
    )
