"""The column layout shared by operators, and helpers to unpivot it to long format.

A train table has ``id``, ``target`` and its features; a test table lacks ``target``. Operators
may add ``fold`` and ``side``. Every other column is a feature.

Per-column statistics are computed in long format, one row per cell. A single aggregation then
covers any number of columns, and frequent values are pre-aggregated before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, LongType, StructField

from foldwright.functions.sql import array, aliased_columns, literal_at, quoted
from foldwright.functions.values import is_numeric, value_or_null, value_to_string
from foldwright.runtime import materialize

ROLE_COLUMNS = ("id", "target", "fold", "side")
# SQL predicate for long-format rows with a non-missing value.
HAS_VALUE = "(number IS NOT NULL OR text IS NOT NULL)"

# Names reserved for the layout, the feature versions and the operators' internal columns.
_RESERVED_NAME_PATTERN = re.compile(
    "|".join([*ROLE_COLUMNS, "missing_count", "has_any_missing", "_.*", ""])
)
_ESCAPED_NAME_PATTERN = re.compile(r"__feature_((?:[0-9a-f]{2})*)__")


def escape_feature_names(features: Sequence[str]) -> list[str]:
    """Return the internal column name for each feature.

    Reserved or duplicate names, compared case-insensitively, get a hex-encoded alias.
    """
    names, seen = [], set()
    for name in features:
        has_conflict = (
            _RESERVED_NAME_PATTERN.fullmatch(name.lower()) or name.lower() in seen
        )
        names.append(f"__feature_{name.encode().hex()}__" if has_conflict else name)
        seen.add(name.lower())
    return names


def restore_feature_names(findings: Any) -> Any:
    """Unescape feature names in a string, or recursively in mapping values and lists."""
    if isinstance(findings, str):
        return _ESCAPED_NAME_PATTERN.sub(
            lambda m: bytes.fromhex(m[1]).decode(errors="replace"), findings
        )
    if isinstance(findings, Mapping):
        return {key: restore_feature_names(value) for key, value in findings.items()}
    return (
        list(map(restore_feature_names, findings))
        if isinstance(findings, list)
        else findings
    )


def get_feature_fields(df: DataFrame) -> list[StructField]:
    """Return the feature fields in schema order."""
    return [field for field in df.schema.fields if field.name not in ROLE_COLUMNS]


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test rows, recording each row's source in ``side``."""
    return train.selectExpr("'train' AS side", "*").unionByName(
        test.selectExpr("'test' AS side", "*"), allowMissingColumns=True
    )


def column_name(fields: Sequence[StructField]) -> str:
    """Build a SQL expression mapping a long-format ``column_no`` to its column name."""
    return f"string({literal_at((field.name for field in fields), 'column_no')})"


def column_dtype(fields: Sequence[StructField]) -> str:
    """Build a SQL expression mapping a long-format ``column_no`` to its data type name."""
    return literal_at((field.dataType.simpleString() for field in fields), "column_no")


def column_is_numeric(fields: Sequence[StructField]) -> str:
    """Build a SQL predicate for whether a long-format ``column_no`` refers to a numeric column."""
    return literal_at(map(is_numeric, fields), "column_no")


def number_array(fields: Sequence[StructField]) -> str:
    """Build a SQL array of the given numeric columns as doubles, with null for missing values."""
    cells = array(f"double({value_or_null(field)})" for field in fields)
    return f"CAST({cells} AS ARRAY<DOUBLE>)"


def unpivot_numeric(
    df: DataFrame, fields: Sequence[StructField], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_no`` and ``number`` (null if missing)."""
    return df.selectExpr(
        *keep, f"posexplode({number_array(fields)}) AS (column_no, number)"
    )


def unpivot_text(
    df: DataFrame, fields: Sequence[StructField], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into ``column_no`` and ``text`` (null if missing)."""
    cells = array(map(value_to_string, fields))
    return df.selectExpr(
        *keep, f"posexplode(CAST({cells} AS ARRAY<STRING>)) AS (column_no, text)"
    )


def unpivot_values(
    df: DataFrame, fields: Sequence[StructField], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of any type into ``column_no``, ``number`` and ``text``.

    Numeric values go in ``number`` and others in ``text``; both are null for missing values.
    Numbers that could lose precision as doubles populate both, so distinct values stay distinct.
    """
    cells = array(
        f"named_struct('column_no', {index}, 'number', {_number_expr(field)}, 'text', {_text_expr(field)})"
        for index, field in enumerate(fields)
    )
    return df.selectExpr(*keep, f"inline({cells})")


def value_counts(
    df: DataFrame, fields: Sequence[StructField], conditions: Mapping[str, str]
) -> DataFrame:
    """Count each distinct value of each column, with one count per named row condition.

    Every column also gets a null placeholder row with zero counts, so that it still appears in
    summaries of an empty table.
    """
    condition_exprs = [
        f"{condition} AS {name}" for name, condition in conditions.items()
    ]
    counts = (
        unpivot_values(df, fields, condition_exprs)
        .groupBy("column_no", "number", "text")
        .agg(*aliased_columns(**{name: f"count_if({name})" for name in conditions}))
    )
    placeholders = df.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "int(id) AS column_no", *(f"0L AS {name}" for name in conditions)
    )
    return counts.unionByName(placeholders, allowMissingColumns=True)


@dataclass(frozen=True)
class ValueCounts:
    """The ``train_count`` and ``test_count`` of every distinct value in every train column.

    All column profiles are derived from this table, so the input is scanned and shuffled once.
    """

    fields: list[StructField]
    table: DataFrame
    is_materialized: bool = False

    @classmethod
    def of(cls, train: DataFrame, test: DataFrame | None = None) -> ValueCounts:
        df, is_train = train, "true"
        if test is not None:
            df = union_train_test(train, test)
            is_train = "side = 'train'"
        conditions = {"train_count": is_train, "test_count": f"NOT {is_train}"}
        return cls(
            train.schema.fields, value_counts(df, train.schema.fields, conditions)
        )

    def materialized(self) -> ValueCounts:
        """Return materialized counts to avoid recomputing them across multiple passes."""
        if self.is_materialized:
            return self
        return ValueCounts(self.fields, materialize(self.table), is_materialized=True)


def _number_expr(field: StructField) -> str:
    return f"double({value_or_null(field) if is_numeric(field) else 'NULL'})"


def _text_expr(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, LongType):
        return f"if(abs(double({name})) >= {2**53}, string({name}), NULL)"
    if is_numeric(field) and not isinstance(field.dataType, DecimalType):
        return "string(NULL)"
    return value_to_string(field)
