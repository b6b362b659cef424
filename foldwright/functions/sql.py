"""Helpers for composing SQL expressions.

Most operators repeat an expression for every feature. Passing Spark one SQL string per column keeps
plan building fast on wide tables, where each Column method would be a call into the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return str(value)


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def total(terms: Sequence[str]) -> str:
    """Sum expressions as a balanced tree, keeping nesting shallow even with thousands of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})"


def without_whole_stage_codegen(expression: str) -> str:
    """Wrap an expression in a no-op that excludes its projection from whole-stage codegen.

    Whole-stage codegen turns an expression over all features into a single method. The JVM does
    not JIT-compile methods over 8 kB, so it runs about ten times slower. Any higher-order function
    makes Spark compile the projection separately into many short methods, in any session.
    """
    return f"if(exists(array(true), flag -> flag), {expression}, NULL)"


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string that Spark parses once during planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_at(values: Iterable[str | float | bool | None], index: str) -> str:
    """Look up a literal in ``values`` using the zero-based SQL expression ``index``."""
    return f"{array(map(literal, values))}[{index}]"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]
