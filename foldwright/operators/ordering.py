"""Global ordering operations that avoid moving all rows to a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.sql import constant, aliased_columns, quoted
from foldwright.runtime import materialize, get_parallelism

VALUE_RANGE = "value_range"
MAX_RANGES = 16_384
# Fraction of rows sampled to estimate range boundaries.
BOUNDARY_SAMPLE_FRACTION = 0.02


class NumberedRows(NamedTuple):
    """A DataFrame with a zero-based ``position`` column, and its row count."""

    rows: DataFrame
    row_count: int


def number_rows(df: DataFrame, order_by: Sequence[str | Column]) -> NumberedRows:
    """Assign global row numbers. ``order_by`` must define an ordering without ties.

    After a range-partitioned sort, each partition is numbered independently and offset by the
    sizes of the preceding partitions. The sorted rows are materialized first, so that sizes and
    row numbers refer to the same partitions even if tasks are retried.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).select(
            "*",
            *aliased_columns(
                _part="spark_partition_id()", _serial="monotonically_increasing_id()"
            ),
        )
    )
    partition_stats = sorted_df.groupBy("_part").agg(
        *aliased_columns(first="min(_serial)", size="count(*)")
    )
    offsets, row_count = [], 0
    for partition_id, first_id, size in sorted(partition_stats.collect()):
        offsets += [row_count - first_id] * (partition_id + 1 - len(offsets))
        row_count += size
    offset = constant(offsets, "array<bigint>")[F.col("_part")]
    numbered_df = sorted_df.withColumn("position", F.col("_serial") + offset).drop(
        "_part", "_serial"
    )
    return NumberedRows(numbered_df, row_count)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    part: str,
    order_by: str,
    **value_exprs: str,
) -> DataFrame:
    """Add a cumulative sum per group for each expression, including ties with the current row.

    Rows are ordered by ``part`` and then ``order_by``. Each partition is summed independently and
    offset by the totals of the preceding partitions, so no task has to process a whole group.
    """
    keys = [*group_cols, part]
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    offset_exprs = {
        f"_before_{name}": f"sum(sum({expr})) OVER ({partition_clause} ORDER BY {part}) - sum({expr})"
        for name, expr in value_exprs.items()
    }
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    total_exprs = {
        name: f"_before_{name} + sum({expr}) {window}"
        for name, expr in value_exprs.items()
    }
    offsets = df.groupBy(*keys).agg(*aliased_columns(**offset_exprs))
    return (
        df.join(offsets, keys)
        .select("*", *aliased_columns(**total_exprs))
        .drop(*offset_exprs)
    )


def compute_range_boundaries(
    df: DataFrame, value_expr: str, ranges_per_task: int = 4, tasks: int = 1
) -> list[float]:
    """Compute boundaries that split the values into approximately equal-frequency ranges.

    ``value_expr`` may produce several values per row. The boundaries are quantiles of a sample,
    computed in one pass. They balance tasks even on skewed data, and their exact positions do
    not affect any result.
    """
    num_ranges = min(
        ranges_per_task * max(tasks, get_parallelism(df.sparkSession)), MAX_RANGES
    )
    sample_df = df.sample(BOUNDARY_SAMPLE_FRACTION, seed=0).select(
        *aliased_columns(value=value_expr)
    )
    return sample_df.approxQuantile(
        "value", [k / num_ranges for k in range(1, num_ranges)], 0.1 / num_ranges
    )


def with_value_range(
    df: DataFrame, column: str, boundaries: list[float] | None = None
) -> DataFrame:
    """Bucketize ``column`` and add the bucket index as ``value_range``.

    Order-dependent operations can then run per range and be combined using the few range totals.
    """
    # Adding zero normalizes -0.0 to 0.0, which the binary search would otherwise treat as distinct.
    value_expr = f"double({quoted(column)}) + 0.0D"
    if boundaries is None:
        boundaries = compute_range_boundaries(df, value_expr)
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *boundaries, math.inf}),
        inputCol="_value",
        outputCol="_bucket",
        handleInvalid="keep",
    )
    bucketed_df = bucketizer.transform(df.withColumn("_value", F.expr(value_expr)))
    return bucketed_df.withColumn(VALUE_RANGE, F.expr("int(_bucket)")).drop(
        "_value", "_bucket"
    )


def rank_top_n(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a one-based rank in ``place``. Only these rows are ranked."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
