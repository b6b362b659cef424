"""Exact quantiles by selection, for columns with too many distinct values for one task.

Values are bucketed into ranges, and the range counts identify which ranges contain the requested
quantile positions. Only the values in those ranges are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from foldwright.functions.sql import literal, aliased_columns
from foldwright.functions.values import is_finite
from foldwright.operators.kinds import as_single_fit, replicate_per_fit
from foldwright.operators.layout import unpivot_numeric, number_array
from foldwright.operators.ordering import (
    VALUE_RANGE,
    compute_range_boundaries,
    with_value_range,
)

# Narrower ranges leave fewer values to shuffle and sort around each quantile position.
RANGES_PER_TASK = 32

_RANGE_KEYS = ["column_no", VALUE_RANGE]


def exact_quantiles(
    df: DataFrame, fields: Sequence[StructField], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of finite values per ``column_no``, interpolated at p(n-1)."""
    bucketed_df = as_single_fit(_bucket_finite_values(df, fields))
    return _select_quantiles(bucketed_df, probabilities, fit_count=1).drop("fold")


def quantiles_from_counts(
    counts: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute :func:`exact_quantiles` from finite ``number`` values with counts in ``size``."""
    bucketed_df = with_value_range(
        counts, "number", compute_range_boundaries(counts, "number", RANGES_PER_TASK)
    )
    return _select_quantiles(
        as_single_fit(bucketed_df), probabilities, fit_count=1
    ).drop("fold")


def quantiles_by_fit(
    train_with_folds: DataFrame,
    fields: Sequence[StructField],
    probabilities: Mapping[str, float],
    fit_count: int,
) -> DataFrame:
    """Compute :func:`exact_quantiles` for each ``fold``'s training rows in two shared scans."""
    return _select_quantiles(
        _bucket_finite_values(train_with_folds, fields, "fold"),
        probabilities,
        fit_count,
    )


def _bucket_finite_values(
    df: DataFrame, fields: Sequence[StructField], *keep_cols: str
) -> DataFrame:
    boundaries = compute_range_boundaries(
        df, f"explode({number_array(fields)})", RANGES_PER_TASK
    )
    finite_df = unpivot_numeric(df, fields, [*keep_cols, "1 AS size"]).filter(
        is_finite("number")
    )
    return with_value_range(finite_df, "number", boundaries)


def _select_quantiles(
    bucketed_df: DataFrame, probabilities: Mapping[str, float], fit_count: int
) -> DataFrame:
    positions = {
        name: f"{literal(p)} * (total - 1)" for name, p in probabilities.items()
    }
    contains_quantile = " OR ".join(
        f"({pos} > start - 1 AND {pos} < stop)" for pos in positions.values()
    )
    # Small enough to broadcast: at most two ranges per fit, column and quantile.
    selected_ranges = F.broadcast(
        _compute_range_offsets(bucketed_df, fit_count).filter(contains_quantile)
    )
    range_window = f"PARTITION BY fit, column_no, {VALUE_RANGE} ORDER BY number"
    return (
        bucketed_df.join(selected_ranges, _RANGE_KEYS, "left_semi")
        .groupBy("fold", *_RANGE_KEYS, "number")
        .agg(*aliased_columns(size="sum(size)"))
        .join(selected_ranges, _RANGE_KEYS)
        .filter("fold != fit")
        .select(
            "*", *aliased_columns(last=f"start + sum(size) OVER ({range_window}) - 1")
        )
        .groupBy("fit", "column_no", "total")
        .agg(
            *aliased_columns(
                **{name: _interpolation_expr(pos) for name, pos in positions.items()}
            )
        )
        .selectExpr("fit AS fold", "column_no", *positions)
    )


def _compute_range_offsets(bucketed_df: DataFrame, fit_count: int) -> DataFrame:
    """Compute range offsets (``start``, ``stop``) and the ``total`` count per fit and column."""
    fold_counts = bucketed_df.groupBy("fold", *_RANGE_KEYS).agg(
        *aliased_columns(size="sum(size)")
    )
    partition_clause = "PARTITION BY fold, column_no"
    stop = f"sum(size) OVER ({partition_clause} ORDER BY {VALUE_RANGE})"
    total = f"sum(size) OVER ({partition_clause})"
    return (
        replicate_per_fit(fold_counts, fit_count)
        .repartition("fold", "column_no")
        .groupBy("fold", *_RANGE_KEYS)
        .agg(*aliased_columns(size="sum(size)"))
        .select(
            *_RANGE_KEYS,
            *aliased_columns(
                fit="fold", start=f"{stop} - size", stop=stop, total=total
            ),
        )
    )


def _interpolation_expr(position: str) -> str:
    lower = f"min(if(last >= floor({position}), number, NULL))"
    upper = f"min(if(last >= {position}, number, NULL))"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
