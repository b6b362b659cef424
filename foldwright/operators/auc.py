"""Distributed ROC AUC: the fraction of positive-negative pairs that a score ranks correctly.

Pairs are counted without being materialised. Pairs within a score range are counted by the task
holding that range, and pairs across ranges are derived from the range totals, so a group of any
size is distributed over the cluster. The number of tasks and ranges scales with the row count.
Most scores are distinct, so rows are aggregated by score only after the shuffle, where the data
per task is bounded.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from foldwright.functions.sql import literal, aliased_columns
from foldwright.operators.joins import lookup_join
from foldwright.operators.ordering import (
    VALUE_RANGE,
    compute_range_boundaries,
    with_value_range,
)
from foldwright.runtime import repartition_by_keys, materialize, estimate_num_partitions

TIE_PARTITION_COLUMN = "tie_part"
SCORE_PARTITION_COLUMNS = (VALUE_RANGE, TIE_PARTITION_COLUMN)
# Pair counts are doubles because they overflow 64-bit integers at a few billion rows.
PAIR_COUNT_EXPR = "(double(positive_count) * negative_count)"
_AUC = f"try_divide({PAIR_COUNT_EXPR} + lead, 2 * {PAIR_COUNT_EXPR})"


def with_score_partitions(scored_df: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``SCORE_PARTITION_COLUMNS``, the keys that spread rows over ``num_partitions`` tasks.

    A prediction frequent enough to fill a range gets its own range. Its rows all tie, so they can
    be salted freely: ``tie_part`` is their source partition id, and is negative for other rows.
    """
    boundaries = compute_range_boundaries(
        scored_df, "double(prediction) + 0.0D", tasks=num_partitions
    )
    skewed_values = [
        value
        for value, count in Counter(boundaries).items()
        if count > 1 and math.isfinite(value)
    ]
    if isinstance(scored_df.schema["prediction"].dataType, LongType | DecimalType):
        skewed_values = []  # Distinct longs or decimals can round to the same double.
    upper_bounds = [math.nextafter(value, math.inf) for value in skewed_values]
    is_skewed = (
        f"prediction IN ({', '.join(map(literal, skewed_values))})"
        if skewed_values
        else "false"
    )
    bucketed_df = with_value_range(
        scored_df, "prediction", [*boundaries, *upper_bounds]
    )
    # Spark would drop a constant from the grouping keys, causing a second shuffle.
    salt_expr = f"if({is_skewed}, spark_partition_id(), -1 - {VALUE_RANGE})"
    return bucketed_df.withColumn(TIE_PARTITION_COLUMN, F.expr(salt_expr))


def aggregate_score_levels(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the class counts and value range per group and score level (distinct prediction).

    ``scored_df`` must have ``target`` (0 or 1) and ``prediction``. If it already has the score
    partition columns, a skewed prediction produces one row per salt value.
    """
    if VALUE_RANGE not in scored_df.columns:
        scored_df = with_value_range(scored_df, "prediction")
    return class_counts(
        scored_df, [*group_cols, *_partition_columns(scored_df), "prediction"]
    )


def pair_counts(
    levels_df: DataFrame,
    group_cols: Sequence[str],
    num_partitions: int = 1,
    **extra_sums: str,
) -> DataFrame:
    """Return the class counts and ``lead`` (concordant minus discordant pairs) per group.

    Each expression in ``extra_sums`` is evaluated on every score level and summed.
    """
    counts_df = levels_df.select("*", *aliased_columns(lead="0.0D", **extra_sums))
    range_totals_df = _merge_in_order(
        counts_df,
        [*_partition_columns(levels_df), *group_cols],
        "prediction",
        extra_sums,
    )
    if group_cols:
        # With many small groups, there are nearly as many partial aggregates as input rows.
        range_totals_df = repartition_by_keys(
            range_totals_df, num_partitions, *group_cols
        )
    return _merge_in_order(range_totals_df, group_cols, VALUE_RANGE, extra_sums)


def roc_auc(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact AUC per group. Ties count as half; AUC is null if a class is missing.

    The result also includes the row count, class counts and mean prediction.
    """
    num_partitions = estimate_num_partitions(scored_df.count())
    partitioned_df = repartition_by_keys(
        with_score_partitions(scored_df, num_partitions),
        num_partitions,
        *group_cols,
        *SCORE_PARTITION_COLUMNS,
    )
    return auc_from_levels(
        aggregate_score_levels(partitioned_df, group_cols), group_cols, num_partitions
    )


def auc_from_levels(
    levels_df: DataFrame, group_cols: Sequence[str], num_partitions: int = 1
) -> DataFrame:
    """Compute :func:`roc_auc` from score levels. A group may have several rows per prediction."""
    prediction_sum_expr = "prediction * (positive_count + negative_count)"
    counts_df = pair_counts(
        levels_df, group_cols, num_partitions, mass=prediction_sum_expr
    )
    return counts_df.select(
        *group_cols,
        *aliased_columns(row_count="positive_count + negative_count"),
        "positive_count",
        "negative_count",
        *aliased_columns(
            mean_prediction="try_divide(mass, positive_count + negative_count)",
            auc=_AUC,
        ),
    )


def approximate_auc(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    tolerance: float = 0.002,
    num_bins: int = 4096,
) -> DataFrame:
    """Estimate the AUC per group, guaranteed to be within ``tolerance`` of the exact value.

    Probabilities are counted in fixed-width bins, which shuffles very little data. Only pairs in
    the same bin can be miscounted, each by a half and only if it holds several distinct values, so
    the counts bound the error. Groups whose bound exceeds the tolerance fall back to the exact AUC.
    """
    bins_df = class_counts(
        scored_df.select("*", *aliased_columns(level=f"int(prediction * {num_bins})")),
        [*group_cols, "level"],
        mixed="min(prediction) < max(prediction)",
    ).select(
        "*", *aliased_columns(lead="0.0D", doubtful=f"if(mixed, {PAIR_COUNT_EXPR}, 0)")
    )
    estimates_df = materialize(
        _merge_in_order(bins_df, group_cols, "level", ["doubtful"]).select(
            "*",
            *aliased_columns(
                auc=_AUC, settled=f"doubtful / 2 <= {tolerance} * {PAIR_COUNT_EXPR}"
            ),
        )
    )
    output_exprs = [
        *group_cols,
        "positive_count",
        "negative_count",
        "auc AS auc_estimate",
    ]
    within_tolerance_df = estimates_df.filter("settled").selectExpr(*output_exprs)
    fallback_groups_df = estimates_df.filter("NOT settled").select(*group_cols)
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    exact_df = roc_auc(
        lookup_join(scored_df, fallback_groups_df, group_cols), group_cols
    )
    return within_tolerance_df.unionByName(exact_df.selectExpr(*output_exprs))


def auc_bounds(level_counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute lower and upper AUC bounds from class counts per prediction bin (``level``)."""
    bins_df = level_counts_df.select(
        "*", *aliased_columns(lead="0.0D", tied=PAIR_COUNT_EXPR)
    )
    return _merge_in_order(bins_df, group_cols, "level", ["tied"]).select(
        *group_cols,
        "positive_count",
        "negative_count",
        *aliased_columns(
            auc_low=f"try_divide({PAIR_COUNT_EXPR} + lead - tied, 2 * {PAIR_COUNT_EXPR})",
            auc=_AUC,
            auc_high=f"try_divide({PAIR_COUNT_EXPR} + lead + tied, 2 * {PAIR_COUNT_EXPR})",
        ),
    )


def class_counts(
    scored_df: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Count the rows of each class per key, along with any extra aggregates."""
    return scored_df.groupBy(*keys).agg(
        *aliased_columns(
            positive_count="count_if(target = 1)",
            negative_count="count_if(target = 0)",
            **extra_aggs,
        )
    )


def _partition_columns(df: DataFrame) -> list[str]:
    return [name for name in SCORE_PARTITION_COLUMNS if name in df.columns]


def _merge_in_order(
    counts_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    extra_sum_cols: Sequence[str],
) -> DataFrame:
    """Merge partial counts per key, updating ``lead`` with the pairs that span two input rows.

    Both running sums include the current row and all rows tied with it, so tied pairs cancel out.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window = f"OVER ({partition_clause} ORDER BY {order_col})"
    cross_row_lead = f"""double(positive_count) * sum(negative_count) {window}
        - double(negative_count) * sum(positive_count) {window}"""
    sum_exprs = {
        name: f"sum({name})"
        for name in ("positive_count", "negative_count", *extra_sum_cols)
    }
    return (
        counts_df.select("*", *aliased_columns(across=cross_row_lead))
        .groupBy(*keys)
        .agg(*aliased_columns(lead="sum(lead + across)", **sum_exprs))
    )
