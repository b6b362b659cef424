"""Measure class balance and label drift in id order. Such drift may indicate leakage."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import array, aliased_columns
from foldwright.operators.auc import (
    PAIR_COUNT_EXPR,
    pair_counts,
    aggregate_score_levels,
)
from foldwright.operators.joins import lookup_join
from foldwright.operators.ordering import (
    VALUE_RANGE,
    number_rows,
    with_running_totals,
    with_value_range,
)
from foldwright.runtime import create_dataframe, materialize

# The rolling window size is 1% of the row count, clamped to these bounds.
MIN_WINDOW_ROWS = 50
MAX_WINDOW_ROWS = 1000
BLOCK_ROWS = 20 * MAX_WINDOW_ROWS


def compute_label_balance(train: DataFrame) -> DataFrame:
    """Return the row count and proportion of each class present."""
    class_counts = array(f"count_if(target = {target})" for target in (0, 1))
    return (
        train.agg(*aliased_columns(sizes=class_counts, total="count(*)"))
        .selectExpr("posexplode(sizes) AS (target, row_count)", "sizes", "total")
        .filter("row_count > 0")
        .select(
            "target",
            "row_count",
            *aliased_columns(
                class_rate="row_count / total",
                class_count="size(array_remove(sizes, 0L))",
            ),
        )
    )


def id_target_spearman(train: DataFrame) -> DataFrame:
    """Compute Spearman's correlation of a numeric id with the label, using average ranks for ties.

    Rows do not need to be ranked. With two classes, the sum of rank cross products is half the
    difference of concordant and discordant pairs, and the sums of squares follow from tie counts.
    """
    row_count = "double(positive_count + negative_count)"
    levels = aggregate_score_levels(train.selectExpr("id AS prediction", "target"), [])
    counts = pair_counts(levels, [], tie_cubes=f"pow({row_count}, 3)")
    rank_sum_squares = f"(pow({row_count}, 3) - tie_cubes) / 12"
    return counts.select(
        *aliased_columns(
            row_count="coalesce(positive_count + negative_count, 0)",
            spearman=f"try_divide(lead / 2, sqrt({rank_sum_squares} * {PAIR_COUNT_EXPR} / {row_count}))",
        )
    )


def compute_rolling_positive_rate(
    train: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the positive rate over each full rolling window in id order.

    The sorted rows are partitioned into blocks. Each block overlaps the rows just before it, so
    every window fits within one block and the blocks can be processed in parallel.
    """
    numbered, row_count = number_rows(train.select("id", "target"), ["id", "target"])
    window_size = _get_window_size(row_count)
    first_block = f"position DIV {block_rows}"
    last_block = f"(position + {window_size - 1}) DIV {block_rows}"
    window_spec = "PARTITION BY block ORDER BY position"
    return (
        numbered.select(
            "*",
            *aliased_columns(block=f"explode(sequence({first_block}, {last_block}))"),
        )
        .select(
            "*",
            *aliased_columns(
                running=f"sum(target) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                positives=f"running - lag(running, {window_size}, 0) OVER ({window_spec})"
            ),
        )
        .filter(f"block = {first_block} AND position >= {window_size - 1}")
        .select(
            "id",
            *aliased_columns(
                row_no="position + 1",
                span_rows=str(window_size),
                positive_rate=f"positives / {window_size}",
            ),
        )
    )


def compute_rolling_rate_range(train: DataFrame) -> DataFrame:
    """Return one row with the window size and the minimum and maximum rolling positive rate."""
    return compute_rolling_positive_rate(train).agg(
        *aliased_columns(
            span_rows="max(span_rows)",
            rolling_min="min(positive_rate)",
            rolling_max="max(positive_rate)",
        )
    )


def detect_id_batches(train: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Split id-ordered rows at change points in the positive rate, using binary segmentation.

    A segment is split where the chi-squared statistic of its two parts is highest, if that exceeds
    twice the log of the row count. Each pass searches all remaining candidate segments at once.
    """
    numbered, row_count = number_rows(train.select("id", "target"), ["id"])
    blocks = numbered.select("*", *aliased_columns(block=f"position DIV {block_rows}"))
    cumulative_df = materialize(
        with_running_totals(blocks, [], "block", "position", positives="target")
    )
    # Map each boundary's row offset to the number of positives before it.
    boundaries = {
        0: 0,
        row_count: cumulative_df.agg(F.max("positives")).first()[0] or 0,
    }
    new_boundaries = dict(boundaries)
    while new_boundaries and row_count:
        new_boundaries = _find_best_splits(cumulative_df, boundaries, new_boundaries)
        boundaries |= new_boundaries
    segments = with_value_range(cumulative_df, "position", list(boundaries))
    return segments.groupBy(*aliased_columns(batch_no=VALUE_RANGE)).agg(
        *aliased_columns(
            first_id="min(id)",
            last_id="max(id)",
            row_count="count(*)",
            positive_count="count_if(target = 1)",
            positive_rate="avg(target)",
        )
    )


def _find_best_splits(
    df: DataFrame, boundaries: dict[int, int], new_boundaries: dict[int, int]
) -> dict[int, int]:
    """Return the best significant split, if any, of each segment adjacent to a new boundary."""
    columns = (VALUE_RANGE, "start", "size", "before", "within")
    segments = [
        dict(
            zip(
                columns,
                (
                    index,
                    start,
                    stop - start,
                    boundaries[start],
                    boundaries[stop] - boundaries[start],
                ),
            )
        )
        for index, (start, stop) in enumerate(pairwise(sorted(boundaries)), start=1)
        if start in new_boundaries or stop in new_boundaries
    ]
    segments_df = create_dataframe(
        df.sparkSession, segments, ", ".join(f"{name} long" for name in columns)
    )
    # Multiply as decimals, since the products overflow 64 bits at a few billion rows.
    deviation = "double(1BD * (positives - before) * size - 1BD * within * head)"
    chi_squared = f"pow({deviation}, 2) / (double(head) * (size - head)) * size / within / (size - within)"
    best_splits = (
        lookup_join(
            with_value_range(df, "position", list(boundaries)),
            segments_df,
            [VALUE_RANGE],
        )
        .select("*", *aliased_columns(head="position + 1 - start"))
        .filter(
            f"least(head, size - head) >= {_get_window_size(max(boundaries))} AND within NOT IN (0, size)"
        )
        .groupBy(VALUE_RANGE)
        .agg(
            *aliased_columns(
                cut=f"min(struct(-({chi_squared}) AS lack, position + 1 AS border, positives))"
            )
        )
        .filter(-F.col("cut.lack") > 2 * math.log(max(boundaries)))
    )
    return dict(best_splits.select("cut.border", "cut.positives").collect())


def _get_window_size(row_count: int) -> int:
    return min(MAX_WINDOW_ROWS, max(MIN_WINDOW_ROWS, row_count // 100))
