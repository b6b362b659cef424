"""Assign stratified folds and validate fold tables before training.

A fold table has the columns ``id``, ``fold`` and ``target``.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.errors import InvalidDataError
from foldwright.functions.sql import aliased_columns
from foldwright.operators.checks import (
    count_violations,
    require_columns,
    require_passed,
    aggregate_by_id,
)
from foldwright.operators.ordering import number_rows
from foldwright.settings import FOLD_COUNT, SEED

FOLD_COLUMNS = ("id", "fold", "target")


def assign_shuffled_folds(
    train: DataFrame, fold_count: int = FOLD_COUNT, seed: int = SEED
) -> DataFrame:
    """Assign rows to folds round-robin, ordered by class and then by a seeded hash of the id.

    Fold sizes differ by at most 1, per class and in total. The result depends only on the ids,
    labels and seed, not on partitioning or row order.
    """
    sort_keys = ["target", F.xxhash64(F.lit(seed), "id"), "id"]
    numbered_rows, _ = number_rows(train.select("id", "target"), sort_keys)
    return numbered_rows.selectExpr(
        "id", f"int(position % {fold_count}) AS fold", "target"
    )


def assign_ordered_folds(train: DataFrame, fold_count: int = FOLD_COUNT) -> DataFrame:
    """Assign folds by splitting each class into contiguous id ranges.

    Range sizes match a round-robin assignment that starts with the class of the smallest id.
    """
    numbered_rows, _ = number_rows(train.select("id", "target"), ["target", "id"])
    class_stats = numbered_rows.groupBy("target").agg(
        *aliased_columns(first_id="min(id)", start="min(position)", size="count(*)")
    )
    fold_expr, assigned_count = "NULL", 0
    for stats in sorted(class_stats.collect(), key=lambda stats: stats.first_id):
        fold_sizes = [
            len(range((fold - assigned_count) % fold_count, stats.size, fold_count))
            for fold in range(fold_count)
        ]
        class_fold_expr = " + ".join(
            f"int(position >= {stats.start + end})" for end in accumulate(fold_sizes)
        )
        fold_expr = f"if(target = {stats.target}, {class_fold_expr}, {fold_expr})"
        assigned_count += stats.size
    return numbered_rows.selectExpr("id", f"int({fold_expr}) AS fold", "target")


def require_enough_rows(train: DataFrame, fold_count: int = FOLD_COUNT) -> None:
    """Raise ``InvalidDataError`` if either class has too few rows to appear in every fold."""
    class_counts = train.selectExpr(
        "count_if(target = 0)", "count_if(target = 1)"
    ).first()
    if min(class_counts) < fold_count:
        raise InvalidDataError(
            f"{fold_count} folds need as many rows of each class, not {tuple(class_counts)}"
        )


def with_folds(train: DataFrame, folds: DataFrame) -> DataFrame:
    """Join each train row to its ``fold``, dropping rows without a fold assignment."""
    return train.join(folds.select("id", "fold"), "id")


def summarize_fold_balance(folds: DataFrame) -> DataFrame:
    """Return the row count and class balance of each fold."""
    return folds.groupBy("fold").agg(
        *aliased_columns(
            row_count="count(*)",
            positive_count="count_if(target = 1)",
            negative_count="count(*) - count_if(target = 1)",
            positive_rate="count_if(target = 1) / count(*)",
        )
    )


def check_fold_files(
    fold_files: DataFrame, train: DataFrame, fold_count: int = FOLD_COUNT
) -> DataFrame:
    """Validate each ``fold_version`` against the train table and count its violations."""
    in_range = f"fold >= 0 AND fold < {fold_count}"

    def fold_bitmask(target: int) -> str:
        return f"bit_or(if({in_range} AND target = {target}, shiftleft(1L, fold), 0L))"

    per_id = aggregate_by_id(
        fold_files,
        "fold_version",
        train.selectExpr("id", "target AS label"),
        misplaced=f"count(*) - count_if({in_range})",
        by_target="array(count_if(target = 0), count_if(target = 1))",
        negative_folds=fold_bitmask(0),
        positive_folds=fold_bitmask(1),
    )
    return count_violations(
        per_id,
        "fold_version",
        train,
        bad_fold_rows="sum(misplaced)",
        target_mismatch_rows="sum(if(known, size - by_target[label], 0))",
        weak_folds=f"{fold_count} - bit_count(bit_or(negative_folds) & bit_or(positive_folds))",
    ).drop("expected_count")


def require_valid_folds(
    folds: DataFrame, train: DataFrame, fold_count: int = FOLD_COUNT
) -> None:
    """Raise unless the fold table is valid and has each train row once, with its current label."""
    require_columns(folds, FOLD_COLUMNS, "the fold table")
    versioned_folds = folds.selectExpr("'stored' AS fold_version", *FOLD_COLUMNS)
    require_passed(
        check_fold_files(versioned_folds, train, fold_count), "the fold table"
    )


def compare_fold_files(fold_files: DataFrame, stored_folds: DataFrame) -> DataFrame:
    """Count matched and unmatched rows between each ``fold_version`` and the stored folds."""
    counts = (
        fold_files.groupBy("fold_version", *FOLD_COLUMNS)
        .agg(*aliased_columns(size="count(*)"))
        .join(
            stored_folds.selectExpr(*FOLD_COLUMNS, "true AS stored"),
            list(FOLD_COLUMNS),
            "left",
        )
        .groupBy("fold_version")
        .agg(*aliased_columns(shared_count="count(stored)", size="sum(size)"))
    )
    return counts.withColumn(
        "stored_count", stored_folds.agg(F.count("*")).scalar()
    ).selectExpr(
        "fold_version",
        "shared_count",
        "size - shared_count AS archived_only_count",
        "stored_count - shared_count AS stored_only_count",
        "size = shared_count AND stored_count = shared_count AS identical",
    )
