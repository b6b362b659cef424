"""Grouped cross-validation that keeps exact and near duplicates in one fold to prevent leakage."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.errors import InvalidDataError
from foldwright.functions.sql import array, aliased_columns, without_whole_stage_codegen
from foldwright.functions.values import is_missing, value_or_null
from foldwright.operators.components import union_find
from foldwright.operators.groups import (
    salted_join,
    with_group_totals,
    filter_duplicate_keys,
)
from foldwright.operators.layout import get_feature_fields
from foldwright.operators.ordering import number_rows
from foldwright.settings import FOLD_COUNT, SEED
from foldwright.sources.staging import Staging

_CLASS_COUNTS = ("negatives", "positives")


def find_near_duplicate_groups(train: DataFrame) -> DataFrame:
    """Return ``id``, ``target`` and ``group_id``, the minimum id in the row's connected component.

    Rows are connected if they differ in at most one feature. Such rows match once that feature is
    excluded, so each row gets a 128-bit leave-one-out hash per feature and is linked only to the
    first row with the same hash. This avoids pairwise comparisons.
    """
    with Staging(train.sparkSession) as staging:
        candidates = staging.store(
            filter_duplicate_keys(_compute_leave_one_out_hashes(train), "high", "id")
        )
        edges = with_group_totals(
            candidates, ["high", "low"], "id", first=("min", "id")
        )
        roots = union_find(edges.select("id", "first"), staging).withColumnRenamed(
            "node", "id"
        )
        joined = train.select("id", "target").join(roots, "id", "left")
        return staging.result(
            joined.select(
                "id", "target", *aliased_columns(group_id="coalesce(root, id)")
            )
        )


def grouped_folds(
    grouped_df: DataFrame, fold_count: int = FOLD_COUNT, seed: int = SEED
) -> DataFrame:
    """Assign each ``group_id`` to a single ``fold`` and add its ``group_size``.

    Multi-row groups are assigned round-robin in size order. Singletons then fill each fold up to
    its share of their class. Ties are broken by a seeded hash.
    """
    counts = aliased_columns(
        negatives="count_if(target = 0)", positives="count_if(target = 1)"
    )
    groups = grouped_df.groupBy("group_id").agg(
        *counts, *aliased_columns(group_size="count(*)")
    )
    # Sort mixed-class groups between the single-class ones so each class's groups are contiguous.
    class_order = F.expr("sign(positives) - sign(negatives)")
    size_order = F.expr("if(positives = 0, group_size, -group_size)")
    sort_keys = [
        class_order,
        size_order,
        F.xxhash64(F.lit(seed), "group_id"),
        "group_id",
    ]
    groups, _ = number_rows(groups, sort_keys)

    start, stop = _get_round_robin_bounds(groups, fold_count)
    is_round_robin = f"position >= {start} AND position < {stop}"
    round_robin_fold = aliased_columns(
        fold=f"if({is_round_robin}, position % {fold_count}, NULL)"
    )
    counts_by_fold = {
        row[0]: row[1:]
        for row in groups.groupBy(*round_robin_fold).sum(*_CLASS_COUNTS).collect()
    }
    singleton_exprs = []
    for target, offset in enumerate((0, stop)):
        *fold_sizes, singleton_count = (
            counts_by_fold.get(fold, (0, 0))[target]
            for fold in (*range(fold_count), None)
        )
        ends = accumulate(_allocate_extra_rows(fold_sizes, singleton_count))
        singleton_exprs.append(
            " + ".join(f"int(position >= {offset + end})" for end in ends)
        )
    fold_expr = f"int(if({is_round_robin}, position % {fold_count}, if(positives = 0, {', '.join(singleton_exprs)})))"
    assignments = groups.select(
        "group_id", "group_size", *aliased_columns(fold=fold_expr)
    )
    return salted_join(grouped_df, assignments, ["group_id"], "id").select(
        "id", "fold", "target", "group_id", "group_size"
    )


def with_leakage_flag(folds: DataFrame) -> DataFrame:
    """Add ``leaked``: whether the row's ``group_id`` also occurs in another fold."""
    fold_bounds = {"_low": ("min", "fold"), "_high": ("max", "fold")}
    bounds_df = with_group_totals(folds, ["group_id"], "id", **fold_bounds)
    return bounds_df.withColumn("leaked", F.expr("_low < _high")).drop("_low", "_high")


def _compute_leave_one_out_hashes(train: DataFrame) -> DataFrame:
    """For each ``id`` and feature, hash the other features into ``high`` and ``low`` halves."""

    def cell_hashes_expr(seed: int) -> str:
        hashes = (
            f"xxhash64({seed}, {index}, {is_missing(field)}, {value_or_null(field)})"
            for index, field in enumerate(get_feature_fields(train))
        )
        return without_whole_stage_codegen(array(hashes))

    row_hash_expr = "aggregate({}, 0L, (whole, cell) -> whole ^ cell)".format
    # Use an outer explode: an inner one makes Spark rehash every cell to check for an empty array.
    return (
        train.select(
            "id", *aliased_columns(highs=cell_hashes_expr(0), lows=cell_hashes_expr(1))
        )
        .select(
            "*",
            *aliased_columns(high=row_hash_expr("highs"), low=row_hash_expr("lows")),
        )
        .select("*", F.posexplode_outer("highs").alias("place", "cell"))
        .select("id", *aliased_columns(high="high ^ cell", low="low ^ lows[place]"))
    )


def _get_round_robin_bounds(groups: DataFrame, fold_count: int) -> tuple[int, int]:
    """Return a position range covering all multi-row groups and a group of each class per fold."""
    negative_groups, positive_groups, total, first, last = groups.selectExpr(
        *(f"count_if({name} > 0)" for name in _CLASS_COUNTS),
        "count(*)",
        "coalesce(min(if(group_size > 1, position, NULL)), count(*))",
        "coalesce(max(if(group_size > 1, position, NULL)), 0)",
    ).first()
    if min(negative_groups, positive_groups) < fold_count:
        raise InvalidDataError(f"{fold_count} folds need as many groups of each class")
    return min(first, negative_groups - fold_count), max(
        last + 1, total - positive_groups + fold_count
    )


def _allocate_extra_rows(fold_sizes: Sequence[int], extra_rows: int) -> list[int]:
    """Return the number of extra rows per fold that makes fold sizes as even as possible."""
    allocations = [0] * len(fold_sizes)
    pending = sorted(range(len(fold_sizes)), key=fold_sizes.__getitem__)
    while pending:
        target_size = (extra_rows + sum(fold_sizes[fold] for fold in pending)) // len(
            pending
        )
        largest_fold = pending.pop()
        allocations[largest_fold] = max(target_size - fold_sizes[largest_fold], 0)
        extra_rows -= allocations[largest_fold]
    return allocations
