"""Detect duplicates: rows with identical feature values, treating null and NaN as equal.

Rows are grouped by feature values rather than by a hash, so collisions cannot merge distinct
rows. Large duplicate groups, such as all-blank records, are partially aggregated before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldwright.functions.sql import array, aliased_columns
from foldwright.functions.values import feature_struct, signature
from foldwright.operators.joins import lookup_join
from foldwright.operators.layout import union_train_test, get_feature_fields
from foldwright.settings import FOLD_COUNT


def duplicate_summary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row counting exact and feature duplicates, label conflicts and test overlap.

    Duplicate counts exclude the first row of each group. Overlap is the number of distinct
    tuples shared by train and test, reported both with and without the id.
    """
    per_id = (
        _select_feature_tuples(union_train_test(train, test), "side", "id", "target")
        .groupBy("features", "id")
        .agg(
            *aliased_columns(
                positives="count_if(target = 1)",
                negatives="count_if(target = 0)",
                in_test="bool_or(side = 'test')",
            )
        )
    )
    per_tuple = per_id.groupBy("features").agg(
        *aliased_columns(
            size="sum(positives + negatives)",
            conflicting="sum(positives) > 0 AND sum(negatives) > 0",
            repeats="sum(greatest(positives - 1, 0) + greatest(negatives - 1, 0))",
            shared_ids="count_if(in_test AND positives + negatives > 0)",
            in_test="bool_or(in_test)",
        )
    )
    return per_tuple.agg(
        *aliased_columns(
            exact_duplicate_count="coalesce(sum(repeats), 0)",
            feature_duplicate_count="coalesce(sum(greatest(size - 1, 0)), 0)",
            duplicate_group_count="count_if(size > 1)",
            conflicting_label_group_count="count_if(conflicting)",
            train_test_exact_overlap_count="coalesce(sum(shared_ids), 0)",
            train_test_overlap_without_id_count="count_if(in_test AND size > 0)",
        )
    )


def has_duplicates(train: DataFrame) -> bool:
    """Return whether any two rows have identical feature values."""
    return (
        not _select_feature_tuples(train)
        .groupBy("features")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def duplicate_groups(train: DataFrame) -> DataFrame:
    """Return every row in a duplicate group, with the group's minimum id, size and label stats."""
    rows = _select_feature_tuples(train, "id", "target")
    groups = rows.groupBy("features").agg(
        *aliased_columns(
            group_id="min(id)",
            group_size="count(*)",
            positive_count="count_if(target = 1)",
            conflicting="min(target) != max(target)",
        )
    )
    duplicate_rows = lookup_join(rows, groups.filter("group_size > 1"), ["features"])
    return duplicate_rows.drop("features", "target")


def compute_row_hashes(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute a 64-bit hash of each row's features that is stable across tables and runs."""
    return union_train_test(train, test).select(
        "side", "id", *aliased_columns(signature=signature(get_feature_fields(train)))
    )


def find_train_test_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the test rows that have duplicates in train, with those duplicates' label counts."""
    rows = _select_feature_tuples(union_train_test(train, test), "side", "id", "target")
    train_stats = {
        "train_count": "count_if(side = 'train')",
        "positive_count": "count_if(target = 1)",
        "first_train_id": "min(if(side = 'train', id, NULL))",
    }
    groups = rows.groupBy("features").agg(
        *aliased_columns(**train_stats, in_test="bool_or(side = 'test')")
    )
    return (
        lookup_join(rows, groups.filter("in_test AND train_count > 0"), ["features"])
        .groupBy("id", *train_stats)
        .agg(
            *aliased_columns(
                same_id="bool_or(side = 'train')", is_test="bool_or(side = 'test')"
            )
        )
        .filter("is_test")
        .drop("is_test")
    )


def summarize_fold_leakage(
    train_with_folds: DataFrame, fold_count: int = FOLD_COUNT
) -> DataFrame:
    """Count each fold's held-out rows that have a duplicate in another fold.

    ``conflicting_count`` counts the rows where such a duplicate has the opposite label.
    """
    per_fold = array(
        f"""struct({fold} AS fold, count_if(fold = {fold} AND target = 1) AS positives,
            count_if(fold = {fold} AND target = 0) AS negatives)"""
        for fold in range(fold_count)
    )
    group_fold_counts = (
        _select_feature_tuples(train_with_folds, "fold", "target")
        .groupBy("features")
        .agg(
            *aliased_columns(
                all_positives="count_if(target = 1)",
                all_negatives="count_if(target = 0)",
                per_fold=per_fold,
            )
        )
        .selectExpr("all_positives", "all_negatives", "inline(per_fold)")
        .filter("positives + negatives > 0")
    )
    row_count = "(positives + negatives)"
    totals = group_fold_counts.groupBy("fold").agg(
        *aliased_columns(
            row_count=f"sum({row_count})",
            leaked_count=f"sum(if(all_positives + all_negatives > {row_count}, {row_count}, 0))",
            conflicting_count="""sum(if(all_negatives > negatives, positives, 0)
                + if(all_positives > positives, negatives, 0))""",
        )
    )
    return totals.select("*", *aliased_columns(leaked_rate="leaked_count / row_count"))


def flag_leaked_rows(train_with_folds: DataFrame) -> DataFrame:
    """Return each id with a ``leaked`` flag, true if its row has a duplicate in another fold."""
    rows = _select_feature_tuples(train_with_folds, "id", "fold")
    cross_fold_groups = (
        rows.groupBy("features")
        .agg(*aliased_columns(leaked="min(fold) != max(fold)"))
        .filter("leaked")
    )
    flagged = lookup_join(rows, cross_fold_groups, ["features"], how="left")
    return flagged.select("id", *aliased_columns(leaked="leaked IS NOT NULL"))


def _select_feature_tuples(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(
        *keep, *aliased_columns(features=feature_struct(get_feature_fields(df)))
    )
