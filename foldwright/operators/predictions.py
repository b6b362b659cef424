"""Metrics and validation checks for the stored predictions of any number of runs.

Out-of-fold predictions have ``experiment_id``, ``id``, ``fold``, ``target`` and ``prediction``.
Test predictions have ``file_name``, ``id`` and ``prediction``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import array, aliased_columns
from foldwright.functions.values import is_finite, is_probability
from foldwright.operators.auc import (
    SCORE_PARTITION_COLUMNS,
    auc_from_levels,
    roc_auc,
    aggregate_score_levels,
    with_score_partitions,
)
from foldwright.operators.checks import (
    count_violations,
    require_columns,
    aggregate_by_id,
)
from foldwright.runtime import repartition_by_keys, estimate_num_partitions
from foldwright.settings import FOLD_COUNT

# A run's test prediction file is named with its experiment id plus this suffix.
TEST_FILE_ENDING = "_test.csv"
EXPERIMENT_ID_EXPR = (
    r"regexp_replace(regexp_replace(file_name, r'\.csv\z', ''), r'_test\z', '')"
)

_IS_VALID_PREDICTION = is_probability("prediction")
_INVALID_VALUE_COUNTS = {
    "non_finite": f"count_if(NOT {is_finite('prediction')})",
    "out_of_range": f"count_if({is_finite('prediction')} AND NOT {_IS_VALID_PREDICTION})",
}
_INVALID_VALUE_TOTALS = {
    "non_finite_rows": "sum(non_finite)",
    "out_of_range_rows": "sum(out_of_range)",
}


def usable(oof: DataFrame, fold_count: int = FOLD_COUNT) -> DataFrame:
    """Filter to out-of-fold rows with a valid fold, a binary target and a valid probability."""
    return oof.filter(
        f"fold >= 0 AND fold < {fold_count} AND target IN (0, 1) AND {_IS_VALID_PREDICTION}"
    )


def auc_by_fold(oof: DataFrame, fold_count: int = FOLD_COUNT) -> DataFrame:
    """Compute the exact AUC per run and fold."""
    keys = ["experiment_id", "fold"]
    scores = roc_auc(usable(oof, fold_count), keys)
    return scores.select(*keys, "positive_count", "negative_count", "auc")


def auc_by_scope(predictions: DataFrame, run_cols: Sequence[str]) -> DataFrame:
    """Compute per-fold and overall AUC, grouped by ``run_cols``. Overall rows have a null fold.

    Rows are duplicated for the two scopes only after the shuffle.
    """
    keys = [*run_cols, "fold"]
    num_partitions = estimate_num_partitions(2 * predictions.count())
    partitioned_df = repartition_by_keys(
        with_score_partitions(predictions, num_partitions),
        num_partitions,
        *run_cols,
        *SCORE_PARTITION_COLUMNS,
    )
    levels = aggregate_score_levels(partitioned_df, keys).withColumn(
        "fold", F.expr("explode(array(fold, NULL))")
    )
    return auc_from_levels(levels, keys, num_partitions)


def summarize_auc(oof: DataFrame, fold_count: int = FOLD_COUNT) -> DataFrame:
    """Compute each run's overall AUC and the mean and population stddev of its fold AUCs."""
    overall_filter = "FILTER (WHERE fold IS NULL)"
    fold_auc = "if(fold IS NULL, NULL, auc)"
    return (
        auc_by_scope(usable(oof, fold_count), ["experiment_id"])
        .groupBy("experiment_id")
        .agg(
            *aliased_columns(
                row_count=f"max(row_count) {overall_filter}",
                full_oof_auc=f"max(auc) {overall_filter}",
                scored_folds=f"int(count({fold_auc}))",
                mean_fold_auc=f"avg({fold_auc})",
                std_fold_auc=f"stddev_pop({fold_auc})",
            )
        )
    )


def check_oof_predictions(
    oof: DataFrame, train: DataFrame, folds: DataFrame, fold_count: int = FOLD_COUNT
) -> DataFrame:
    """Check for exactly one valid prediction per train row, and count violations per run."""
    counts_by_id = aggregate_by_id(
        oof,
        "experiment_id",
        train.selectExpr("id", "target AS label"),
        **_INVALID_VALUE_COUNTS,
        by_target=array(f"count_if(target = {target})" for target in (0, 1)),
        by_fold=array(f"count_if(fold = {fold})" for fold in range(fold_count)),
    )
    return count_violations(
        counts_by_id.join(folds.select("id", "fold"), "id", "left"),
        "experiment_id",
        train,
        **_INVALID_VALUE_TOTALS,
        target_mismatch_rows="sum(if(known, size - by_target[label], 0))",
        fold_mismatch_rows="sum(if(fold IS NULL, 0, size - by_fold[fold]))",
    ).drop("expected_count")


def check_prediction_files(test_predictions: DataFrame, test: DataFrame) -> DataFrame:
    """Check for exactly one valid probability per test row, and count violations per file."""
    require_columns(
        test_predictions, ["file_name", "id", "prediction"], "the test predictions"
    )
    counts_by_id = aggregate_by_id(
        test_predictions, "file_name", test.select("id"), **_INVALID_VALUE_COUNTS
    )
    return count_violations(counts_by_id, "file_name", test, **_INVALID_VALUE_TOTALS)


def prediction_summary(oof: DataFrame, test_predictions: DataFrame) -> DataFrame:
    """Compute the count, min, max and mean of each run's valid out-of-fold and test predictions."""
    valid_expr = f"if({_IS_VALID_PREDICTION}, prediction, NULL)"
    partial_aggs = aliased_columns(
        size=f"count({valid_expr})",
        low=f"min({valid_expr})",
        high=f"max({valid_expr})",
        mass=f"sum({valid_expr})",
    )
    oof_stats = (
        oof.groupBy("experiment_id").agg(*partial_aggs).selectExpr("*", "'oof' AS side")
    )
    test_stats = (
        test_predictions.groupBy("file_name")
        .agg(*partial_aggs)
        .select("*", *aliased_columns(experiment_id=EXPERIMENT_ID_EXPR, side="'test'"))
        .drop("file_name")
    )
    agg_exprs = {}
    for side in ("oof", "test"):
        side_filter = f"FILTER (WHERE side = '{side}')"
        agg_exprs |= {
            f"{side}_count": f"coalesce(sum(size) {side_filter}, 0)",
            f"{side}_min": f"min(low) {side_filter}",
            f"{side}_max": f"max(high) {side_filter}",
            f"{side}_mean": f"try_divide(sum(mass) {side_filter}, sum(size) {side_filter})",
        }
    return (
        oof_stats.unionByName(test_stats)
        .groupBy("experiment_id")
        .agg(*aliased_columns(**agg_exprs))
    )
