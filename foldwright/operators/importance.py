"""Normalize and aggregate feature importances across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldwright.functions.sql import aliased_columns
from foldwright.functions.values import is_finite
from foldwright.operators.joins import lookup_join
from foldwright.operators.ledger import get_completed_runs


def importance_by_model(importances: DataFrame, ledger: DataFrame) -> DataFrame:
    """Summarize normalized importances of completed runs by model, feature version and feature.

    Learners report counts, percentages or fractions, so each fold is normalized by its own sum.
    """
    fold_keys = ["experiment_id", "fold"]
    valid_df = importances.filter(
        f"{is_finite('importance')} AND importance >= 0"
    ).distinct()
    runs = get_completed_runs(ledger).select(
        "experiment_id", "model", "feature_version"
    )
    fold_totals = (
        valid_df.groupBy(*fold_keys)
        .agg(*aliased_columns(total="sum(importance)"))
        .filter("total > 0")
    )
    return (
        lookup_join(valid_df, fold_totals.join(runs, "experiment_id"), fold_keys)
        .groupBy("model", "feature_version", "feature")
        .agg(
            *aliased_columns(
                run_count="count(DISTINCT experiment_id)",
                fold_count="count(*)",
                mean_share="avg(importance / total)",
                min_share="min(importance / total)",
                max_share="max(importance / total)",
            )
        )
    )
