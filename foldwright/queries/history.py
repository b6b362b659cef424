"""Queries over run history: the ledger, feature importances and submission metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators import documents, importance, ledger
from foldwright.sources.tables import Tables


def ledger_latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the current runs, one per model and feature version."""
    return ledger.rank_current_runs(Tables(spark, folder)["experiment_ledger"])


def ledger_best_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's all-time best run with its best current run."""
    return ledger.get_best_runs_per_model(Tables(spark, folder)["experiment_ledger"])


def ledger_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 20 unresolved failures and the latest 20 resolved by a completed run."""
    return ledger.get_recent_failures(Tables(spark, folder)["experiment_ledger"]).drop(
        "age"
    )


def fold_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean AUC per fold across current predictive runs and flag the lowest-scoring fold."""
    return ledger.compute_fold_difficulty(Tables(spark, folder)["experiment_ledger"])


def ledger_score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each run's logged AUC with the AUC recomputed from its stored predictions."""
    tables = Tables(spark, folder)
    return ledger.reconcile_scores(
        tables["experiment_ledger"], tables["oof_predictions"]
    )


def refit_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each completed run's refit tree count and whether it hit the iteration limit."""
    completed_df = ledger.get_completed_runs(Tables(spark, folder)["experiment_ledger"])
    return ledger.with_refit_rounds(completed_df).select(
        "experiment_id", "model", "fold_count", "refit_rounds", "iteration_limited"
    )


def importance_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize and aggregate the saved feature importances of all completed runs."""
    tables = Tables(spark, folder)
    return importance.importance_by_model(
        tables["run_importances"], tables["experiment_ledger"]
    )


def read_submission_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all submission metadata documents into a typed table and flag the latest one."""
    parsed_df = documents.submission_documents(
        Tables(spark, folder)["artifact_documents"]
    )
    flagged_df = documents.with_latest_flag(parsed_df)
    return flagged_df.drop("fold_version", "random_state", "submission_file")
