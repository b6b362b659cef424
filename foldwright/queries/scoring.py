"""Queries that evaluate, validate and compare the stored predictions of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators import blending, ledger, predictions, segments, significance
from foldwright.operators.auc import approximate_auc
from foldwright.plans.reports import write_correlation
from foldwright.runtime import create_dataframe
from foldwright.settings import PREDICTIVE_MODELS, TREE_MODELS
from foldwright.sources.tables import Tables
from foldwright.sources.workspace import Workspace


def auc_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact AUC for each run and fold."""
    return predictions.auc_by_fold(Tables(spark, folder)["oof_predictions"])


def auc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's exact overall AUC and the mean and standard deviation of its fold AUCs."""
    return predictions.summarize_auc(Tables(spark, folder)["oof_predictions"])


def approx_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each run's AUC to within 0.002, shuffling far less data than exact AUC."""
    valid_df = predictions.usable(Tables(spark, folder)["oof_predictions"])
    return approximate_auc(valid_df, ["experiment_id"], tolerance=0.002)


def oof_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each run predicts every train row once, with the current labels and folds."""
    tables = Tables(spark, folder)
    oof_df = tables["oof_predictions"]
    folds_df = tables["fold_assignments"]
    return predictions.check_oof_predictions(oof_df, tables.train, folds_df)


def prediction_file_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return validation results for each test prediction file."""
    tables = Tables(spark, folder)
    return predictions.check_prediction_files(tables["test_predictions"], tables.test)


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the range and mean of each run's out-of-fold and test predictions."""
    tables = Tables(spark, folder)
    return predictions.prediction_summary(
        tables["oof_predictions"], tables["test_predictions"]
    )


def oof_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot out-of-fold predictions from each model family's best current run to one row per id."""
    return _pivot_oof_predictions(Tables(spark, folder), PREDICTIVE_MODELS)


def oof_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return prediction correlations between the model families' best current runs."""
    tables = Tables(spark, folder)
    workspace = Workspace.fresh(spark, "correlation")
    correlations = write_correlation(
        workspace, tables["experiment_ledger"], tables["oof_predictions"]
    )
    return create_dataframe(spark, correlations, blending.CORRELATION_SCHEMA)


def tree_blend_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute AUC for each tree model's best current run and their mean blend, on shared rows."""
    tables = Tables(spark, folder)
    return blending.blend_auc(
        _pivot_oof_predictions(tables, TREE_MODELS), tables.train, TREE_MODELS
    )


def auc_by_missing_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's AUC per combination of missing features."""
    tables = Tables(spark, folder)
    return segments.auc_by_missing_pattern(tables["oof_predictions"], tables.train)


def auc_by_id_block(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's AUC in ten blocks ordered by id to detect batch effects."""
    tables = Tables(spark, folder)
    return segments.auc_by_id_block(tables["oof_predictions"], tables.train)


def auc_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each current run's AUC per category of every string feature."""
    tables = Tables(spark, folder)
    oof_df = segments.bucket_predictions(tables["oof_predictions"])
    current_oof_df = ledger.filter_to_current_runs(oof_df, tables["experiment_ledger"])
    return segments.auc_by_category(current_oof_df, tables.train)


def duplicate_optimism(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run's AUC on rows with and without a duplicate in another fold."""
    tables = Tables(spark, folder)
    return segments.auc_by_leakage(tables["oof_predictions"], tables.folded)


def auc_gain_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test the statistical significance of the AUC difference for each pair of current runs."""
    tables = Tables(spark, folder)
    current_oof_df = ledger.filter_to_current_runs(
        tables["oof_predictions"], tables["experiment_ledger"]
    )
    return significance.auc_gain_significance(current_oof_df, tables.train)


def _pivot_oof_predictions(tables: Tables, model_names: tuple[str, ...]) -> DataFrame:
    best_runs = ledger.get_best_current_runs(tables["experiment_ledger"], model_names)
    return blending.pivot_oof_predictions(
        tables["oof_predictions"], best_runs, model_names
    )
