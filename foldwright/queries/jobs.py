"""Queries that run a job in a fresh workspace and report its outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.errors import InvalidDataError
from foldwright.functions.sql import array
from foldwright.functions.values import nan_to_null
from foldwright.operators import blending, ledger
from foldwright.plans import audit, experiments, folds, reports, stage, submissions
from foldwright.queries.modelling import get_query_settings
from foldwright.runtime import create_dataframe, materialize
from foldwright.settings import FOLD_COUNT, TREE_MODELS, Settings
from foldwright.sources.schemas import TABLE_SCHEMAS
from foldwright.sources.tables import Tables
from foldwright.sources.workspace import Workspace
from foldwright.status import BLOCKED

logger = logging.getLogger(__name__)

_AUDIT_SCHEMA = """status string, train_count bigint, test_count bigint,
    numerical_features array<string>, categorical_features array<string>, positive_rate double,
    missing_feature_count bigint, missing_gap_count bigint, feature_duplicate_count bigint,
    conflict_group_count bigint, overlap_count bigint"""
_BASELINE_REPORT_SCHEMA = """status string, current_count bigint, best_experiment_id string, best_auc double,
    steadiest_experiment_id string, tree_gain double, ablation_gain double, hardest_fold int"""
_STAGE_SUMMARY_SCHEMA = """train_count bigint, test_count bigint, positive_rate double, duplicate_risk boolean,
    rolling_min double, rolling_max double, best_experiment_id string, submission_path string,
    submission_experiment_id string"""


def stage_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run audit, folds, the six baselines, submission and reports. Return one row per step."""
    workspace = Workspace.fresh(spark, "stage", get_query_settings(spark))
    steps = stage.run_stage(workspace, Tables(spark, folder).inputs())
    return create_dataframe(spark, steps, stage.STEP_SCHEMA)


def audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all audit artifacts and return summary metrics, or BLOCKED for invalid inputs."""
    workspace = Workspace.fresh(spark, "audit")
    try:
        summary = audit.run_audit(workspace, Tables(spark, folder).inputs())
    except InvalidDataError as error:
        audit.write_blocked_audit(workspace, error)
        return create_dataframe(spark, [{"status": BLOCKED}], _AUDIT_SCHEMA)
    duplicate_audit = summary["duplicate_audit"]
    metrics = {
        **summary,
        **summary["label_audit"],
        **summary["missing_audit"],
        "feature_duplicate_count": duplicate_audit["feature_duplicate_count"],
        "conflict_group_count": duplicate_audit["conflicting_label_group_count"],
        "overlap_count": duplicate_audit["train_test_overlap_without_id_count"],
    }
    return create_dataframe(spark, [metrics], _AUDIT_SCHEMA)


def make_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return five shuffled, stratified folds. Return no rows if a class is too small."""
    try:
        return folds.make_folds(
            Workspace.fresh(spark, "folds"), Tables(spark, folder).train
        )
    except InvalidDataError as error:
        logger.warning("no folds were made: %s", error)
        return create_dataframe(spark, [], TABLE_SCHEMAS["fold_assignments"])


def train_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Train ``gbt_native`` on the stored folds and save artifacts. Return no rows on failure."""
    workspace = _run_planned_experiments(
        Tables(spark, folder), [experiments.Experiment("gbt_native")]
    )
    completed_df = ledger.get_completed_runs(
        experiments.get_attempts_with_output_counts(workspace)
    )
    return ledger.with_refit_rounds(completed_df).selectExpr(
        "experiment_id",
        "status",
        "oof_count",
        "test_count",
        f"{array(f'fold_{fold}_auc' for fold in range(FOLD_COUNT))} AS fold_auc",
        "mean_fold_auc",
        "std_fold_auc",
        "full_oof_auc",
        "from_json(best_iterations, 'array<int>') AS best_iterations",
        "refit_rounds",
    )


def train_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Train the six baselines on the stored folds. Return one row per ledger entry."""
    workspace = _run_planned_experiments(Tables(spark, folder), experiments.BASELINES)
    reports.refresh_reports(workspace)
    return experiments.get_attempts_with_output_counts(workspace).select(
        "planned_experiment_id",
        "model",
        "feature_version",
        "status",
        "oof_count",
        "test_count",
        "full_oof_auc",
        "std_fold_auc",
    )


def restart_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery: interrupt the first baseline after two folds, restart it, then rerun it."""

    def interrupt_after_two_folds(fold: int) -> None:
        if fold == 1:
            raise InterruptedError("stopped on purpose after two fold models")

    def run_attempt(
        workspace: Workspace, *on_fold_saved: Callable[[int], None]
    ) -> None:
        tables = Tables(spark, folder)
        planned_experiments = experiments.BASELINES[:1]
        # This baseline uses no features, so skip reading the feature columns.
        train_df = tables.train.select("id", "target")
        test_df = tables.test.select("id")
        folds_df = tables["fold_assignments"]
        experiments.run_experiments(
            workspace, train_df, test_df, folds_df, planned_experiments, *on_fold_saved
        )

    workspace = Workspace.fresh(spark, "restart")
    run_attempt(
        replace(workspace, settings=Settings(concurrency=1)), interrupt_after_two_folds
    )
    run_attempt(workspace)
    run_attempt(workspace)
    return experiments.get_attempts_with_output_counts(workspace).selectExpr(
        "int(entry_no) AS attempt",
        "experiment_id",
        "status",
        "coalesce(oof_count, 0) AS oof_count",
        "coalesce(test_count, 0) AS test_count",
        "prediction_mean",
    )


def submit_best(spark: SparkSession, folder: str) -> DataFrame:
    """Submit the best completed run and return the submission, or no rows if validation fails."""
    tables = Tables(spark, folder)
    workspace = Workspace.fresh(spark, "submission")
    spec = submissions.SubmissionSpec(tables.test, tables.template, tables.roles)
    predictions_df = tables["test_predictions"]
    runs_df = tables["experiment_ledger"]
    try:
        submission = submissions.submit_best(workspace, predictions_df, spec, runs_df)
    except InvalidDataError as error:
        logger.warning("no submission was made: %s", error)
        return spec.read(None)
    return spec.read(workspace / submission["submission_file"])


def submit_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """Submit valid prediction files and mark the rest as blocked. Return one row per file."""
    tables = Tables(spark, folder)
    workspace = Workspace.fresh(spark, "submissions")
    spec = submissions.SubmissionSpec(tables.test, tables.template, tables.roles)
    predictions_df = tables["test_predictions"]
    runs_df = tables["experiment_ledger"]
    return submissions.submit_files(workspace, predictions_df, spec, runs_df).select(
        "file_name",
        "experiment_id",
        "status",
        "model",
        "feature_version",
        "oof_auc",
        "fold_version",
        "random_state",
        "prediction_min",
        "prediction_max",
        "prediction_mean",
        "row_count",
    )


def tree_blend_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Average the predictions of each tree model's best current run per template id.

    The blend is submitted only if no predictions are missing.
    """
    tables = Tables(spark, folder)
    template_df = tables.template
    runs_df = tables["experiment_ledger"]
    best_runs = ledger.get_best_current_runs(runs_df, TREE_MODELS)
    blend_df = materialize(
        blending.blend_predictions(
            tables["test_predictions"], template_df, best_runs, TREE_MODELS
        )
    )
    spec = submissions.SubmissionSpec(template_df, template_df, tables.roles)
    predictions_df = blend_df.withColumn("file_name", F.lit("tree_blend"))
    try:
        submissions.submit_file(
            Workspace.fresh(spark, "blend"), predictions_df, "tree_blend", spec, runs_df
        )
    except InvalidDataError as error:
        logger.warning("the blend was not submitted: %s", error)
    return blend_df.withColumnRenamed("prediction", tables.target_column)


def baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the baseline report and return its summary as a single row."""
    tables = Tables(spark, folder)
    workspace = Workspace.fresh(spark, "report")
    runs_df = tables.or_empty("experiment_ledger")
    oof_df = tables.or_empty("oof_predictions")
    return create_dataframe(
        spark,
        [reports.write_baseline_report(workspace, runs_df, oof_df)],
        _BASELINE_REPORT_SCHEMA,
    )


def stage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stage summary and return it as a single row."""
    tables = Tables(spark, folder)
    summary = reports.write_stage_summary(
        Workspace.fresh(spark, "summary"),
        reports.compute_data_stats(tables.train, tables.test),
        tables.or_empty("experiment_ledger"),
        tables.or_empty("artifact_documents"),
    )
    return create_dataframe(spark, [summary], _STAGE_SUMMARY_SCHEMA)


def ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append incoming records to a ledger copy, save rejected records, and return the copy."""
    tables = Tables(spark, folder)
    workspace = Workspace.fresh(spark, "ledger")
    workspace.ledger.start_from(tables.with_all_columns("experiment_ledger"))
    rejected_df = workspace.ledger.append_arrivals(
        tables.with_all_columns("ledger_arrivals")
    )
    (workspace / "experiments/refused_arrivals").store(rejected_df)
    return workspace.ledger.read().selectExpr(
        "experiment_id",
        "entry_no",
        "arrival_no",
        "worker_pool",
        "logged_at",
        "status",
        f"{nan_to_null('full_oof_auc')} AS full_oof_auc",
        "error_text",
    )


def _run_planned_experiments(
    tables: Tables, planned_experiments: Sequence[experiments.Experiment]
) -> Workspace:
    workspace = Workspace.fresh(
        tables.spark, "experiments", get_query_settings(tables.spark)
    )
    folds_df = tables["fold_assignments"]
    experiments.run_experiments(
        workspace, tables.train, tables.test, folds_df, planned_experiments
    )
    return workspace
