"""Queries for cross-validation diagnostics and model stacking."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.errors import InvalidDataError
from foldwright.operators import ledger
from foldwright.operators.layout import union_train_test
from foldwright.plans import folds, studies, submissions
from foldwright.plans.stacking import BASE_MODELS, Stack
from foldwright.runtime import create_dataframe, materialize
from foldwright.sources.tables import Tables
from foldwright.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_GROUPED_FOLDS_SCHEMA = (
    "id bigint, fold int, target int, group_id bigint, group_size bigint"
)
_SPLIT_PREDICTIONS_SCHEMA = "side string, id bigint, fold int, prediction double"
_SCHEME_COMPARISON_SCHEMA = """scheme string, id bigint, fold int, target int, leaked boolean, prediction double,
    oof_auc double, optimism double"""


def grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save five folds grouped by near-duplicates. Return no rows if a class has too few groups."""
    train_df = Tables(spark, data_dir).train
    workspace = Workspace.fresh(spark, "folds")
    try:
        return folds.make_grouped_folds(workspace, train_df)
    except InvalidDataError as error:
        return _empty_result_on_error(spark, error, _GROUPED_FOLDS_SCHEMA)


def grouped_cv_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's out-of-fold predictions for stratified and grouped folds."""
    train_df = Tables(spark, data_dir).train
    workspace = Workspace.fresh(spark, "study")
    try:
        return studies.compare_fold_schemes(workspace, train_df, "logistic")
    except InvalidDataError as error:
        return _empty_result_on_error(spark, error, _SCHEME_COMPARISON_SCHEMA)


def adversarial_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train and test row's out-of-fold probability of belonging to the test set."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, "study")
    try:
        return studies.adversarial_validation(workspace, tables.train, tables.test)
    except InvalidDataError as error:
        return _empty_result_on_error(
            spark, error, f"{_SPLIT_PREDICTIONS_SCHEMA}, oof_auc double"
        )


def id_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a logistic model trained on earlier ids against each later id range."""
    train_df = Tables(spark, data_dir).train
    workspace = Workspace.fresh(spark, "study")
    return studies.id_holdout_validation(workspace, train_df, "logistic")


def stacked_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack each model family's best run and return the predictions, submitting them if complete."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, "stack")
    template_df = tables.template
    ledger_df = tables["experiment_ledger"]
    base_runs = ledger.get_best_current_runs(ledger_df, BASE_MODELS)
    try:
        stack = Stack.fit(
            workspace, base_runs, tables["oof_predictions"], tables.folded
        )
    except InvalidDataError as error:
        return _empty_result_on_error(spark, error, _SPLIT_PREDICTIONS_SCHEMA)
    predictions_df = materialize(stack.predict(tables["test_predictions"], template_df))
    spec = submissions.SubmissionSpec(template_df, template_df, tables.roles)
    submission_df = predictions_df.withColumn("file_name", F.lit("stack"))
    try:
        submissions.submit_file(workspace, submission_df, "stack", spec, ledger_df)
    except InvalidDataError as error:
        logger.warning("the stack was not submitted: %s", error)
    return union_train_test(stack.held_out.drop("target"), predictions_df)


def _empty_result_on_error(
    spark: SparkSession, error: InvalidDataError, schema: str
) -> DataFrame:
    logger.warning("there is no result: %s", error)
    return create_dataframe(spark, [], schema)
