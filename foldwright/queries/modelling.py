"""Queries that fit the baseline models on the stored folds or on the full training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.sql import literal_at
from foldwright.models import validation
from foldwright.models.base import Model
from foldwright.models.prior import cross_validate_prior
from foldwright.models.training import TrainingSet
from foldwright.operators import ledger
from foldwright.operators.layout import union_train_test
from foldwright.settings import Settings
from foldwright.sources.storage import Location
from foldwright.sources.tables import Tables
from foldwright.sources.workspace import Workspace

# Spark runs one job per tree level, so the built-in queries cap boosting rounds with this
# session setting. The CLI uses the full round limits unless overridden.
ROUND_LIMIT_SETTING = "spark.foldwright.roundLimit"
DEFAULT_ROUND_LIMIT = 25


def get_query_settings(spark: SparkSession) -> Settings:
    """Return the default settings with the session's boosting round limit applied."""
    round_limit = spark.conf.get(ROUND_LIMIT_SETTING, str(DEFAULT_ROUND_LIMIT))
    return Settings().with_round_limit(int(round_limit))


def prior_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score train and test rows with the class prior, the baseline for all other models."""
    tables = Tables(spark, folder)
    return cross_validate_prior(tables.folded, tables.test)


def logistic_oof(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold logistic predictions, with preprocessing fitted on each training split."""
    return validation.predict_out_of_fold(
        *_fit_cv_models("logistic", Tables(spark, folder))
    )


def logistic_test_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Return test predictions from the five logistic fold models, along with their mean."""
    tables = Tables(spark, folder)
    models, _ = _fit_cv_models("logistic", tables)
    return validation.predict_ensemble(models, tables.test)


def logistic_full_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic model on the full training set, save it, and return its weights."""
    training_set = TrainingSet.without_folds(Tables(spark, folder).train, Settings())
    model = validation.fit_model("logistic", training_set, training_set.full_fit)
    model.save(Workspace.fresh(spark, "logistic") / "model")
    return model.weights(spark).withColumn(
        "objective", F.lit(model.objective(training_set.rows))
    )


def gbt_native_oof(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions from boosted trees with unordered categorical splits."""
    return _predict_tree_oof("gbt_native", Tables(spark, folder))


def gbt_text_oof(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions from deep boosted trees with a missing-value category."""
    return _predict_tree_oof("gbt_text", Tables(spark, folder))


def gbt_ordinal_oof(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions from boosted trees with ordinal-encoded categories."""
    return _predict_tree_oof("gbt_ordinal", Tables(spark, folder))


def missing_feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the AUC gain from missing-value indicators, with the same tree model and folds."""
    train_df = Tables(spark, folder).folded
    return validation.missing_indicator_ablation(
        "gbt_native", train_df, get_query_settings(spark)
    )


def early_stopping_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fold's validation AUC per boosting round and identify the best round."""
    curves_df = validation.early_stopping_curves(
        *_fit_cv_models("gbt_ordinal", Tables(spark, folder))
    )
    round_limit = get_query_settings(spark).trees["gbt_ordinal"].round_limit
    return curves_df.withColumn("round_limit", F.lit(round_limit))


def gbt_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the normalized gain-based feature importances for each fold."""
    importance_df = validation.importance_table(
        *_fit_cv_models("gbt_ordinal", Tables(spark, folder))
    )
    return (Workspace.fresh(spark, "importance") / "feature_importance").store(
        importance_df
    )


def full_refit_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Refit boosted trees on the full training set, reload them, and score train and test rows.

    The number of trees comes from the cross-validation of the current run in the ledger. The
    session's round limit applies only if that value is unavailable.
    """
    tables = Tables(spark, folder)
    runs_df = tables["experiment_ledger"].filter(
        "model = 'gbt_ordinal' AND feature_version = 'raw_v1'"
    )
    run = (
        ledger.with_refit_rounds(ledger.current_runs(runs_df))
        .select("refit_rounds")
        .first()
    )
    cv_rounds = run and run.refit_rounds
    planned_rounds = cv_rounds or Settings().trees["gbt_ordinal"].round_limit
    rounds = cv_rounds or get_query_settings(spark).trees["gbt_ordinal"].round_limit
    model = validation.load_model(save_full_model("gbt_ordinal", tables.train, rounds))
    return model.score(union_train_test(tables.train, tables.test)).selectExpr(
        "side",
        "id",
        f"{planned_rounds} AS planned_rounds",
        f"{model.rounds} AS rounds",
        "prediction",
    )


def save_full_model(
    model_name: str, train_df: DataFrame, rounds: int | None = None
) -> Location:
    """Fit a model on the full training set, save it to a new folder, and return its location."""
    training_set = TrainingSet.without_folds(train_df, Settings())
    model_dir = Workspace.fresh(train_df.sparkSession, model_name) / "model"
    validation.fit_model(model_name, training_set, training_set.full_fit, rounds).save(
        model_dir
    )
    return model_dir


def _fit_cv_models(model_name: str, tables: Tables) -> tuple[list[Model], TrainingSet]:
    row_count = tables["fold_assignments"].count()
    training_set = TrainingSet(
        tables.folded, get_query_settings(tables.spark), expected_rows=row_count
    )
    return validation.fit_fold_models(model_name, training_set), training_set


def _predict_tree_oof(model_name: str, tables: Tables) -> DataFrame:
    models, training_set = _fit_cv_models(model_name, tables)
    rounds_expr = literal_at((model.rounds for model in models), "fold")
    return validation.predict_out_of_fold(models, training_set).selectExpr(
        "id", "fold", "target", f"{rounds_expr} AS rounds", "prediction"
    )
