"""Cross-validation: fit a named model on each fold and score with the fold models."""

from __future__ import annotations

import statistics
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.errors import InvalidDataError
from foldwright.functions.sql import array, aliased_columns
from foldwright.functions.values import is_probability
from foldwright.models.base import MODEL_METADATA_FILE, VECTOR_COLUMN, Model
from foldwright.models.logistic import LogisticModel
from foldwright.models.prior import PriorModel
from foldwright.models.training import TrainingSet
from foldwright.models.trees import TreeVectorizer, TreeModel, best_round
from foldwright.operators.features import with_feature_version
from foldwright.operators.layout import restore_feature_names
from foldwright.operators.predictions import auc_by_scope
from foldwright.runtime import map_concurrently, create_dataframe, materialize
from foldwright.settings import MODELS, Settings
from foldwright.sources.storage import Location

_MODEL_CLASSES = {"prior": PriorModel, "logistic": LogisticModel, "trees": TreeModel}


def fit_model(
    model_name: str, training: TrainingSet, fit_index: int, rounds: int | None = None
) -> Model:
    """Fit the named model. Trees use early stopping on a fold and ``rounds`` in the full fit."""
    if model_name == "dummy":
        return PriorModel.fit(training, fit_index)
    if model_name not in MODELS:
        raise InvalidDataError(f"model {model_name!r} is none of {', '.join(MODELS)}")
    if not training.kinds[fit_index].row_count:
        raise InvalidDataError(f"fit {fit_index} has no rows to learn from")
    if model_name == "logistic":
        return LogisticModel.fit(training, fit_index)
    params = training.settings.trees[model_name]
    if fit_index in training.folds:
        return TreeModel.fit_with_early_stopping(training, fit_index, params)
    max_rounds = params.round_limit
    return TreeModel.fit(
        training, fit_index, params, min(rounds or max_rounds, max_rounds)
    )


def fit_fold_models(model_name: str, training: TrainingSet) -> list[Model]:
    """Fit the named model for each fold concurrently."""
    return map_concurrently(
        training.spark,
        lambda fold: fit_model(model_name, training, fold),
        training.folds,
        training.settings.concurrency,
    )


def load_model(model_dir: Location) -> Model:
    """Load the model saved in ``model_dir``."""
    metadata = (model_dir / MODEL_METADATA_FILE).read_json()
    if not metadata:
        raise InvalidDataError(f"no saved model in {model_dir.uri}")
    return _MODEL_CLASSES[metadata["kind"]].load(metadata, model_dir)


def full_fit_rounds(fold_models: Sequence[Model]) -> int | None:
    """Return the median tree count across folds, rounded down, or None for non-tree models."""
    tree_counts = [model.rounds for model in fold_models if model.rounds]
    return int(statistics.median(tree_counts)) if tree_counts else None


def predict_out_of_fold(
    fold_models: Sequence[Model], training: TrainingSet
) -> DataFrame:
    """Score each training row with the fold model that was not trained on it."""
    fold_dfs = (
        fold_predictions(model, training.held_out_rows(fold), fold)
        for fold, model in enumerate(fold_models)
    )
    return reduce(DataFrame.unionByName, fold_dfs)


def fold_predictions(model: Model, df: DataFrame, fold: int) -> DataFrame:
    """Score one fold's rows, validating that the predictions are probabilities."""
    validated_cols = aliased_columns(
        prediction=_assert_probability("prediction", f"fold {fold}")
    )
    return model.score(df.filter(f"fold = {fold}")).select(
        "id", "fold", "target", *validated_cols
    )


def predict_ensemble(fold_models: Sequence[Model], test_df: DataFrame) -> DataFrame:
    """Return each fold model's prediction and their mean for every test row, in one scan."""
    output_cols = [f"_fold_{fold}" for fold in range(len(fold_models))]
    validated_cols = {
        name: F.expr(_assert_probability(name, f"fold {fold}"))
        for fold, name in enumerate(output_cols)
    }
    test_df = _with_model_predictions(fold_models, test_df, output_cols).withColumns(
        validated_cols
    )
    mean_expr = f"(({' + '.join(output_cols)}) / {len(output_cols)})"
    return test_df.select(
        "id",
        *aliased_columns(
            fold_predictions=array(output_cols),
            prediction=_assert_probability(mean_expr, "the mean"),
        ),
    )


def importance_table(fold_models: Sequence[Model], training: TrainingSet) -> DataFrame:
    """Return the feature importances of each fold model."""
    rows = [
        {
            "fold": fold,
            "feature": restore_feature_names(feature),
            "importance": importance,
        }
        for fold, model in enumerate(fold_models)
        for feature, importance in model.importances().items()
    ]
    schema = "fold int, feature string, importance double"
    return create_dataframe(training.spark, rows, schema).coalesce(1)


def early_stopping_curves(
    fold_models: Sequence[TreeModel], training: TrainingSet
) -> DataFrame:
    """Return the validation AUC per fold and boosting round, flagging each fold's best round."""
    rows = []
    for fold, model in enumerate(fold_models):
        best_round_no = best_round(model.curve) if model.curve else None
        rows += [
            {
                "fold": fold,
                "round_no": round_no,
                "held_out_auc": auc,
                "is_best": round_no == best_round_no,
            }
            for round_no, auc in enumerate(model.curve, start=1)
        ]
    schema = "fold int, round_no int, held_out_auc double, is_best boolean"
    return create_dataframe(training.spark, rows, schema)


def missing_indicator_ablation(
    model_name: str, train_df: DataFrame, settings: Settings
) -> DataFrame:
    """Cross-validate with and without missing indicators, returning per-fold and overall AUC."""

    def cross_validate(version: str) -> DataFrame:
        training = TrainingSet(with_feature_version(train_df, version), settings)
        oof_df = predict_out_of_fold(fit_fold_models(model_name, training), training)
        return materialize(oof_df.selectExpr("*", f"'{version}' AS version"))

    raw_oof_df, indicator_oof_df = map_concurrently(
        train_df.sparkSession, cross_validate, ["raw_v1", "missing_v1"]
    )
    scopes = [{"fold": fold} for fold in (*range(settings.fold_count), None)]
    return (
        auc_by_scope(raw_oof_df.unionByName(indicator_oof_df), ["version"])
        .unionByName(create_dataframe(train_df.sparkSession, scopes, "fold int"), True)
        .groupBy(*aliased_columns(scope="coalesce(concat('fold_', fold), 'overall')"))
        .agg(
            *aliased_columns(
                row_count="coalesce(max(row_count), 0)",
                positive_count="coalesce(max(positive_count), 0)",
                raw_auc="max(auc) FILTER (WHERE version = 'raw_v1')",
                missing_auc="max(auc) FILTER (WHERE version = 'missing_v1')",
            )
        )
        .select("*", *aliased_columns(gain="missing_auc - raw_auc"))
    )


def _with_model_predictions(
    models: Sequence[Model], df: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Add each model's prediction. Consecutive tree models with equal encodings share a vector."""

    def get_vectorizer(pair: tuple[Model, str]) -> TreeVectorizer | None:
        return pair[0].inputs if isinstance(pair[0], TreeModel) else None

    for vectorizer, model_group in groupby(
        zip(models, output_cols, strict=True), get_vectorizer
    ):
        if vectorizer is None:
            for model, output_col in model_group:
                df = model.score(df, output_col)
        else:
            vectors_df = vectorizer.with_vector(df)
            for model, output_col in model_group:
                vectors_df = model.score_vectors(vectors_df, output_col)
            df = vectors_df.drop(VECTOR_COLUMN)
    return df


def _assert_probability(prediction_expr: str, source: str) -> str:
    """Wrap a SQL expression to fail the job unless it is a probability, with no extra pass."""
    message = f"concat('{source} gave no probability for id ', string(id))"
    return f"if({is_probability(prediction_expr)}, {prediction_expr}, raise_error({message}))"
