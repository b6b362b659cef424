"""Diagnostics for the reliability of cross-validation scores. Each writes to ``studies/``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import literal, aliased_columns
from foldwright.models import validation
from foldwright.models.training import TrainingSet
from foldwright.models.trees import TreeModel
from foldwright.operators.auc import roc_auc
from foldwright.operators.folds import (
    require_enough_rows,
    assign_shuffled_folds,
    with_folds,
)
from foldwright.operators.grouped_folds import with_leakage_flag
from foldwright.operators.layout import union_train_test
from foldwright.operators.ordering import number_rows
from foldwright.operators.predictions import auc_by_scope
from foldwright.plans.folds import make_folds, make_grouped_folds
from foldwright.runtime import map_concurrently, materialize
from foldwright.settings import TreeSettings
from foldwright.sources.workspace import Workspace

# The train-vs-test classifier uses a few shallow trees, with no early stopping on held-out rows.
ADVERSARIAL_MODEL_SETTINGS = TreeSettings(
    "ordinal", depth=3, min_leaf_rows=20, rate=0.3, round_limit=20
)
HOLDOUT_BLOCKS = 6


def adversarial_validation(
    workspace: Workspace, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Return out-of-fold predictions of whether each row comes from the test set.

    Without drift, ``oof_auc`` is near 0.5. Also writes per-fold AUC and feature importances.
    """
    settings = workspace.settings
    output = workspace / "studies/adversarial"
    combined = union_train_test(train, test).withColumns(
        {"id": F.struct("side", "id"), "target": F.expr("int(side = 'test')")}
    )
    require_enough_rows(combined, settings.fold_count)
    folds = assign_shuffled_folds(combined, settings.fold_count, settings.seed)
    training = TrainingSet(
        with_folds(combined, folds), settings, expected_rows=folds.count()
    )
    models = map_concurrently(
        workspace.spark,
        lambda fold: TreeModel.fit(
            training,
            fold,
            ADVERSARIAL_MODEL_SETTINGS,
            ADVERSARIAL_MODEL_SETTINGS.round_limit,
        ),
        training.folds,
    )
    oof = (output / "oof").store(validation.predict_out_of_fold(models, training))
    (output / "feature_importance").store(validation.importance_table(models, training))
    overall = (
        (output / "auc").store(auc_by_scope(oof, [])).filter("fold IS NULL").first()
    )
    return oof.select(
        "id.*", "fold", "prediction", *aliased_columns(oof_auc=literal(overall.auc))
    )


def compare_fold_schemes(
    workspace: Workspace, train: DataFrame, model: str
) -> DataFrame:
    """Cross-validate a model on stratified folds and on folds that group near-duplicates.

    ``optimism`` is the increase in AUC when near-duplicates are allowed to span folds.
    """
    output = workspace / "studies/fold_schemes"
    grouped = make_grouped_folds(workspace, train)
    stratified = make_folds(workspace, train).join(
        grouped.select("id", "group_id"), "id"
    )
    schemes = {"stratified": stratified, "grouped": grouped}

    def cross_validate_scheme(scheme: str) -> DataFrame:
        folds = schemes[scheme]
        training = TrainingSet(
            with_folds(train, folds), workspace.settings, None, grouped.count()
        )
        scheme_oof = validation.predict_out_of_fold(
            validation.fit_fold_models(model, training), training
        )
        return scheme_oof.join(
            with_leakage_flag(folds).select("id", "leaked"), "id"
        ).select(
            *aliased_columns(scheme=literal(scheme)),
            "id",
            "fold",
            "target",
            "leaked",
            "prediction",
        )

    predictions = reduce(
        DataFrame.union,
        map_concurrently(workspace.spark, cross_validate_scheme, schemes),
    )
    oof = (output / "oof").store(predictions)
    oof_by_scope = oof.groupingSets([["scheme", "fold"], ["scheme"]], "scheme", "fold")
    comparison = (output / "comparison").store(
        auc_by_scope(oof, ["scheme"])
        .unionByName(
            oof_by_scope.agg(*aliased_columns(leaked_count="count_if(leaked)")),
            allowMissingColumns=True,
        )
        .groupBy("scheme", "fold")
        .agg(
            *aliased_columns(
                **{
                    name: f"max({name})"
                    for name in ("row_count", "leaked_count", "auc")
                }
            )
        )
    )
    auc = dict(comparison.filter("fold IS NULL").select("scheme", "auc").collect())
    scheme_auc_expr = f"if(scheme = 'grouped', {literal(auc['grouped'])}, {literal(auc['stratified'])})"
    optimism = literal(auc["stratified"] - auc["grouped"])
    return oof.select("*", *aliased_columns(oof_auc=scheme_auc_expr, optimism=optimism))


def id_holdout_validation(
    workspace: Workspace,
    train: DataFrame,
    model: str,
    block_count: int = HOLDOUT_BLOCKS,
) -> DataFrame:
    """Run expanding-window validation over blocks of rows, using id order as a proxy for time.

    A block has null metrics if the blocks before it do not contain both classes.
    """
    numbered, row_count = number_rows(train.select("id", "target"), ["id"])
    block_expr = f"int(position * {block_count} DIV {max(row_count, 1)})"
    blocks = numbered.select("id", "target", *aliased_columns(fold=block_expr))
    preceding_window = (
        "OVER (ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    block_stats = blocks.groupBy("fold").agg(
        *aliased_columns(
            first_id="min(id)",
            last_id="max(id)",
            fit_count=f"sum(count(*)) {preceding_window}",
            row_count="count(*)",
            positive_count="count_if(target = 1)",
            learnable=f"min(min(target)) {preceding_window} < max(max(target)) {preceding_window}",
        )
    )
    block_stats = materialize(block_stats.filter("fold > 0"))
    train_with_blocks = materialize(with_folds(train, blocks))

    def predict_block(fold: int) -> DataFrame:
        training = TrainingSet.without_folds(
            train_with_blocks.filter(f"fold < {fold}"), workspace.settings
        )
        fitted_model = validation.fit_model(model, training, training.full_fit)
        return validation.fold_predictions(fitted_model, train_with_blocks, fold)

    trainable_folds = [row.fold for row in block_stats.filter("learnable").collect()]
    empty_df = blocks.limit(0).selectExpr(
        "id", "fold", "target", "double(NULL) AS prediction"
    )
    predictions = reduce(
        DataFrame.union,
        map_concurrently(workspace.spark, predict_block, trainable_folds),
        empty_df,
    )
    scores = roc_auc((workspace / "studies/id_holdout").store(predictions), ["fold"])
    return (
        block_stats.drop("learnable")
        .join(scores.select("fold", "mean_prediction", "auc"), "fold", "left")
        .withColumnRenamed("fold", "block_no")
    )
