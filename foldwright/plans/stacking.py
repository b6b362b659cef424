"""Stacking: fit a logistic regression meta-model on base models' out-of-fold predictions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwright.functions.sql import aliased_columns
from foldwright.models import validation
from foldwright.models.logistic import FeatureLayout, LogisticModel
from foldwright.models.training import TrainingSet
from foldwright.operators import blending
from foldwright.operators.folds import FOLD_COLUMNS, require_valid_folds
from foldwright.operators.predictions import auc_by_scope
from foldwright.runtime import map_concurrently
from foldwright.settings import PREDICTIVE_MODELS
from foldwright.sources.workspace import Workspace

BASE_MODELS = list(PREDICTIVE_MODELS)


@dataclass(frozen=True)
class Stack:
    """A stacked ensemble: ``runs`` by base model, per-fold meta-models and OOF predictions."""

    runs: Mapping[str, str]
    fold_models: list[LogisticModel]
    held_out: DataFrame

    @classmethod
    def fit(
        cls,
        workspace: Workspace,
        runs: Mapping[str, str],
        oof: DataFrame,
        train_with_folds: DataFrame,
    ) -> Stack:
        """Cross-validate on rows scored by every base model and write the results to ``stack/``.

        Raises unless every fold contains both classes among those rows.
        """
        output = workspace / "stack"
        base_predictions = blending.pivot_oof_predictions(
            oof, runs, BASE_MODELS
        ).dropna()
        meta_train = (output / "rows").store(
            train_with_folds.select(*FOLD_COLUMNS).join(base_predictions, "id")
        )
        require_valid_folds(meta_train, meta_train, workspace.settings.fold_count)
        training = TrainingSet(meta_train, workspace.settings)
        layout = FeatureLayout.unscaled(BASE_MODELS)
        models = map_concurrently(
            workspace.spark,
            lambda fold: LogisticModel.fit(training, fold, layout),
            training.folds,
        )
        for fold, model in enumerate(models):
            model.save(output / f"fold_{fold}")
        correlation = blending.prediction_correlation(meta_train, BASE_MODELS)
        (output / "members.json").write_json({"runs": runs, "correlation": correlation})

        stack_oof = (output / "oof").store(
            validation.predict_out_of_fold(models, training)
        )
        candidates = meta_train.join(
            stack_oof.select("id", *aliased_columns(stack="prediction")), "id"
        ).unpivot(
            ["fold", "target"], [*BASE_MODELS, "stack"], "candidate", "prediction"
        )
        (output / "auc").store(auc_by_scope(candidates, ["candidate"]))
        return cls(runs, models, stack_oof)

    def predict(self, test_predictions: DataFrame, template: DataFrame) -> DataFrame:
        """Average the fold predictions per template ID; null if any base prediction is missing."""
        base_predictions = blending.pivot_test_predictions(
            test_predictions, self.runs, BASE_MODELS
        ).dropna()
        scored = validation.predict_ensemble(self.fold_models, base_predictions)
        return template.select("id").join(
            scored.select("id", "prediction"), "id", "left"
        )
