"""A single experiment attempt: fit, evaluate and save models, then publish predictions."""

from __future__ import annotations

import json
import logging
import statistics
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwright.errors import InvalidDataError
from foldwright.models import validation
from foldwright.models.base import Model
from foldwright.models.training import TrainingSet
from foldwright.operators.layout import get_feature_fields, restore_feature_names
from foldwright.operators.predictions import auc_by_scope
from foldwright.runtime import Record, map_concurrently, run_concurrently
from foldwright.sources.storage import Location
from foldwright.sources.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Attempt:
    """An experiment attempt. ``entry`` is its initial ledger row, with a reserved experiment id."""

    workspace: Workspace
    entry: Record
    training: TrainingSet
    test: DataFrame
    on_fold_saved: Callable[[int], None]

    def run(self) -> Record:
        """Write all artifacts and return the metrics for the ledger.

        Predictions are staged and moved into place only when everything else has succeeded.
        """
        spark = self.workspace.spark
        max_workers = self.workspace.settings.concurrency
        fit_start = time.monotonic()
        models = map_concurrently(
            spark, self._fit_fold, self.training.folds, max_workers
        )
        fit_end = time.monotonic()
        best_iterations = [model.rounds for model in models if model.rounds]

        with self.workspace.staging() as staging:
            (_, refit_seconds), (metrics, inference_seconds) = run_concurrently(
                spark,
                _with_timing(self._refit, models),
                _with_timing(self._predict, models, staging),
            )
            self._describe_models(models, metrics)
            (staging / "oof").move_to(self.workspace.oof_of(self._id))
            (staging / "test").move_to(self.workspace.test_predictions_of(self._id))
        return {
            **metrics,
            **self._limit_facts(best_iterations),
            "best_iterations": json.dumps(best_iterations),
            "training_seconds": fit_end - fit_start + refit_seconds,
            "inference_seconds": inference_seconds,
        }

    @property
    def _id(self) -> str:
        return self.entry["experiment_id"]

    @property
    def _folder(self) -> Location:
        return self.workspace.models_of(self._id)

    def _fit_fold(self, fold: int) -> Model:
        model = validation.fit_model(self.entry["model"], self.training, fold)
        model.save(self._folder / f"fold_{fold}")
        logger.info("%s: saved the model of fold %d", self._id, fold)
        self.on_fold_saved(fold)
        return model

    def _limit_facts(self, best_iterations: Sequence[int]) -> Record:
        """Return the boosting round limit and whether any fold hit it before early stopping."""
        tree_config = self.workspace.settings.trees.get(self.entry["model"])
        if tree_config is None:
            return {}
        reached_limit = (
            max(best_iterations) + tree_config.patience > tree_config.round_limit
        )
        return {"round_limit": tree_config.round_limit, "reached_limit": reached_limit}

    def _refit(self, models: Sequence[Model]) -> None:
        if self.workspace.settings.full_refit:
            name = self.entry["model"]
            rounds = validation.full_fit_rounds(models)
            model = validation.fit_model(
                name, self.training, self.training.full_fit, rounds
            )
            model.save(self._folder / "full")

    def _predict(self, models: Sequence[Model], staging: Location) -> Record:
        oof_metrics, test_metrics = run_concurrently(
            self.workspace.spark,
            lambda: self._write_held_out(models, staging / "oof"),
            lambda: self._write_ensemble(models, staging / "test"),
        )
        return oof_metrics | test_metrics

    def _write_held_out(self, models: Sequence[Model], destination: Location) -> Record:
        """Write the out-of-fold predictions and compute metrics from the saved output."""
        saved_df = destination.store(
            validation.predict_out_of_fold(models, self.training)
        )
        auc = dict(auc_by_scope(saved_df, []).select("fold", "auc").collect())
        fold_aucs = [
            auc[fold] for fold in self.training.folds if auc.get(fold) is not None
        ]
        return {
            "full_oof_auc": auc.get(None),
            "mean_fold_auc": statistics.fmean(fold_aucs) if fold_aucs else None,
            "std_fold_auc": statistics.pstdev(fold_aucs) if fold_aucs else None,
            **{f"fold_{fold}_auc": auc.get(fold) for fold in self.training.folds},
            **_summarize_predictions(saved_df, self.training.row_count, "prediction"),
        }

    def _write_ensemble(self, models: Sequence[Model], destination: Location) -> Record:
        saved_df = destination.store(validation.predict_ensemble(models, self.test))
        return _summarize_predictions(saved_df, self.test.count(), "test_prediction")

    def _describe_models(self, models: Sequence[Model], metrics: Record) -> None:
        rounds = validation.full_fit_rounds(models)
        if rounds:
            importances = validation.importance_table(models, self.training)
            (self._folder / "feature_importance").store(importances)
        (self._folder / "metadata.json").write_json(
            {
                **self.entry,
                "feature_columns": [
                    restore_feature_names(field.name)
                    for field in get_feature_fields(self.test)
                ],
                "fold_scores": [
                    metrics[f"fold_{fold}_auc"] for fold in self.training.folds
                ],
                "best_iterations": [model.rounds for model in models if model.rounds],
                "refit_rounds": rounds,
            }
        )


def _with_timing(
    func: Callable, *args: object
) -> Callable[[], tuple[Record | None, float]]:
    """Wrap ``func(*args)`` in a callable that returns its result and the elapsed seconds."""

    def wrapper() -> tuple[Record | None, float]:
        start_time = time.monotonic()
        return func(*args), time.monotonic() - start_time

    return wrapper


def _summarize_predictions(
    predictions: DataFrame, expected_rows: int, prefix: str
) -> Record:
    """Validate the prediction count and return the minimum, maximum and mean."""
    stat_names = ("min", "max", "mean")
    agg_exprs = [f"{name}(prediction)" for name in ("count", *stat_names)]
    prediction_count, *stats = predictions.selectExpr(*agg_exprs).first()
    if prediction_count != expected_rows:
        raise InvalidDataError(
            f"{prediction_count} predictions were written for {expected_rows} rows"
        )
    return {
        f"{prefix}_{name}": value for name, value in zip(stat_names, stats, strict=True)
    }
