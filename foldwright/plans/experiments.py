"""Run experiments: cross-validate a model, save its artifacts, and record the attempt.

Each attempt first reserves a unique ID. Its predictions are published only after every step has
succeeded, and its ledger entry is written last. A failed attempt therefore publishes nothing,
and no attempt modifies the outputs of an earlier one.
"""

from __future__ import annotations

import logging
import threading
import traceback
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwright.errors import InvalidDataError
from foldwright.functions.sql import aliased_columns
from foldwright.models.training import TrainingSet
from foldwright.operators.features import aligned_features
from foldwright.operators.folds import require_valid_folds, with_folds
from foldwright.operators.ledger import MAX_ERROR_LENGTH
from foldwright.plans.attempt import Attempt
from foldwright.runtime import Record, map_concurrently
from foldwright.settings import Settings
from foldwright.sources.storage import Location, sanitize_name
from foldwright.sources.workspace import Workspace, generate_candidate_names
from foldwright.status import COMPLETE, FAILED

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Experiment:
    """A model and feature version, identified by a planned ID or a user-defined ``name``."""

    model: str
    feature_version: str = "raw_v1"
    planned_id: str | None = None
    name: str | None = None

    def base_id(self, seed: int) -> str:
        """Return the experiment ID used for the first attempt."""
        default_name = (
            f"{self.planned_id or 'manual'}_{self.model}_{self.feature_version}_s{seed}"
        )
        return sanitize_name(self.name or default_name)


# The six baseline experiments run in each stage.
BASELINES = (
    Experiment("dummy", "raw_v1", "E000"),
    Experiment("logistic", "raw_v1", "E001"),
    Experiment("gbt_native", "raw_v1", "E002"),
    Experiment("gbt_native", "missing_v1", "E003"),
    Experiment("gbt_text", "raw_v1", "E004"),
    Experiment("gbt_ordinal", "raw_v1", "E005"),
)


class ExperimentData:
    """Train data with fold assignments, plus test data. Features are cached per version."""

    def __init__(
        self,
        train_with_folds: DataFrame,
        test: DataFrame,
        settings: Settings,
        row_count: int | None = None,
    ):
        self.folded = train_with_folds
        self.test = test
        self.settings = settings
        self.row_count = row_count
        self._versions: dict[str, tuple[TrainingSet, DataFrame]] = {}
        self._preparing = threading.Lock()

    @classmethod
    def on_folds(
        cls, train: DataFrame, test: DataFrame, folds: DataFrame, settings: Settings
    ) -> ExperimentData:
        """Build from a stored fold table after validating it against ``train``."""
        require_valid_folds(folds, train, settings.fold_count)
        return cls(with_folds(train, folds), test, settings, folds.count())

    def features(self, version: str) -> tuple[TrainingSet, DataFrame]:
        with self._preparing:
            if version not in self._versions:
                train_with_folds, test = aligned_features(
                    self.folded, self.test, version
                )
                training = TrainingSet(
                    train_with_folds, self.settings, expected_rows=self.row_count
                )
                self._versions[version] = training, test
            return self._versions[version]


def run_experiment(
    workspace: Workspace,
    data: ExperimentData,
    experiment: Experiment,
    on_fold_saved: Callable[[int], None] = lambda fold: None,
) -> Record:
    """Run one attempt and return its ledger entry. Failures are recorded, not raised."""
    entry = _build_ledger_entry(
        workspace.settings, experiment, _claim_experiment_id(workspace, experiment)
    )
    try:
        training, test = data.features(experiment.feature_version)
        entry |= Attempt(workspace, entry, training, test, on_fold_saved).run()
        entry["status"] = COMPLETE
    except Exception as error:
        logger.warning("%s failed: %s", entry["experiment_id"], error)
        entry |= {"status": FAILED, "error_text": _format_error(error)}
    workspace.ledger.record([entry])
    return entry


def run_experiments(
    workspace: Workspace,
    train: DataFrame,
    test: DataFrame,
    folds: DataFrame,
    experiments: Sequence[Experiment] = BASELINES,
    on_fold_saved: Callable[[int], None] = lambda fold: None,
) -> list[Record]:
    """Run each experiment on the same folds. A failed experiment does not stop the others."""
    try:
        data = ExperimentData.on_folds(train, test, folds, workspace.settings)
    except InvalidDataError as error:
        return record_unstarted_experiments(
            workspace, experiments, FAILED, _format_error(error)
        )
    return map_concurrently(
        workspace.spark,
        lambda experiment: run_experiment(workspace, data, experiment, on_fold_saved),
        experiments,
        workspace.settings.concurrency,
    )


def record_unstarted_experiments(
    workspace: Workspace, experiments: Sequence[Experiment], status: str, reason: str
) -> list[Record]:
    """Record experiments that could not start, leaving their base IDs available for a retry."""
    settings = workspace.settings
    suffix = f"{status}_{uuid.uuid4().hex[:12]}"
    entries = [
        _build_ledger_entry(
            settings, experiment, f"{experiment.base_id(settings.seed)}_{suffix}"
        )
        | {"status": status, "error_text": reason[:MAX_ERROR_LENGTH]}
        for experiment in experiments
    ]
    workspace.ledger.record(entries)
    return entries


def get_attempts_with_output_counts(workspace: Workspace) -> DataFrame:
    """Return the ledger joined with each attempt's published prediction counts."""
    oof = workspace.oof_predictions().selectExpr("experiment_id", "true AS is_oof")
    test = workspace.test_predictions().selectExpr("experiment_id", "false AS is_oof")
    counts = (
        oof.unionByName(test)
        .groupBy("experiment_id")
        .agg(
            *aliased_columns(
                oof_count="count_if(is_oof)", test_count="count_if(NOT is_oof)"
            )
        )
    )
    return workspace.ledger.read().join(counts, "experiment_id", "left")


def _claim_experiment_id(workspace: Workspace, experiment: Experiment) -> str:
    def try_claim(candidate_id: str) -> bool:
        output_locations = workspace.oof_of(
            candidate_id
        ), workspace.test_predictions_of(candidate_id)
        if any(map(Location.exists, output_locations)) or workspace.ledger.knows(
            candidate_id
        ):
            return False
        return (workspace.models_of(candidate_id) / "_CLAIMED").claim()

    return next(
        filter(
            try_claim,
            generate_candidate_names(experiment.base_id(workspace.settings.seed)),
        )
    )


def _build_ledger_entry(
    settings: Settings, experiment: Experiment, experiment_id: str
) -> Record:
    return {
        "experiment_id": experiment_id,
        "planned_experiment_id": experiment.planned_id
        or experiment.base_id(settings.seed),
        "model": experiment.model,
        "feature_version": experiment.feature_version,
        "random_state": settings.seed,
        "fold_version": settings.fold_version,
        "git_commit": settings.git_commit,
        "git_dirty": settings.git_dirty,
        "config_path": settings.config_path,
    }


def _format_error(error: Exception) -> str:
    stack_trace = "".join(traceback.format_tb(error.__traceback__))
    return f"{type(error).__name__}: {error}\n{stack_trace}"[:MAX_ERROR_LENGTH]
