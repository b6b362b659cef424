"""Training data and its per-fit preprocessing, computed once and shared by all models."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from foldwright.models.base import VECTOR_COLUMN
from foldwright.operators.encoders import Encoder, fit_encoder
from foldwright.operators.kinds import FitFeatureKinds, as_single_fit, classify_features
from foldwright.operators.scaling import compute_numeric_statistics
from foldwright.runtime import Record, materialize, collect_records
from foldwright.settings import Settings

# Estimators run one job per iteration, so a task needs enough rows to amortise its startup cost.
ROWS_PER_TASK = 50_000
# Each task also sends fixed-size statistics every iteration, regardless of its row count. Task size
# therefore grows by ROWS_PER_TASK per ROWS_PER_GROWTH input rows, up to a factor of MAX_GROWTH.
ROWS_PER_GROWTH = 800_000
MAX_GROWTH = 10


def training_partition_count(row_count: int) -> int:
    """Return the number of partitions for a training set of ``row_count`` rows."""
    growth_factor = min(math.ceil(row_count / ROWS_PER_GROWTH), MAX_GROWTH)
    return math.ceil(row_count / (ROWS_PER_TASK * growth_factor)) if row_count else 1


class TrainingSet:
    """Cross-validation data. Fit ``k`` holds out fold ``k``; the last fit trains on all rows.

    Spark's estimators sample within partitions, so partitioning depends only on the ids and the
    row count, never on cluster size. If the row count is already known, e.g. from the fold table,
    pass it as ``expected_rows`` to save a pass over the data.
    """

    def __init__(
        self,
        train_df: DataFrame,
        settings: Settings,
        fold_count: int | None = None,
        expected_rows: int | None = None,
    ):
        self.spark = train_df.sparkSession
        self.settings = settings
        self.folds = range(settings.fold_count if fold_count is None else fold_count)
        self.full_fit = len(self.folds)
        self._partitions = training_partition_count(expected_rows or train_df.count())
        self.rows = materialize(self._by_id(train_df))
        self._fitted: dict[str, Any] = {}
        self._locks = {key: threading.Lock() for key in ("kinds", "encoder", "scaling")}

    @classmethod
    def without_folds(cls, train_df: DataFrame, settings: Settings) -> TrainingSet:
        """Create a training set with a single fit on all rows."""
        return cls(as_single_fit(train_df), settings, fold_count=0)

    @cached_property
    def row_count(self) -> int:
        return self.rows.count()

    def fitting_rows(self, fit_index: int) -> DataFrame:
        return self.rows.filter(f"fold != {fit_index}")

    def held_out_rows(self, fit_index: int) -> DataFrame:
        """Return the held-out fold, coalesced because every task has to set up the model's code."""
        num_partitions = math.ceil(self._partitions / max(len(self.folds), 1))
        return self.rows.filter(f"fold = {fit_index}").coalesce(num_partitions)

    @property
    def kinds(self) -> list[FitFeatureKinds]:
        limit = self.settings.categorical_limit
        return self._once(
            "kinds", lambda: classify_features(self.rows, self.full_fit + 1, limit)
        )

    def encoder(self, fit_index: int) -> Encoder:
        return self._once("encoder", lambda: fit_encoder(self.rows, self.kinds)).only(
            fit_index
        )

    def scaling(self, fit_index: int) -> list[Record]:
        """Return the fit's median, mean and scale for each numeric feature, sorted by name."""
        stats = self._once(
            "scaling",
            lambda: collect_records(compute_numeric_statistics(self.rows, self.kinds)),
        )
        return sorted(
            (row for row in stats if row["fold"] == fit_index),
            key=lambda row: row["feature"],
        )

    def matrix(
        self, fit_index: int, vectorize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the fit's labelled vectors. The estimator converts and caches them itself."""
        vectors_df = vectorize(self.fitting_rows(fit_index))
        if self.encoder(fit_index).table is not None:
            # Joining a large category lookup table may have shuffled the rows.
            vectors_df = self._by_id(vectors_df)
        return vectors_df.select("target", VECTOR_COLUMN)

    def _by_id(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._partitions, "id").sortWithinPartitions("id")

    def _once(self, key: str, compute: Callable[[], Any]) -> Any:
        with self._locks[key]:
            if key not in self._fitted:
                self._fitted[key] = compute()
            return self._fitted[key]
