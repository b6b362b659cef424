"""Class-prior baseline that every other model should outperform."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import aliased_columns
from foldwright.models.base import MODEL_METADATA_FILE, Model
from foldwright.models.training import TrainingSet
from foldwright.operators.kinds import replicate_per_fit
from foldwright.settings import FOLD_COUNT
from foldwright.sources.storage import Location


@dataclass(frozen=True)
class PriorModel(Model):
    """Baseline that predicts the positive rate of its training data, ignoring the features."""

    positive_rate: float | None

    @classmethod
    def fit(cls, training: TrainingSet, fit_index: int) -> PriorModel:
        return cls(*training.fitting_rows(fit_index).selectExpr("avg(target)").first())

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        return df.withColumn(output_col, F.lit(self.positive_rate).cast("double"))

    def save(self, model_dir: Location) -> None:
        (model_dir / MODEL_METADATA_FILE).write_json(
            {"kind": "prior", "positive_rate": self.positive_rate}
        )

    @classmethod
    def load(cls, metadata: dict[str, Any], model_dir: Location) -> PriorModel:
        return cls(metadata["positive_rate"])


def cross_validate_prior(
    train_df: DataFrame, test_df: DataFrame, fold_count: int = FOLD_COUNT
) -> DataFrame:
    """Cross-validate the baseline in one query. Test rows get the mean of the per-fold priors."""
    fold_totals_df = train_df.groupBy("fold").agg(
        *aliased_columns(positives="sum(target)", size="count(*)")
    )
    priors_df = (
        replicate_per_fit(fold_totals_df, fold_count)
        .groupBy("fold")
        .agg(*aliased_columns(prediction="sum(positives) / sum(size)"))
    )
    oof_df = train_df.join(F.broadcast(priors_df), "fold", "left")
    ensemble_df = test_df.selectExpr("'test' AS side", "id").withColumn(
        "prediction", priors_df.agg(F.avg("prediction")).scalar()
    )
    return oof_df.selectExpr("'train' AS side", "id", "fold", "prediction").unionByName(
        ensemble_df, allowMissingColumns=True
    )
