"""L2-regularised logistic regression on scaled numeric and one-hot encoded categorical features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.sql import (
    constant,
    literal,
    aliased_columns,
    quoted,
    total,
    without_whole_stage_codegen,
)
from foldwright.functions.values import finite_or_null
from foldwright.models.base import (
    MODEL_METADATA_FILE,
    VECTOR_COLUMN,
    Model,
    load_encoder,
    save_encoder,
)
from foldwright.models.capacity import fit_throttled
from foldwright.models.training import TrainingSet
from foldwright.operators.encoders import Encoder
from foldwright.runtime import Record, create_dataframe, run_concurrently
from foldwright.sources.storage import Location

INTERCEPT = "__intercept__"
# Single-class training data gives an infinite intercept. Clamping it to this value gives the
# same predictions and keeps it serialisable.
SATURATION_MARGIN = 1000.0
# Spark stops once the objective improves by less than this fraction over 20 iterations. That
# leaves it about a millionth above the minimum; each further iteration costs a pass over the data.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: scaled numeric features, then one-hot encoded categorical features."""

    encoder: Encoder
    scaling: list[Record]

    @classmethod
    def unscaled(cls, features: list[str]) -> FeatureLayout:
        """Create a layout that leaves numeric features unscaled."""
        identity_stats = {"median_value": 0.0, "mean_value": 0.0, "scale_value": 1.0}
        return cls(
            Encoder(features, [{}]),
            [{"feature": name, **identity_stats} for name in features],
        )

    @property
    def sizes(self) -> dict[str, int]:
        """The one-hot vector size of each categorical feature."""
        return {
            name: dictionary.size for name, dictionary in self.encoder.fits[0].items()
        }

    @property
    def starts(self) -> dict[str, int]:
        """The start offset of each categorical feature in the feature vector."""
        offsets = accumulate(self.sizes.values(), initial=len(self.scaling))
        return dict(zip(self.sizes, offsets, strict=False))

    def with_vector(self, df: DataFrame) -> DataFrame:
        numeric_exprs = {
            f"_number_{i}": _impute_and_scale(stats)
            for i, stats in enumerate(self.scaling)
        }
        index_cols = [f"_slot_{i}" for i in range(len(self.sizes))]
        one_hot_cols = [f"{index_col}_indicators" for index_col in index_cols]
        # Unseen categories map to an extra last index, which the one-hot encoder drops.
        index_exprs = [
            F.expr(f"double(coalesce({self.encoder.code_column(name)}, {size}))").alias(
                index_col,
                metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
            )
            for index_col, (name, size) in zip(
                index_cols, self.sizes.items(), strict=True
            )
        ]
        features_df = self.encoder.with_codes(df).select(
            "*", *aliased_columns(**numeric_exprs), *index_exprs
        )
        if index_cols:
            one_hot = OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
            features_df = one_hot.fit(features_df).transform(features_df)
        return VectorAssembler(
            inputCols=[*numeric_exprs, *one_hot_cols], outputCol=VECTOR_COLUMN
        ).transform(features_df)


@dataclass(frozen=True)
class LogisticModel(Model):
    """Logistic regression minimising total log loss plus half the sum of squared weights.

    The intercept is not penalised. Scoring uses column arithmetic and one coefficient lookup per
    categorical feature, so it does not assemble feature vectors.
    """

    design: FeatureLayout
    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(
        cls, training: TrainingSet, fit_index: int, layout: FeatureLayout | None = None
    ) -> LogisticModel:
        """Fit the coefficients, and also the preprocessing unless ``layout`` is given."""
        preprocessing_steps = partial(training.encoder, fit_index), partial(
            training.scaling, fit_index
        )
        layout = layout or FeatureLayout(
            *run_concurrently(training.spark, *preprocessing_steps)
        )
        # Spark minimises the mean loss, so the penalty is divided by the row count too.
        estimator = LogisticRegression(
            featuresCol=VECTOR_COLUMN,
            labelCol="target",
            regParam=1 / training.kinds[fit_index].row_count,
            standardization=False,
            maxIter=training.settings.logistic_iterations,
            tol=TOLERANCE,
        )
        train_df = training.matrix(fit_index, layout.with_vector)
        spark_model = fit_throttled(
            estimator, train_df, training.kinds[fit_index].row_count
        )
        intercept = max(
            -SATURATION_MARGIN, min(SATURATION_MARGIN, spark_model.intercept)
        )
        return cls(layout, spark_model.coefficients.toArray().tolist(), intercept)

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        probability = F.expr("1 / (1 + exp(-_margin))")
        return self._with_margin(df).withColumn(output_col, probability).drop("_margin")

    def objective(self, df: DataFrame) -> float:
        """Compute the total log loss on labelled rows plus the L2 penalty."""
        log_loss = "greatest(_margin, 0) - target * _margin + log1p(exp(-abs(_margin)))"
        (loss,) = self._with_margin(df).selectExpr(f"sum({log_loss})").first()
        return loss + sum(weight**2 for weight in self.coefficients) / 2

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return ``feature``, ``category`` (empty if numeric) and ``weight`` per coefficient."""
        numeric_features = (stats["feature"] for stats in self.design.scaling)
        scalar_weights = [
            *zip(numeric_features, self.coefficients, strict=False),
            (INTERCEPT, self.intercept),
        ]
        offsets = constant(self.design.starts, "map<string, int>")
        categorical_df = self.design.encoder.codes(spark).select(
            "feature",
            "category",
            self._coefficient_array[offsets[F.col("feature")] + F.col("code")].alias(
                "weight"
            ),
        )
        rows = [
            {"feature": name, "category": "", "weight": weight}
            for name, weight in scalar_weights
        ]
        return categorical_df.unionByName(
            create_dataframe(spark, rows, categorical_df.schema)
        )

    def save(self, model_dir: Location) -> None:
        (model_dir / MODEL_METADATA_FILE).write_json(
            {
                "kind": "logistic",
                **save_encoder(self.design.encoder, model_dir),
                "scaling": self.design.scaling,
                "coefficients": self.coefficients,
                "intercept": self.intercept,
            }
        )

    @classmethod
    def load(cls, metadata: dict[str, Any], model_dir: Location) -> LogisticModel:
        layout = FeatureLayout(load_encoder(metadata, model_dir), metadata["scaling"])
        return cls(layout, metadata["coefficients"], metadata["intercept"])

    @property
    def _coefficient_array(self) -> Column:
        return constant(self.coefficients, "array<double>")

    def _with_margin(self, df: DataFrame) -> DataFrame:
        encoder = self.design.encoder
        terms = [literal(self.intercept)]
        for stats, weight in zip(self.design.scaling, self.coefficients, strict=False):
            terms.append(f"{literal(weight)} * {_impute_and_scale(stats)}")
        for name, offset in self.design.starts.items():
            terms.append(
                f"coalesce(_coefficients[{offset} + {encoder.code_column(name)}], 0)"
            )
        encoded_df = encoder.with_codes(df).withColumn(
            "_coefficients", self._coefficient_array
        )
        return encoded_df.selectExpr(
            *map(quoted, df.columns),
            f"{without_whole_stage_codegen(total(terms))} AS _margin",
        )


def _impute_and_scale(stats: Record) -> str:
    median, mean, scale = (
        literal(stats[f"{name}_value"]) for name in ("median", "mean", "scale")
    )
    return f"((coalesce({finite_or_null(quoted(stats['feature']))}, {median}) - {mean}) / {scale})"
