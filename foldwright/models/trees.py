"""Gradient-boosted trees using Spark's GBTClassifier, with early stopping on validation AUC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from foldwright.errors import InvalidDataError
from foldwright.functions.sql import (
    array,
    literal,
    aliased_columns,
    quoted,
    without_whole_stage_codegen,
)
from foldwright.functions.values import MISSING_MARKER, to_category_string, is_missing
from foldwright.models.base import (
    MODEL_METADATA_FILE,
    VECTOR_COLUMN,
    Model,
    load_encoder,
    save_encoder,
)
from foldwright.models.capacity import fit_throttled, limit_heap_growth
from foldwright.models.training import TrainingSet
from foldwright.operators.auc import roc_auc
from foldwright.operators.encoders import UNSEEN_CODE, Encoder
from foldwright.runtime import materialize
from foldwright.settings import TreeSettings
from foldwright.sources.storage import Location

# Infinities are clamped to an extreme value that still allows a midpoint without overflow. Missing
# values get a sentinel below that range, so that a split can isolate them.
LARGEST_NUMBER = 1e300
MISSING_NUMBER = -4 * LARGEST_NUMBER
# Spark keeps one bin per unordered category at every node and does not scale much beyond this.
MOST_CATEGORIES = 100_000
# Number of trees evaluated in one pass over the validation data.
TREES_PER_PASS = 25


@dataclass(frozen=True)
class TreeVectorizer:
    """Assembles vectors with one entry per feature. Each category has a distinct code."""

    categories: str
    encoder: Encoder

    def arities(self, row_count: int) -> dict[str, int]:
        """Return the number of values of each feature that is split as an unordered categorical.

        Spark does not allow more values than rows, so a feature with a distinct category in every
        row is treated as ordinal instead.
        """
        if self.categories == "ordinal":
            return {}
        sizes = {
            name: dictionary.size for name, dictionary in self.encoder.fits[0].items()
        }
        arities = {name: size + 1 for name, size in sizes.items() if size < row_count}
        if high_cardinality := [
            name for name, arity in arities.items() if arity > MOST_CATEGORIES
        ]:
            raise InvalidDataError(
                f"too many categories for unordered splits in {', '.join(high_cardinality)}; "
                "group them, leave them out or use ordinal codes"
            )
        return arities

    def with_vector(
        self, df: DataFrame, arities: Mapping[str, int] | None = None
    ) -> DataFrame:
        feature_array = array(
            f"double({self._entry(df.schema[name])})" for name in self.encoder.features
        )
        vector = array_to_vector(F.expr(without_whole_stage_codegen(feature_array)))
        vector = vector.alias(VECTOR_COLUMN, metadata=self._metadata(arities or {}))
        vectors_df = self.encoder.with_codes(df).select("*", vector)
        return vectors_df.selectExpr(*map(quoted, df.columns), VECTOR_COLUMN)

    def _metadata(self, arities: Mapping[str, int]) -> dict[str, Any]:
        """Build the ML attribute metadata that marks unordered vector entries as nominal."""
        features = self.encoder.features
        nominal = [
            {"idx": features.index(name), "num_vals": arity}
            for name, arity in arities.items()
        ]
        attributes = {"attrs": {"nominal": nominal}} if nominal else {}
        return {"ml_attr": {**attributes, "num_attrs": len(features)}}

    def _entry(self, field: StructField) -> str:
        if field.name not in self.encoder.fits[0]:
            clamped = f"greatest(-{LARGEST_NUMBER}, least({LARGEST_NUMBER}, {quoted(field.name)}))"
            return f"if({is_missing(field)}, {MISSING_NUMBER}, {clamped})"
        code = self.encoder.code_column(field.name)
        if self.categories == "ordinal":
            return f"coalesce({code}, {UNSEEN_CODE})"
        dictionary = self.encoder.fits[0][field.name]
        if self.categories == "native":
            is_marker = f"{to_category_string(field)} = {literal(MISSING_MARKER)}"
            missing_condition = (
                is_missing(field) if dictionary.marker_is_value else is_marker
            )
            code = f"if({missing_condition}, NULL, {code})"
        return f"coalesce({code}, {dictionary.size})"


@dataclass(frozen=True)
class TreeModel(Model):
    """Gradient-boosted trees. With early stopping, ``curve`` holds the validation AUC per round."""

    inputs: TreeVectorizer
    classifier: GBTClassificationModel
    curve: Sequence[float] = ()

    @classmethod
    def fit(
        cls, training: TrainingSet, fit_index: int, params: TreeSettings, rounds: int
    ) -> TreeModel:
        """Train for a fixed number of boosting rounds."""
        vectorizer, estimator, train_df = _prepare_fit(training, fit_index, params)
        row_count = training.kinds[fit_index].row_count
        return cls(
            vectorizer, fit_throttled(estimator.setMaxIter(rounds), train_df, row_count)
        )

    @classmethod
    def fit_with_early_stopping(
        cls, training: TrainingSet, fold: int, params: TreeSettings
    ) -> TreeModel:
        """Train with early stopping and keep the trees up to the best validation AUC.

        GBTClassifier can neither monitor AUC nor resume training. With a fixed seed, retraining
        reproduces the earlier trees, so the round count is doubled until the patience is exhausted
        and only the new trees are scored.

        Validation rows are used only to select the number of trees. If the fold is missing a
        class, AUC is undefined and all trees up to the round limit are kept.
        """
        vectorizer, estimator, train_df = _prepare_fit(training, fold, params)
        tracker = ValidationAucTracker(
            vectorizer.with_vector(training.held_out_rows(fold)), params.patience
        )
        rounds = params.patience
        row_count = training.kinds[fold].row_count
        with limit_heap_growth(training.spark):
            while True:
                rounds = (
                    2 * rounds
                    if 4 * rounds <= params.round_limit
                    else params.round_limit
                )
                classifier = fit_throttled(
                    estimator.setMaxIter(rounds), train_df, row_count
                )
                curve = tracker.follow(classifier)
                best_num_trees = best_round(curve) if curve else rounds
                if (
                    rounds == params.round_limit
                    or rounds - best_num_trees >= params.patience
                ):
                    return cls(
                        vectorizer, truncate_ensemble(classifier, best_num_trees), curve
                    )

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        return self.score_vectors(self.inputs.with_vector(df), output_col).drop(
            VECTOR_COLUMN
        )

    def score_vectors(self, vectors_df: DataFrame, output_col: str) -> DataFrame:
        """Score rows that already have this model's feature vector, keeping the vector column."""
        classifier = self.classifier.setFeaturesCol(VECTOR_COLUMN).setProbabilityCol(
            "_probabilities"
        )
        # Spark skips output columns whose name is empty.
        classifier.setRawPredictionCol("").setPredictionCol("")
        scored_df = classifier.transform(vectors_df)
        positive_probability = vector_to_array(F.col("_probabilities"))[1]
        return scored_df.withColumn(output_col, positive_probability).drop(
            "_probabilities"
        )

    @property
    def rounds(self) -> int:
        return self.classifier.getNumTrees

    def importances(self) -> dict[str, float]:
        features = self.inputs.encoder.features
        importances = self.classifier.featureImportances.toArray().tolist()
        return dict.fromkeys(features, 0.0) | dict(
            zip(features, importances, strict=False)
        )

    def save(self, model_dir: Location) -> None:
        self.classifier.save((model_dir / "classifier").uri)
        encoder_metadata = save_encoder(self.inputs.encoder, model_dir)
        metadata = {
            "kind": "trees",
            "categories": self.inputs.categories,
            **encoder_metadata,
        }
        (model_dir / MODEL_METADATA_FILE).write_json(metadata)

    @classmethod
    def load(cls, metadata: dict[str, Any], model_dir: Location) -> TreeModel:
        encoder = load_encoder(metadata, model_dir)
        vectorizer = TreeVectorizer(metadata["categories"], encoder)
        return cls(
            vectorizer, GBTClassificationModel.load((model_dir / "classifier").uri)
        )


class ValidationAucTracker:
    """Tracks the exact validation AUC after each boosting round, scoring each tree only once."""

    def __init__(self, held_out: DataFrame, patience: int):
        self._vectors = held_out.select("id", "target", VECTOR_COLUMN)
        self._patience = patience
        self._rows = self._vectors.withColumn("margin", F.lit(0.0))
        self._curve: list[float] = []

    def follow(self, classifier: GBTClassificationModel) -> Sequence[float]:
        """Score new trees until early stopping triggers and return the AUC per round.

        The result is empty if the validation data has only one class.
        """
        weighted_trees = list(
            zip(classifier.trees, classifier.treeWeights, strict=True)
        )
        for batch in batched(weighted_trees[len(self._curve) :], TREES_PER_PASS):
            self._curve += self._scores(batch)
            if (
                not self._curve
                or len(self._curve) - best_round(self._curve) >= self._patience
            ):
                break
        return truncate_at_early_stop(self._curve, self._patience)

    def _scores(
        self, batch: Sequence[tuple[DecisionTreeRegressionModel, float]]
    ) -> list[float]:
        df, terms = self._rows, []
        for i, (tree, weight) in enumerate(batch):
            df = (
                tree.setFeaturesCol(VECTOR_COLUMN)
                .setPredictionCol(f"tree_{i}")
                .transform(df)
            )
            terms.append(f"{literal(weight)} * tree_{i}")
        # aggregate() computes the cumulative margins in one projection and avoids code generation.
        margins = f"""aggregate({array(terms)}, array(margin),
            (sums, step) -> concat(sums, array(element_at(sums, -1) + step)),
            sums -> slice(sums, 2, {len(terms)}))"""
        margins_df = materialize(
            df.select("id", "target", *aliased_columns(margins=margins))
        )
        last_margin_df = margins_df.select(
            "id", *aliased_columns(margin="element_at(margins, -1)")
        )
        self._rows = self._vectors.join(last_margin_df, "id")
        auc_df = roc_auc(
            margins_df.selectExpr(
                "target", "posexplode(margins) AS (tree_no, prediction)"
            ),
            ["tree_no"],
        )
        return [
            auc for _, auc in sorted(auc_df.select("tree_no", "auc").dropna().collect())
        ]


def best_round(curve: Sequence[float]) -> int:
    """Return the smallest number of trees that reaches the highest score."""
    return curve.index(max(curve)) + 1


def truncate_at_early_stop(curve: Sequence[float], patience: int) -> Sequence[float]:
    """Truncate the curve after ``patience`` consecutive rounds without improvement."""
    best_index = 0
    for i, score in enumerate(curve):
        if score > curve[best_index]:
            best_index = i
        if i - best_index >= patience:
            return curve[: i + 1]
    return curve


def truncate_ensemble(
    classifier: GBTClassificationModel, num_trees: int
) -> GBTClassificationModel:
    """Return a model with the first ``num_trees`` trees, using a JVM-only constructor."""
    if num_trees == classifier.getNumTrees:
        return classifier
    java_model = classifier._java_obj
    return GBTClassificationModel(
        classifier._new_java_obj(
            "org.apache.spark.ml.classification.GBTClassificationModel",
            classifier.uid,
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
        )
    )


def _prepare_fit(
    training: TrainingSet, fit_index: int, params: TreeSettings
) -> tuple[TreeVectorizer, GBTClassifier, DataFrame]:
    vectorizer = TreeVectorizer(params.categories, training.encoder(fit_index))
    arities = vectorizer.arities(training.kinds[fit_index].row_count)
    estimator = GBTClassifier(
        featuresCol=VECTOR_COLUMN,
        labelCol="target",
        maxDepth=params.depth,
        minInstancesPerNode=params.min_leaf_rows,
        subsamplingRate=params.row_share,
        featureSubsetStrategy=str(float(params.feature_share)),
        stepSize=params.rate,
        maxBins=max([params.bins, *arities.values()]),
        seed=training.settings.seed,
    )
    return (
        vectorizer,
        estimator,
        training.matrix(fit_index, partial(vectorizer.with_vector, arities=arities)),
    )
