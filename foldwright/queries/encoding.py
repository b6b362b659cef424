"""Feature engineering and encoding queries, with preprocessing fitted on each training split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators import encoders, kinds, scaling
from foldwright.operators.features import aligned_features
from foldwright.operators.layout import union_train_test
from foldwright.runtime import materialize
from foldwright.sources.tables import Tables

_SCORING_ROW_KEYS = ["fold", "side", "id"]


def features_missing_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw train and test features with missing-value indicators."""
    tables = Tables(spark, folder)
    return union_train_test(
        *aligned_features(tables.train.drop("target"), tables.test, "missing_v1")
    )


def feature_kinds_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Classify features as numerical or categorical using each fold's training split."""
    return kinds.infer_feature_kinds_by_fold(Tables(spark, folder).folded)


def fold_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category vocabularies for each fold."""
    return encoders.build_vocabularies(*_load_folds_and_kinds(Tables(spark, folder)))


def fold_numeric_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-fold imputation and scaling statistics for numerical features."""
    return scaling.compute_numeric_statistics(
        *_load_folds_and_kinds(Tables(spark, folder))
    )


def impute_and_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Impute and standardise each train row's numerical features using the other folds."""
    return scaling.impute_and_scale(*_load_folds_and_kinds(Tables(spark, folder)))


def encode_text_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Encode train and test categorical features as strings, with a missing-value sentinel."""
    tables = Tables(spark, folder)
    combined_df = union_train_test(tables.train, tables.test)
    return encoders.unpivot_categories(
        combined_df, kinds.get_categorical_fields(tables.train), ["side", "id"]
    )


def encode_known_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fold's scoring rows, with categories unseen in training set to null."""
    encoder, scoring_df = _prepare_encoder_and_scoring_rows(Tables(spark, folder))
    return encoder.known_categories(scoring_df, _SCORING_ROW_KEYS)


def encode_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each fold's scoring rows as numeric features, using ordinal category codes."""
    encoder, scoring_df = _prepare_encoder_and_scoring_rows(Tables(spark, folder))
    return encoder.ordinal(scoring_df, _SCORING_ROW_KEYS)


def encode_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each train row's active one-hot indices, using vocabularies from the other folds."""
    train_df, fold_kinds = _load_folds_and_kinds(Tables(spark, folder))
    return encoders.fit_encoder(train_df, fold_kinds).one_hot(train_df, ["id", "fold"])


def _load_folds_and_kinds(
    tables: Tables,
) -> tuple[DataFrame, list[kinds.FitFeatureKinds]]:
    """Materialize the train/fold join for reuse and return it with per-fold feature kinds."""
    train_df = materialize(tables.folded)
    return train_df, kinds.classify_features(train_df)


def _prepare_encoder_and_scoring_rows(
    tables: Tables,
) -> tuple[encoders.Encoder, DataFrame]:
    train_df, fold_kinds = _load_folds_and_kinds(tables)
    return encoders.fit_encoder(train_df, fold_kinds), encoders.build_scoring_rows(
        train_df, tables.test
    )
