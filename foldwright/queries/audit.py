"""Data quality and profiling queries for the train and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators import drift, duplicates, kinds, label, profile
from foldwright.operators.layout import ValueCounts, union_train_test
from foldwright.operators.missing import MissingPatterns
from foldwright.sources.tables import Tables


def input_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts for the three inputs and validation failures that would block a stage."""
    return Tables(spark, folder).inputs().checks()


def feature_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each feature as numerical or categorical and report its distinct count."""
    return kinds.infer_feature_kinds(Tables(spark, folder).train)


def column_profile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return completeness, cardinality, mode and warning flags for each train column."""
    return profile.profile_value_counts(
        ValueCounts.of(Tables(spark, folder)["train_rows"])
    )


def column_profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quantiles, moments and infinite/negative/outlier counts per train column."""
    return profile.profile_numeric_columns(Tables(spark, folder)["train_rows"])


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full profile of each train column, as written by the audit."""
    return profile.column_summary(ValueCounts.of(Tables(spark, folder)["train_rows"]))


def outlier_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find train values more than three interquartile ranges below Q1 or above Q3."""
    return profile.find_outliers(Tables(spark, folder).train)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of every train and test column without shuffling values."""
    tables = Tables(spark, folder)
    splits = tables["train_rows"], tables["test_rows"]
    return union_train_test(*map(profile.profile_approx_distinct, splits))


def approx_quantile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the numeric features in train and test, scanning each once."""
    tables = Tables(spark, folder)
    return union_train_test(
        *map(profile.profile_approx_quantiles, (tables.train, tables.test))
    )


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class distribution of the train set."""
    return label.compute_label_balance(Tables(spark, folder).train)


def id_target_spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Spearman correlation of id and label. Values far from 0 indicate leakage."""
    return label.id_target_spearman(Tables(spark, folder).train)


def rolling_positive_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling positive rate in id order, where batches appear as step changes."""
    return label.compute_rolling_positive_rate(Tables(spark, folder).train)


def train_test_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compare train and test on each feature's cardinality, missing rate, and range or categories."""
    tables = Tables(spark, folder)
    counts = ValueCounts.of(tables.train.drop("id", "target"), tables.test)
    return drift.train_test_summary(counts)


def category_support_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Find categories that appear only in train or only in test."""
    tables = Tables(spark, folder)
    return drift.category_support_difference(tables.train, tables.test)


def missing_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's missing rate in train, in test and per class."""
    tables = Tables(spark, folder)
    return MissingPatterns.of(tables.train, tables.test).by_column()


def missing_row_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise missing feature counts per train row and their correlation with the label."""
    return MissingPatterns.of(Tables(spark, folder).train).row_summary()


def missing_patterns_top(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most common combinations of missing features."""
    return MissingPatterns.of(Tables(spark, folder).train).top_patterns()


def co_missing_pairs_top(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 feature pairs that are most often missing together."""
    return MissingPatterns.of(Tables(spark, folder).train).top_pairs()


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with duplicate features, label conflicts and train/test overlap."""
    tables = Tables(spark, folder)
    return duplicates.duplicate_summary(tables.train, tables.test).drop(
        "exact_duplicate_count"
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return train rows with identical features, labelled by duplicate group."""
    return duplicates.duplicate_groups(Tables(spark, folder).train)


def row_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 64-bit hash of the features of every train and test row."""
    tables = Tables(spark, folder)
    return duplicates.compute_row_hashes(tables.train, tables.test)


def train_test_overlap_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find test rows whose features also occur in train, with the matching train label counts."""
    tables = Tables(spark, folder)
    return duplicates.find_train_test_overlap(tables.train, tables.test)


def id_batch_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect id ranges separated by change points in the positive rate."""
    return label.detect_id_batches(Tables(spark, folder).train)


def feature_drift_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance between each feature's train and test distributions."""
    tables = Tables(spark, folder)
    return drift.drift_distance(
        ValueCounts.of(tables.train.drop("id", "target"), tables.test)
    )
