"""Queries that assign cross-validation folds and validate stored assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators import duplicates, folds
from foldwright.sources.tables import Tables


def ordered_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign unshuffled stratified folds by splitting each class into ranges ordered by id."""
    return folds.assign_ordered_folds(Tables(spark, folder).train)


def fold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size and class balance of each stored fold."""
    return folds.summarize_fold_balance(Tables(spark, folder)["fold_assignments"])


def fold_file_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each archived fold file against the current training data."""
    tables = Tables(spark, folder)
    return folds.check_fold_files(tables["archived_folds"], tables.train)


def fold_file_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that differ between each archived fold file and the stored folds."""
    tables = Tables(spark, folder)
    return folds.compare_fold_files(
        tables["archived_folds"], tables["fold_assignments"]
    )


def fold_duplicate_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each fold's held-out rows that have a duplicate in its training split."""
    return duplicates.summarize_fold_leakage(Tables(spark, folder).folded)
