"""Queries that run a streaming job over all available rows of a table and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.queries.modelling import save_full_model
from foldwright.runtime import new_shared_path
from foldwright.sources.inputs import standardize_columns
from foldwright.sources.storage import Location
from foldwright.sources.tables import Tables
from foldwright.streaming.drift import DriftMonitor
from foldwright.streaming.monitors import AucMonitor, IntakeMonitor, LedgerMonitor
from foldwright.streaming.scoring import Scorer


def stream_ledger_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming attempt counts and the latest completed run per model and feature version."""
    return LedgerMonitor(_create_stream_location(spark)).catch_up(
        Tables(spark, data_dir).stream("ledger_arrivals")
    )


def stream_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, values outside the train range and unseen categories per test feature."""
    tables = Tables(spark, data_dir)
    return DriftMonitor(_create_stream_location(spark), tables.train).catch_up(
        tables.stream("test_rows")
    )


def stream_prediction_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, invalid and duplicate row counts and a readiness flag per prediction file."""
    tables = Tables(spark, data_dir)
    return IntakeMonitor(_create_stream_location(spark), tables.template).catch_up(
        tables.stream("test_predictions")
    )


def stream_oof_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate running AUC per experiment, with bounds on the exact value."""
    return AucMonitor(_create_stream_location(spark)).catch_up(
        Tables(spark, data_dir).stream("oof_predictions")
    )


def stream_score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test row once with a saved logistic model fitted on the full training set."""
    tables = Tables(spark, data_dir)
    scorer = Scorer(
        _create_stream_location(spark), save_full_model("logistic", tables.train)
    )
    return scorer.catch_up(
        standardize_columns(tables.stream("test_rows"), tables.id_column)
    )


def _create_stream_location(spark: SparkSession) -> Location:
    return Location(spark, new_shared_path(spark, "stream"))
