"""Queries over the experiment ledger, which has one row per attempt.

A run is completed if its status is exactly ``COMPLETE``. The current run of a model and feature
version is its latest completed one. Runs rank by highest AUC, then lowest standard deviation
across folds, with null metrics last, then by entry order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.json_text import integer_list
from foldwright.functions.sql import array, literal, aliased_columns, quoted
from foldwright.functions.values import finite_or_null, value_or_null
from foldwright.operators.auc import roc_auc
from foldwright.operators.joins import lookup_join
from foldwright.operators.predictions import usable
from foldwright.settings import TREE_FAMILIES, TREE_MODELS
from foldwright.status import BLOCKED, COMPLETE, PARTIAL

MAX_ERROR_LENGTH = 2000

# Sorts the best run first, so a min aggregate selects the best run in any group.
RANK_SORT_KEY = """struct(full_oof_auc IS NULL, -full_oof_auc, std_fold_auc IS NULL, std_fold_auc,
    entry_no IS NULL, entry_no, experiment_id)"""
_STABILITY_SORT_KEY = "struct(std_fold_auc IS NULL, std_fold_auc, entry_no IS NULL, entry_no, experiment_id)"
_IS_PREDICTIVE_MODEL = "model != 'dummy'"


def column_or_null(ledger: DataFrame, column: str) -> str:
    """Return an optional column's name if the ledger has it, otherwise SQL ``NULL``."""
    return column if column in ledger.columns else "NULL"


def get_completed_runs(ledger: DataFrame) -> DataFrame:
    """Return the completed runs, with NaN values replaced by null."""
    return ledger.filter(f"status = '{COMPLETE}'").selectExpr(
        *(f"{value_or_null(field)} AS {quoted(field.name)}" for field in ledger.schema)
    )


def current_runs(ledger: DataFrame) -> DataFrame:
    """Return the latest completed run for each model and feature version.

    Spark also applies the top-1 limit before the shuffle, so models with many runs cause no skew.
    """
    recency_rank = """row_number() OVER (PARTITION BY model, feature_version
        ORDER BY logged_at DESC, entry_no DESC, experiment_id DESC)"""
    return (
        get_completed_runs(ledger)
        .select("*", *aliased_columns(_age=recency_rank))
        .filter("_age = 1")
        .drop("_age")
    )


def get_best_completed_run(ledger: DataFrame) -> str | None:
    """Return the id of the best completed run, including superseded runs."""
    best_run = (
        get_completed_runs(ledger)
        .orderBy(F.expr(RANK_SORT_KEY))
        .select("experiment_id")
        .first()
    )
    return best_run.experiment_id if best_run else None


def get_best_current_runs(ledger: DataFrame, models: Sequence[str]) -> dict[str, str]:
    """Map each given model to the id of its best current run, omitting models without one."""
    best_runs = (
        current_runs(ledger.filter(F.col("model").isin(*models)))
        .groupBy("model")
        .agg(F.expr(f"min_by(experiment_id, {RANK_SORT_KEY})"))
    )
    return dict(best_runs.collect())


def filter_to_current_runs(oof: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the out-of-fold predictions that belong to current runs."""
    current_ids = current_runs(ledger).select("experiment_id")
    return lookup_join(oof, current_ids, ["experiment_id"])


def rank_current_runs(ledger: DataFrame) -> DataFrame:
    """Return the current run per model and feature version, with its scores and 1-based rank."""
    return current_runs(ledger).selectExpr(
        "model",
        "feature_version",
        "experiment_id",
        "logged_at",
        "full_oof_auc",
        "mean_fold_auc",
        "std_fold_auc",
        "training_seconds",
        f"row_number() OVER (ORDER BY {RANK_SORT_KEY}) AS place",
    )


def get_best_runs_per_model(ledger: DataFrame) -> DataFrame:
    """Return each model's best overall run, used for submissions, and its best current run."""
    run_struct = f"struct({RANK_SORT_KEY} AS rank, experiment_id, full_oof_auc)"
    return (
        get_completed_runs(ledger)
        .groupBy("model", "feature_version")
        .agg(
            *aliased_columns(
                size="count(*)",
                best=f"min({run_struct})",
                latest=f"max_by({run_struct}, struct(logged_at, entry_no, experiment_id))",
            )
        )
        .groupBy("model")
        .agg(
            *aliased_columns(
                completed_count="sum(size)", best="min(best)", current="min(latest)"
            )
        )
        .selectExpr(
            "model",
            "completed_count",
            "best.experiment_id AS best_experiment_id",
            "best.full_oof_auc AS best_auc",
            "current.experiment_id AS current_experiment_id",
            "current.full_oof_auc AS current_auc",
            "best.experiment_id != current.experiment_id AS superseded",
        )
    )


def get_recent_failures(ledger: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest ``count`` failures of each kind, ``historical`` and ``unresolved``.

    A failure is historical if a current run has the same ``planned_experiment_id``. ``age`` ranks
    each kind in reverse append order, starting at 1.
    """
    arrival_cols = ", ".join(
        column_or_null(ledger, name) for name in ("arrival_no", "after_arrival_no")
    )
    completed_plans = (
        current_runs(ledger)
        .selectExpr("planned_experiment_id", "true AS fulfilled")
        .distinct()
    )
    failed_runs = ledger.filter(f"NOT status <=> '{COMPLETE}'")
    failures = lookup_join(
        failed_runs, completed_plans, ["planned_experiment_id"], how="left"
    ).selectExpr(
        "experiment_id",
        "if(fulfilled, 'historical', 'unresolved') AS kind",
        "entry_no",
        "planned_experiment_id",
        "status",
        f"struct(bigint(coalesce({arrival_cols})), entry_no, experiment_id) AS _appended",
    )
    kind_counts = failures.groupBy("kind").agg(*aliased_columns(kind_count="count(*)"))
    recency_rank = "row_number() OVER (PARTITION BY kind ORDER BY _appended DESC)"
    latest = failures.select("*", *aliased_columns(age=recency_rank)).filter(
        f"age <= {count}"
    )
    latest_with_counts = latest.join(F.broadcast(kind_counts), "kind")
    return latest_with_counts.select(*failures.columns, "kind_count", "age").drop(
        "_appended"
    )


def compute_fold_difficulty(ledger: DataFrame) -> DataFrame:
    """Compute each fold's mean AUC over current non-dummy runs and flag the lowest-scoring fold."""
    return (
        current_runs(ledger)
        .agg(*aliased_columns(folds=_fold_means_expr(ledger)))
        .selectExpr("inline(folds)", f"{_hardest_fold_expr('folds')} AS hardest")
        .selectExpr("fold", "run_count", "mean_auc", "fold <=> hardest AS is_hardest")
    )


def summarize_baselines(ledger: DataFrame, planned_count: int) -> DataFrame:
    """Return a one-row summary of baseline results from the current runs."""

    def best_auc_expr(condition: str) -> str:
        return f"max(full_oof_auc) FILTER (WHERE {condition})"

    def native_auc_expr(version: str) -> str:
        return best_auc_expr(f"model = 'gbt_native' AND feature_version = '{version}'")

    tree_auc = best_auc_expr(f"model IN ({', '.join(map(literal, TREE_MODELS))})")
    logistic_auc = best_auc_expr("model = 'logistic'")
    return current_runs(ledger).agg(
        *aliased_columns(
            status=f"""CASE WHEN count(*) >= {planned_count} THEN '{COMPLETE}'
                WHEN count(*) > 0 THEN '{PARTIAL}' ELSE '{BLOCKED}' END""",
            current_count="count(*)",
            best_experiment_id=f"min_by(experiment_id, {RANK_SORT_KEY})",
            best_auc="max(full_oof_auc)",
            steadiest_experiment_id=f"""min_by(experiment_id, {_STABILITY_SORT_KEY})
                FILTER (WHERE {_IS_PREDICTIVE_MODEL})""",
            tree_gain=f"{tree_auc} - {logistic_auc}",
            ablation_gain=f"{native_auc_expr('missing_v1')} - {native_auc_expr('raw_v1')}",
            hardest_fold=_hardest_fold_expr(_fold_means_expr(ledger)),
        )
    )


def with_refit_rounds(runs: DataFrame) -> DataFrame:
    """Add each run's tree count for a full refit: the median best iteration across its folds.

    A ``gbt_text`` run is flagged if at least five folds reached that family's round limit, since
    more trees might have scored better.
    """
    median = "(counts[(size(counts) - 1) DIV 2] + counts[size(counts) DIV 2]) / 2"
    folds_at_limit = f"size(filter(counts, trees -> trees = {TREE_FAMILIES['gbt_text'].round_limit}))"
    parsed_runs = runs.select(
        "*", *aliased_columns(counts=f"sort_array({integer_list('best_iterations')})")
    )
    return parsed_runs.select(
        *map(quoted, runs.columns),
        *aliased_columns(
            fold_count="size(counts)",
            refit_rounds=f"if(size(counts) > 0, try_cast(greatest({median}, 1) AS INT), NULL)",
            iteration_limited=f"model = 'gbt_text' AND {folds_at_limit} >= 5",
        ),
    )


def reconcile_scores(ledger: DataFrame, oof: DataFrame) -> DataFrame:
    """Compare each run's recorded AUC with the AUC recomputed from its stored predictions."""
    recorded = get_completed_runs(ledger).select(
        "experiment_id",
        *aliased_columns(in_ledger="true", recorded_auc=finite_or_null("full_oof_auc")),
    )
    recomputed = roc_auc(usable(oof), ["experiment_id"])
    return recorded.join(recomputed, "experiment_id", "full").selectExpr(
        "experiment_id",
        """CASE WHEN row_count IS NULL THEN 'ledger'
            WHEN in_ledger THEN 'both' ELSE 'predictions' END AS found_in""",
        "coalesce(row_count, 0) AS row_count",
        "recorded_auc",
        "auc AS recomputed_auc",
        "auc - recorded_auc AS auc_difference",
    )


def validate_incoming_entries(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deduplicate incoming entries and add ``refusal``: the rejection reason, or null if valid."""
    first_entries = (
        incoming.groupBy("experiment_id")
        .agg(*aliased_columns(arrival_no="min(arrival_no)"))
        .join(
            ledger.selectExpr("experiment_id", "true AS known"), "experiment_id", "left"
        )
        .selectExpr("arrival_no", "known IS NOT NULL AS _recorded")
    )
    rejection_reason = """CASE WHEN experiment_id IS NULL THEN 'null_id'
        WHEN _recorded IS NULL THEN 'claimed_by_earlier_arrival'
        WHEN _recorded THEN 'already_recorded' END"""
    return (
        incoming.withColumn(
            "error_text", F.expr(f"left(error_text, {MAX_ERROR_LENGTH})")
        )
        .distinct()
        .join(first_entries, "arrival_no", "left")
        .select(
            *map(quoted, incoming.columns), *aliased_columns(refusal=rejection_reason)
        )
    )


def _fold_means_expr(ledger: DataFrame) -> str:
    """Build a SQL aggregate with one (mean_auc, fold, run_count) struct per fold AUC column."""
    matches = (re.fullmatch(r"fold_(\d+)_auc", name) for name in ledger.columns)
    return array(
        f"""struct(avg({match[0]}) FILTER (WHERE {_IS_PREDICTIVE_MODEL}) AS mean_auc, {match[1]} AS fold,
            count({match[0]}) FILTER (WHERE {_IS_PREDICTIVE_MODEL}) AS run_count)"""
        for match in matches
        if match
    )


def _hardest_fold_expr(fold_means: str) -> str:
    return f"array_min(filter({fold_means}, entry -> entry.mean_auc IS NOT NULL)).fold"
