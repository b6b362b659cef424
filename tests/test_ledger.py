"""Tests for experiment ledger queries, with hand-computed expected results."""

import math
from datetime import UTC, datetime

import pytest

from foldwright.operators import importance, ledger
from foldwright.plans.reports import write_baseline_report
from foldwright.runtime import create_dataframe
from foldwright.sources.schemas import TABLE_SCHEMAS
from tests.support import rows, table

COLUMN_NAMES = (
    """experiment_id day status model feature_version planned_experiment_id full_oof_auc
    std_fold_auc fold_0_auc fold_1_auc best_iterations""".split()
)
# Listed in insertion order. "late" is inserted last but has the earliest logged_at timestamp.
ATTEMPTS = [
    (
        "old",
        2,
        "COMPLETE",
        "gbt_text",
        "raw_v1",
        "P1",
        0.9,
        0.1,
        0.9,
        0.9,
        str([1500] * 5),
    ),
    (
        "new",
        2,
        "COMPLETE",
        "gbt_text",
        "raw_v1",
        "P2",
        0.8,
        0.2,
        0.7,
        0.6,
        "[4, 1, 2, 9]",
    ),
    ("lin", 3, "COMPLETE", "logistic", "raw_v1", None, 0.8, 0.1, 0.9, math.nan, "[0]"),
    (
        "nan",
        3,
        "COMPLETE",
        "logistic",
        "missing_v1",
        "P3",
        math.nan,
        0.0,
        None,
        None,
        "[1,",
    ),
    ("flat", 3, "COMPLETE", "dummy", "raw_v1", "P4", 0.8, None, 0.1, 0.5, None),
    ("mended", 9, "FAILED", "gbt_text", "raw_v1", "P2", *[None] * 5),
    ("lower", 9, "complete", "gbt_text", "raw_v1", "P1", 1.0, *[None] * 4),
    ("blank", 9, None, "logistic", "raw_v1", None, *[None] * 5),
    ("late", 1, "COMPLETE", "logistic", "raw_v1", "P5", 0.8, 0.1, 0.1, 0.1, "[]"),
]


@pytest.fixture(scope="module")
def attempts(spark):
    entries = [dict(zip(COLUMN_NAMES, attempt, strict=True)) for attempt in ATTEMPTS]
    for entry_no, entry in enumerate(entries, start=1):
        entry |= {
            "entry_no": entry_no,
            "logged_at": datetime(2026, 1, entry["day"], tzinfo=UTC),
        }
    return create_dataframe(spark, entries, TABLE_SCHEMAS["experiment_ledger"])


def test_current_runs_rank_by_auc_then_fold_stddev(attempts):
    assert rows(
        ledger.rank_current_runs(attempts), "place", "experiment_id", "full_oof_auc"
    ) == [
        (1, "lin", 0.8),
        (2, "new", 0.8),
        (3, "flat", 0.8),
        (4, "nan", None),
    ]


def test_returns_best_overall_and_best_current_run_per_model(attempts):
    assert rows(ledger.get_best_runs_per_model(attempts)) == [
        ("dummy", 1, "flat", 0.8, "flat", 0.8, False),
        ("gbt_text", 2, "old", 0.9, "new", 0.8, True),
        ("logistic", 3, "lin", 0.8, "lin", 0.8, False),
    ]


def test_failure_is_resolved_only_by_current_run_of_same_planned_experiment(attempts):
    assert rows(
        ledger.get_recent_failures(attempts),
        "experiment_id",
        "kind",
        "kind_count",
        "age",
    ) == [
        ("blank", "unresolved", 2, 1),
        ("lower", "unresolved", 2, 2),
        ("mended", "historical", 1, 1),
    ]


def test_fold_difficulty_ignores_dummy_model_and_missing_scores(attempts):
    assert rows(ledger.compute_fold_difficulty(attempts)) == [
        (0, 2, 0.8, False),
        (1, 1, 0.6, True),
        *((fold, 0, None, False) for fold in (2, 3, 4)),
    ]


def test_refit_rounds_are_median_of_valid_best_iterations(attempts):
    refits = ledger.with_refit_rounds(ledger.get_completed_runs(attempts))
    assert rows(
        refits, "experiment_id", "fold_count", "refit_rounds", "iteration_limited"
    ) == [
        ("flat", 0, None, False),
        ("late", 0, None, False),
        ("lin", 1, 1, False),
        ("nan", 0, None, False),
        ("new", 4, 3, False),
        ("old", 5, 1500, True),
    ]


def test_reconciles_logged_and_recomputed_scores(spark, attempts):
    predictions = [
        ("new", 1, 0.5),
        ("new", 0, 0.5),
        ("new", 0, 0.1),
        ("new", 0, 7.0),
        ("lower", 1, 0.5),
    ]
    oof = table(
        spark, "experiment_id string, target int, prediction double", predictions
    )
    result = ledger.reconcile_scores(attempts, oof.selectExpr("*", "0 AS fold"))
    assert rows(result.filter("experiment_id IN ('new', 'lower', 'nan')")) == [
        ("lower", "predictions", 1, None, None, None),
        ("nan", "ledger", 0, None, None, None),
        ("new", "both", 3, 0.8, 0.75, pytest.approx(-0.05)),
    ]


def test_feature_importances_are_normalized_per_fold(spark, attempts):
    importance_rows = [("old", 0, "x", 3.0), ("old", 0, "x", 3.0), ("old", 0, "y", 1.0)]
    importance_rows += [
        ("new", 0, "x", 50.0),
        ("new", 0, "y", 50.0),
        ("mended", 0, "y", 9.0),
    ]
    result = importance.importance_by_model(
        table(spark, TABLE_SCHEMAS["run_importances"], importance_rows), attempts
    )
    assert rows(result, "model", "feature", "mean_share") == [
        ("gbt_text", "x", 0.625),
        ("gbt_text", "y", 0.375),
    ]


def test_recent_failures_are_ranked_in_reverse_append_order(spark, workspace, attempts):
    store = workspace.ledger
    store.start_from(attempts)
    arrivals = [{"arrival_no": i, "experiment_id": name} for i, name in enumerate("ba")]
    store.append_arrivals(
        create_dataframe(spark, arrivals, TABLE_SCHEMAS["ledger_arrivals"])
    )
    store.record([{"experiment_id": "own", "status": "FAILED"}])
    failures_df = ledger.get_recent_failures(store.read(), count=4).filter(
        "kind = 'unresolved'"
    )
    assert rows(failures_df, "age", "experiment_id") == [
        (1, "own"),
        (2, "a"),
        (3, "b"),
        (4, "blank"),
    ]


def test_baseline_report_lists_every_current_run(workspace):
    runs = [
        {"experiment_id": f"{i}", "model": f"{i}", "status": "COMPLETE"}
        for i in range(150)
    ]
    workspace.ledger.record(runs)
    write_baseline_report(
        workspace, workspace.ledger.read(), workspace.oof_predictions()
    )
    assert (
        len((workspace / "reports/baseline_report.json").read_json()["scores"]) == 150
    )
