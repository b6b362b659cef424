"""Generate the baseline report and stage summary. Missing metrics are shown as unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import aliased_columns
from foldwright.operators import ledger as runs
from foldwright.operators.blending import prediction_correlation, pivot_oof_predictions
from foldwright.operators.documents import get_latest_submission
from foldwright.operators.duplicates import has_duplicates
from foldwright.operators.label import compute_rolling_rate_range
from foldwright.plans import markdown
from foldwright.plans.experiments import BASELINES
from foldwright.runtime import Record, collect_records, run_concurrently
from foldwright.settings import PREDICTIVE_MODELS
from foldwright.sources.workspace import Workspace


def write_correlation(
    workspace: Workspace, ledger: DataFrame, oof: DataFrame
) -> list[Record]:
    """Correlate the model families' best current runs, and write the matrix unless it is empty."""
    best_runs = runs.get_best_current_runs(ledger, PREDICTIVE_MODELS)
    cells = prediction_correlation(
        pivot_oof_predictions(oof, best_runs, PREDICTIVE_MODELS), PREDICTIVE_MODELS
    )
    if cells:
        (workspace / "experiments/oof_prediction_correlation.csv").write_csv(
            list(cells[0]), cells
        )
    return cells


def write_baseline_report(
    workspace: Workspace, ledger: DataFrame, oof: DataFrame
) -> Record:
    """Write the baseline report as Markdown and JSON, and return the baseline summary."""
    (baseline_summary,), scores, failures, correlation = run_concurrently(
        workspace.spark,
        lambda: collect_records(runs.summarize_baselines(ledger, len(BASELINES))),
        lambda: _build_score_table(ledger),
        lambda: collect_records(runs.get_recent_failures(ledger)),
        lambda: write_correlation(workspace, ledger, oof),
    )
    failures.sort(key=lambda row: -row["age"])
    sections = {
        "Answers": markdown.bullet_list(baseline_summary),
        "Current runs, best first": markdown.table(scores),
        "Correlation of out-of-fold predictions": markdown.table(
            _pivot_to_matrix(correlation)
        ),
        "Unresolved failures": _format_failure_table(failures, "unresolved"),
        "Historical failures, since made good": _format_failure_table(
            failures, "historical"
        ),
    }
    text = markdown.report("Baselines", baseline_summary["status"], sections)
    (workspace / "reports/baseline_report.md").write_text(text)
    (workspace / "reports/baseline_report.json").write_json(
        {
            **baseline_summary,
            "scores": scores,
            "correlation": correlation,
            "failures": failures,
        }
    )
    return baseline_summary


def compute_data_stats(train: DataFrame, test: DataFrame) -> Record:
    """Compute dataset statistics for the stage summary from the train and test tables."""
    train_stats_df = train.selectExpr(
        "count(*) AS train_count", "avg(target) AS positive_rate"
    )
    (train_stats,), test_count, duplicate_risk, (rolling_stats,) = run_concurrently(
        train.sparkSession,
        lambda: collect_records(train_stats_df),
        test.count,
        lambda: has_duplicates(train),
        lambda: collect_records(compute_rolling_rate_range(train)),
    )
    return {
        **train_stats,
        "test_count": test_count,
        "duplicate_risk": duplicate_risk,
        **rolling_stats,
    }


def load_audited_data_stats(workspace: Workspace) -> Record:
    """Load dataset statistics for the stage summary from the stored audit, avoiding a rescan."""
    summary = workspace.data_summary.read_json()
    duplicate_count = summary.get("duplicate_audit", {}).get("feature_duplicate_count")
    return {
        "train_count": summary.get("train_count"),
        "test_count": summary.get("test_count"),
        "missing_feature_count": summary.get("missing_audit", {}).get(
            "missing_feature_count"
        ),
        "duplicate_risk": None if duplicate_count is None else duplicate_count > 0,
        **summary.get("label_audit", {}),
    }


def write_stage_summary(
    workspace: Workspace, data_stats: Record, ledger: DataFrame, documents: DataFrame
) -> Record:
    """Write and return a summary of data, leakage risks, best baseline and latest submission."""
    submission_df = get_latest_submission(documents).drop("readable", "created_at")
    scores, submissions, (baseline_summary,), failures = run_concurrently(
        workspace.spark,
        lambda: _build_score_table(ledger),
        lambda: collect_records(submission_df),
        lambda: collect_records(runs.summarize_baselines(ledger, len(BASELINES))),
        lambda: collect_records(
            runs.get_recent_failures(ledger).orderBy(F.desc("age"))
        ),
    )
    correlation = (
        (workspace / "reports/baseline_report.json").read_json().get("correlation", [])
    )
    best_run = next(iter(scores), {})
    latest_submission = next(iter(submissions), {})
    sections = {
        "Data and leakage risks": markdown.bullet_list(data_stats),
        "Validation": markdown.bullet_list(
            _select_keys(best_run, "fold_version", "mean_fold_auc", "std_fold_auc")
            | _select_keys(baseline_summary, "hardest_fold", "steadiest_experiment_id")
        ),
        "Best baseline": markdown.bullet_list(best_run),
        "Current runs, best first": markdown.table(scores),
        "Ablation": markdown.bullet_list(
            _select_keys(baseline_summary, "ablation_gain", "tree_gain")
        ),
        "Correlation of out-of-fold predictions": markdown.table(
            _pivot_to_matrix(correlation)
        ),
        "Last submission": markdown.bullet_list(latest_submission),
        "Unresolved failures": _format_failure_table(failures, "unresolved"),
        "Limits": _format_limitations(data_stats, scores),
    }
    text = markdown.report("Stage", baseline_summary["status"], sections)
    (workspace / "reports/stage_summary.md").write_text(text)
    summary = data_stats | {
        "best_experiment_id": best_run.get("experiment_id"),
        "submission_path": latest_submission.get("file_path"),
        "submission_experiment_id": latest_submission.get("experiment_id"),
    }
    (workspace / "reports/stage_summary.json").write_json(summary)
    return summary


def refresh_reports(workspace: Workspace) -> Record:
    """Regenerate both reports from the workspace's artifacts and return the baseline summary."""
    ledger = workspace.ledger.read()
    baseline_summary = write_baseline_report(
        workspace, ledger, workspace.oof_predictions()
    )
    data_stats = load_audited_data_stats(workspace)
    write_stage_summary(workspace, data_stats, ledger, workspace.submission_documents())
    return baseline_summary


def _build_score_table(ledger: DataFrame) -> list[Record]:
    ranked_runs = runs.current_runs(ledger).orderBy(F.expr(runs.RANK_SORT_KEY))
    iteration_limited_expr = (
        f"coalesce({runs.column_or_null(ledger, 'reached_limit')}, iteration_limited)"
    )
    return collect_records(
        runs.with_refit_rounds(ranked_runs).select(
            "experiment_id",
            "model",
            "feature_version",
            "fold_version",
            "full_oof_auc",
            "mean_fold_auc",
            "std_fold_auc",
            "training_seconds",
            *aliased_columns(iteration_limited=iteration_limited_expr),
        )
    )


def _select_keys(record: Record, *keys: str) -> Record:
    return {key: record.get(key) for key in keys}


def _format_limitations(data_stats: Record, scores: list[Record]) -> str:
    iteration_limited_ids = [
        score["experiment_id"] for score in scores if score["iteration_limited"]
    ]
    return markdown.bullet_list(
        {
            "runs_stopped_by_the_limit_on_trees": iteration_limited_ids or "none",
            "scores_may_be_flattered_by_duplicates": data_stats.get("duplicate_risk"),
        }
    )


def _pivot_to_matrix(cells: list[Record]) -> list[Record]:
    rows: dict[str, Record] = {}
    for cell in cells:
        row = rows.setdefault(cell["model_a"], {"model": cell["model_a"]})
        row[cell["model_b"]] = cell["correlation"]
    return list(rows.values())


def _format_failure_table(failures: list[Record], kind: str) -> str:
    return markdown.table([failure for failure in failures if failure["kind"] == kind])
