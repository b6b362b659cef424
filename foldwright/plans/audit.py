"""Audit the train and test datasets before model training.

Each output has at most one row per column, so it is written as a single file and overwritten on
rerun.
"""

from __future__ import annotations

from collections.abc import Mapping

from foldwright.errors import PipelineError
from foldwright.functions.values import is_numeric
from foldwright.operators import drift, duplicates, label, profile
from foldwright.operators.layout import (
    ValueCounts,
    get_feature_fields,
    restore_feature_names,
)
from foldwright.operators.missing import MissingPatterns
from foldwright.plans import markdown
from foldwright.runtime import (
    Record,
    map_concurrently,
    collect_records,
    run_concurrently,
)
from foldwright.sources.csv_files import delivered_type
from foldwright.sources.inputs import Inputs
from foldwright.sources.workspace import Workspace, utc_now_iso
from foldwright.status import BLOCKED_DATA, COMPLETE

# Output columns for each summary table. The first holds the name of the profiled column.
SUMMARY_COLUMNS = {
    "column_summary": """column_name dtype non_null_count missing_count missing_rate unique_count
        unique_rate top_number top_text top_frequency min_value q01 q05 q25 q50 q75 q95 q99
        max_value mean_value std_value skew_value infinite_count negative_count iqr_outlier_count
        suspected_constant suspected_id suspected_categorical""".split(),
    "missing_summary": """feature train_missing_count train_missing_rate test_missing_count
        test_missing_rate missing_rate_difference target_0_missing_rate target_1_missing_rate
        gap_flag""".split(),
    "train_test_summary": """feature dtype test_dtype train_unique test_unique train_missing_rate
        test_missing_rate train_min test_min train_max test_max train_mean test_mean
        test_below_train_min test_above_train_max train_only_category_count
        test_only_category_count""".split(),
}


def run_audit(workspace: Workspace, inputs: Inputs) -> Record:
    """Validate and audit the inputs, write the audit outputs, and return the data summary."""
    counts = inputs.validate()
    metrics = _compute_audit_metrics(workspace, inputs)
    original_names = {
        "id": inputs.roles.id_column,
        "target": inputs.roles.target_column,
    }
    profiles = _index_by("column_name", metrics["profiles"])
    features = [field.name for field in get_feature_fields(inputs.train)]
    missing_stats = _index_by("feature", metrics["missing"])
    drift_stats = _index_by("feature", metrics["compared"])
    tables = {
        "column_summary": [
            profiles[name] | {"column_name": original_names.get(name, name)}
            for name in inputs.train.columns
        ],
        "missing_summary": [missing_stats[name] for name in features],
        "train_test_summary": [
            drift_stats[name] | _get_feature_types(inputs, name) for name in features
        ],
    }
    numerical_features = [
        name
        for name in features
        if drift_stats[name]["test_below_train_min"] is not None
    ]
    summary = {
        "status": COMPLETE,
        "generated_at": utc_now_iso(),
        "id_column": inputs.roles.id_column,
        "target_column": inputs.roles.target_column,
        "train_count": counts["train_count"],
        "test_count": counts["test_count"],
        "template_count": counts["template_count"],
        "feature_count": len(features),
        "numerical_features": numerical_features,
        "categorical_features": [
            name for name in features if name not in numerical_features
        ],
        "label_audit": {
            "negative_count": counts["negative_count"],
            "positive_count": counts["positive_count"],
            "positive_rate": counts["positive_count"] / counts["train_count"],
            "id_target_spearman": (
                metrics["spearman"][0]["spearman"] if "spearman" in metrics else None
            ),
            **metrics["rolling"][0],
        },
        "duplicate_audit": metrics["duplicates"][0],
        "missing_audit": {
            "missing_feature_count": sum(
                row["train_missing_count"] > 0 for row in missing_stats.values()
            ),
            "missing_gap_count": sum(row["gap_flag"] for row in missing_stats.values()),
            "per_row": metrics["per_row"][0],
            "top_patterns": sorted(metrics["patterns"], key=lambda row: row["place"]),
            "top_pairs": sorted(metrics["pairs"], key=lambda row: row["place"]),
        },
    }
    tables = restore_feature_names(tables)
    summary = restore_feature_names(summary)
    _write_audit_outputs(
        workspace,
        tables,
        summary,
        summary["duplicate_audit"],
        _build_report_sections(summary),
    )
    return summary


def write_blocked_audit(workspace: Workspace, error: PipelineError) -> None:
    """Write empty tables and the blocking reason so stale results are not mistaken for current."""
    reason = str(error)
    status = {
        "status": BLOCKED_DATA,
        "generated_at": utc_now_iso(),
        "reason": reason,
        **error.known,
    }
    sections = {"Reason": reason, "What is known": markdown.bullet_list(error.known)}
    _write_audit_outputs(workspace, {}, status, status, sections)


def _compute_audit_metrics(
    workspace: Workspace, inputs: Inputs
) -> dict[str, list[Record]]:
    """Compute metrics in three feature scans: value counts, missing patterns and duplicates."""
    train = inputs.train
    test = inputs.test
    categorical_limit = workspace.settings.categorical_limit
    value_counts, patterns = run_concurrently(
        workspace.spark,
        lambda: ValueCounts.of(train, test.drop("id")).materialized(),
        lambda: MissingPatterns.of(train, test).materialized(),
    )
    metric_fns = {
        "profiles": lambda: profile.column_summary(value_counts),
        "compared": lambda: drift.train_test_summary(value_counts, categorical_limit),
        "duplicates": lambda: duplicates.duplicate_summary(train, test),
        "rolling": lambda: label.compute_rolling_rate_range(train),
        "missing": patterns.by_column,
        "per_row": patterns.row_summary,
        "patterns": patterns.top_patterns,
        "pairs": patterns.top_pairs,
    }
    if is_numeric(train.schema["id"]):
        metric_fns["spearman"] = lambda: label.id_target_spearman(train)
    results = map_concurrently(
        workspace.spark, lambda fn: collect_records(fn()), metric_fns.values()
    )
    return dict(zip(metric_fns, results, strict=True))


def _get_feature_types(inputs: Inputs, feature: str) -> Record:
    datasets = {"dtype": inputs.train, "test_dtype": inputs.test}
    return {name: delivered_type(df.schema[feature]) for name, df in datasets.items()}


def _index_by(key: str, rows: list[Record]) -> dict[str, Record]:
    return {row[key]: row for row in rows}


def _build_report_sections(summary: Record) -> dict[str, str]:
    overview = {
        name: value for name, value in summary.items() if not isinstance(value, dict)
    }
    del overview["status"], overview["generated_at"]
    duplicate_audit = summary["duplicate_audit"]
    missing_audit = summary["missing_audit"]
    duplicate_note = (
        "Rows with equal features can land in different folds, so scores may be optimistic."
        if duplicate_audit["feature_duplicate_count"]
        else "No two train rows agree in all features. Near copies were not looked for."
    )
    counts = {
        name: missing_audit[name]
        for name in ("missing_feature_count", "missing_gap_count")
    }
    return {
        "Tables": markdown.bullet_list(overview),
        "Label and id order": markdown.bullet_list(summary["label_audit"]),
        "Duplicates": f"{markdown.bullet_list(duplicate_audit)}\n\n{duplicate_note}",
        "Missing values": markdown.bullet_list(counts | missing_audit["per_row"]),
        "Most common missing patterns": markdown.table(missing_audit["top_patterns"]),
        "Features most often missing together": markdown.table(
            missing_audit["top_pairs"]
        ),
    }


def _write_audit_outputs(
    workspace: Workspace,
    tables: Mapping[str, list[Record]],
    summary: Record,
    duplicate_summary: Record,
    sections: Mapping[str, str],
) -> None:
    for name, columns in SUMMARY_COLUMNS.items():
        (workspace / f"audit/{name}.csv").write_csv(columns, tables.get(name, []))
    (workspace / "audit/duplicate_summary.json").write_json(duplicate_summary)
    workspace.data_summary.write_json(summary)
    text = markdown.report("Data audit", summary["status"], sections)
    (workspace / "reports/data_audit.md").write_text(text)
