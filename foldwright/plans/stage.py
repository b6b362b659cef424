"""Orchestrate a modelling stage: audit, folds, baselines, best-run submission and reports."""

from __future__ import annotations

import logging

from foldwright.errors import InvalidDataError, PipelineError
from foldwright.plans.audit import run_audit, write_blocked_audit
from foldwright.plans.experiments import (
    BASELINES,
    record_unstarted_experiments,
    run_experiments,
)
from foldwright.plans.folds import make_folds, write_fold_report
from foldwright.plans.reports import refresh_reports
from foldwright.plans.submissions import SubmissionSpec, submit_best
from foldwright.runtime import Record
from foldwright.sources.inputs import TRAINING_CHECKS, Inputs
from foldwright.sources.workspace import Workspace
from foldwright.status import BLOCKED, BLOCKED_DATA, COMPLETE

STEPS = (
    "audit",
    "folds",
    *(plan.planned_id for plan in BASELINES),
    "submission",
    "reports",
)
STEP_SCHEMA = "step string, status string, row_count bigint, oof_auc double"

logger = logging.getLogger(__name__)


def run_stage(workspace: Workspace, inputs: Inputs) -> list[Record]:
    """Run all steps and return one record per step, with metrics read back from its output.

    A rerun refreshes the audit and reports, verifies the stored folds, and adds new attempts and
    a new submission without overwriting earlier ones.
    """
    try:
        inputs.validate(TRAINING_CHECKS, workspace.settings.fold_count)
        run_audit(workspace, inputs)
    except InvalidDataError as error:
        return block_stage(workspace, error)
    steps = [
        _build_step_record(
            "audit", COMPLETE, len((workspace / "audit/column_summary.csv").read_csv())
        )
    ]

    try:
        folds = make_folds(workspace, inputs.train)
    except InvalidDataError as error:
        _record_blocked_baselines(workspace, str(error))
        steps += [_build_step_record(name, BLOCKED) for name in STEPS[1:-1]]
    else:
        steps.append(_build_step_record("folds", COMPLETE, folds.count()))
        attempts = run_experiments(workspace, inputs.train, inputs.test, folds)
        steps += _build_experiment_steps(workspace, attempts)
        steps.append(_run_submission_step(workspace, SubmissionSpec.of(inputs)))

    refresh_reports(workspace)
    report = (workspace / "reports/baseline_report.json").read_json()
    return [
        *steps,
        _build_step_record("reports", report["status"], len(report["scores"])),
    ]


def block_stage(workspace: Workspace, error: PipelineError) -> list[Record]:
    """Record a stage that cannot start, refresh the reports, and return every step as blocked."""
    record_blocked_stage(workspace, error)
    refresh_reports(workspace)
    return [_build_step_record(name, BLOCKED) for name in STEPS]


def record_blocked_stage(workspace: Workspace, error: PipelineError) -> None:
    """Write the blocking reason to the audit, fold report and ledger in place of results."""
    write_blocked_audit(workspace, error)
    _record_blocked_baselines(workspace, str(error))


def _record_blocked_baselines(workspace: Workspace, reason: str) -> None:
    logger.warning("the stage in %s is blocked: %s", workspace.folder, reason)
    write_fold_report(workspace, BLOCKED_DATA, {"Reason": reason})
    record_unstarted_experiments(workspace, BASELINES, BLOCKED_DATA, reason)


def _build_experiment_steps(
    workspace: Workspace, attempts: list[Record]
) -> list[Record]:
    oof = workspace.oof_predictions()
    stage_oof = oof.filter(
        oof.experiment_id.isin([attempt["experiment_id"] for attempt in attempts])
    )
    counts = dict(stage_oof.groupBy("experiment_id").count().collect())
    return [
        _build_step_record(
            attempt["planned_experiment_id"],
            attempt["status"],
            counts.get(attempt["experiment_id"]),
            attempt.get("full_oof_auc"),
        )
        for attempt in attempts
    ]


def _run_submission_step(workspace: Workspace, spec: SubmissionSpec) -> Record:
    try:
        submission = submit_best(
            workspace, workspace.test_predictions(), spec, workspace.ledger.read()
        )
    except InvalidDataError as error:
        logger.warning("no submission was made: %s", error)
        return _build_step_record("submission", BLOCKED)
    return _build_step_record(
        "submission",
        COMPLETE,
        submission["prediction_summary"]["rows"],
        submission["oof_auc"],
    )


def _build_step_record(
    name: str, status: str, row_count: int | None = None, auc: float | None = None
) -> Record:
    return {"step": name, "status": status, "row_count": row_count, "oof_auc": auc}
