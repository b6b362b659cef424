"""Create the write-once fold table shared by all experiments in a workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldwright.errors import InvalidDataError
from foldwright.operators import folds
from foldwright.operators.grouped_folds import (
    grouped_folds,
    find_near_duplicate_groups,
    with_leakage_flag,
)
from foldwright.operators.joins import have_same_rows
from foldwright.plans import markdown
from foldwright.runtime import materialize, collect_records
from foldwright.sources.storage import Location
from foldwright.sources.workspace import Workspace
from foldwright.status import COMPLETE


def make_folds(workspace: Workspace, train: DataFrame) -> DataFrame:
    """Assign, validate and store the folds, and return the stored table.

    Raises if an existing fold table differs, since scores are only comparable on identical folds.
    """
    settings = workspace.settings
    folds.require_enough_rows(train, settings.fold_count)
    if settings.shuffle:
        assignments = folds.assign_shuffled_folds(
            train, settings.fold_count, settings.seed
        )
    else:
        assignments = folds.assign_ordered_folds(train, settings.fold_count)
    folds.require_valid_folds(assignments, train, settings.fold_count)
    stored_folds = _write_or_verify_folds(workspace, assignments, workspace.fold_table)
    split_params = {
        "folds": settings.fold_count,
        "shuffled": settings.shuffle,
        "seed": settings.seed,
    }
    sections = {
        "Stratified split": markdown.bullet_list(split_params),
        "Balance": _format_fold_balance(stored_folds),
    }
    write_fold_report(workspace, COMPLETE, sections)
    return stored_folds


def make_grouped_folds(workspace: Workspace, train: DataFrame) -> DataFrame:
    """Like :func:`make_folds`, but keep near-duplicates in one fold and use a separate table."""
    settings = workspace.settings
    groups = find_near_duplicate_groups(train)
    assignments = materialize(grouped_folds(groups, settings.fold_count, settings.seed))
    folds.require_valid_folds(assignments, train, settings.fold_count)
    if not with_leakage_flag(assignments).filter("leaked").isEmpty():
        raise InvalidDataError("a group of near copies lies in several folds")
    stored_folds = _write_or_verify_folds(
        workspace, assignments, workspace / f"folds/grouped_s{settings.seed}"
    )
    split_params = {"folds": settings.fold_count, "seed": settings.seed}
    sections = {
        "Grouped split": markdown.bullet_list(split_params),
        "Balance": _format_fold_balance(stored_folds),
    }
    text = markdown.report("Grouped folds", COMPLETE, sections)
    (workspace / "reports/grouped_fold_report.md").write_text(text)
    return stored_folds


def get_or_create_folds(workspace: Workspace, train: DataFrame) -> DataFrame:
    """Return the workspace's fold table, creating it if it does not exist."""
    if workspace.fold_table.exists():
        return workspace.spark.read.parquet(workspace.fold_table.uri)
    return make_folds(workspace, train)


def write_fold_report(
    workspace: Workspace, status: str, sections: dict[str, str]
) -> None:
    """Write or refresh the fold report."""
    (workspace / "reports/fold_report.md").write_text(
        markdown.report("Folds", status, sections)
    )


def _write_or_verify_folds(
    workspace: Workspace, assignments: DataFrame, location: Location
) -> DataFrame:
    read_parquet = workspace.spark.read.schema(assignments.schema).parquet
    if not location.exists():
        with workspace.staging() as staging:
            assignments.write.parquet((staging / "folds").uri)
            (staging / "folds").move_to(location)
    elif not have_same_rows(assignments, read_parquet(location.uri)):
        raise InvalidDataError(
            f"the folds stored in {location.uri} are not those of this train table"
        )
    return read_parquet(location.uri)


def _format_fold_balance(assignments: DataFrame) -> str:
    return markdown.table(
        sorted(
            collect_records(folds.summarize_fold_balance(assignments)),
            key=lambda row: row["fold"],
        )
    )
