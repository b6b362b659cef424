"""The command line: one command per job. It exits with 0 if the job completed, else with 2."""

from __future__ import annotations

import argparse
import json
import logging
import subprocess
from collections.abc import Sequence
from dataclasses import dataclass, replace

from foldwright.errors import PipelineError
from foldwright.operators.features import FEATURE_VERSIONS
from foldwright.plans import audit, experiments, folds, reports, stage, submissions
from foldwright.runtime import Record, build_session, get_shared_dir
from foldwright.settings import MODELS, Settings
from foldwright.sources.csv_files import CsvInputFiles, Dialect
from foldwright.sources.inputs import TRAINING_CHECKS, Inputs
from foldwright.sources.storage import Location, ScratchDir
from foldwright.sources.tables import Tables
from foldwright.sources.workspace import Workspace
from foldwright.status import BLOCKED, BLOCKED_DATA, COMPLETE

EXIT_INCOMPLETE = 2


@dataclass(frozen=True)
class Commands:
    """CLI command handlers. ``scratch`` is a shared temporary directory scoped to the command."""

    workspace: Workspace
    arguments: argparse.Namespace
    scratch: Location

    def stage(self) -> list[Record]:
        """Run audit, folds, the six baselines, a submission from the best, and the reports."""
        try:
            inputs = self._inputs()
        except PipelineError as error:
            return stage.block_stage(self.workspace, error)
        return stage.run_stage(self.workspace, inputs)

    def audit(self) -> list[Record]:
        """Audit train and test."""
        try:
            return [audit.run_audit(self.workspace, self._inputs())]
        except PipelineError as error:
            audit.write_blocked_audit(self.workspace, error)
            raise

    def folds(self) -> list[Record]:
        """Make the shared folds, or check the stored ones."""
        folds_df = folds.make_folds(self.workspace, self._valid_inputs().train)
        return [{"status": COMPLETE, "row_count": folds_df.count()}]

    def baselines(self) -> list[Record]:
        """Train the six baselines and refresh the reports."""
        records = self._attempt(experiments.BASELINES)
        reports.refresh_reports(self.workspace)
        return records

    def train(self) -> list[Record]:
        """Train one experiment."""
        model = self.arguments.model
        version = self.arguments.feature_version
        experiment = experiments.Experiment(
            model, version, name=self.arguments.experiment_id
        )
        return self._attempt([experiment])

    def submit(self) -> list[Record]:
        """Make a submission from the best run, a named run, or a CSV file of predictions."""
        workspace = self.workspace
        spec = submissions.SubmissionSpec.of(self._inputs())
        files = workspace.test_predictions()
        ledger = workspace.ledger.read()
        if path := self.arguments.predictions:
            result = submissions.submit_csv(
                workspace, Location(workspace.spark, path), spec, ledger
            )
        elif experiment_id := self.arguments.experiment_id:
            result = submissions.submit_run(
                workspace, files, experiment_id, spec, ledger
            )
        else:
            result = submissions.submit_best(workspace, files, spec, ledger)
        return [{"status": COMPLETE, **result}]

    def reports(self) -> list[Record]:
        """Refresh the baseline report and the stage summary."""
        return [reports.refresh_reports(self.workspace)]

    def _attempt(self, planned: Sequence[experiments.Experiment]) -> list[Record]:
        workspace = self.workspace
        try:
            inputs = self._valid_inputs()
            folds_df = folds.get_or_create_folds(workspace, inputs.train)
        except PipelineError as error:
            return experiments.record_unstarted_experiments(
                workspace, planned, BLOCKED_DATA, str(error)
            )
        return experiments.run_experiments(
            workspace, inputs.train, inputs.test, folds_df, planned
        )

    def _valid_inputs(self) -> Inputs:
        inputs = self._inputs()
        inputs.validate(TRAINING_CHECKS, self.workspace.settings.fold_count)
        return inputs

    def _inputs(self) -> Inputs:
        spark = self.workspace.spark
        settings = self.workspace.settings
        id_and_target = settings.id_column, settings.target_column
        if self.arguments.parquet:
            return Tables(spark, self.arguments.parquet, *id_and_target).inputs()
        dialect = Dialect(multi_line=self.arguments.multi_line)
        csv_files = CsvInputFiles(spark, *self.arguments.csv, dialect=dialect)
        return csv_files.load(*id_and_target).stored_in(self.scratch)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its records as JSON, and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("foldwright").setLevel(logging.INFO)
    settings = _build_settings(arguments)
    spark = build_session(arguments.master)
    with ScratchDir(
        Location(spark, get_shared_dir(spark)), "foldwright-inputs"
    ) as scratch:
        commands = Commands(
            Workspace(spark, arguments.output, settings), arguments, scratch
        )
        try:
            records = getattr(commands, arguments.command)()
        except PipelineError as error:
            records = [{"status": BLOCKED, "reason": str(error)}]
    print(json.dumps(records, indent=2))
    return (
        0
        if all(record["status"] == COMPLETE for record in records)
        else EXIT_INCOMPLETE
    )


def _build_settings(arguments: argparse.Namespace) -> Settings:
    settings = (
        Settings.from_file(arguments.settings) if arguments.settings else Settings()
    )
    if arguments.round_limit:
        settings = settings.with_round_limit(arguments.round_limit)
    commit = _run_git("rev-parse", "HEAD")
    dirty = bool(_run_git("status", "--porcelain")) if commit else None
    return replace(settings, git_commit=commit, git_dirty=dirty)


def _run_git(*git_args: str) -> str | None:
    """Run git in the working directory and return stdout, or None if git is missing or fails."""
    try:
        command = ["git", "--no-optional-locks", *git_args]
        return subprocess.run(
            command, capture_output=True, text=True, check=True
        ).stdout.strip()
    except (OSError, subprocess.CalledProcessError):
        return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    commands = {}
    for name in ("stage", "audit", "folds", "baselines", "train", "submit", "reports"):
        command = commands[name] = subparsers.add_parser(
            name, help=getattr(Commands, name).__doc__
        )
        command.add_argument("--output", required=True, help="the workspace folder")
        command.add_argument(
            "--settings", help="a TOML file of changes to the default settings"
        )
        command.add_argument(
            "--round-limit", type=int, help="grow at most this many trees"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        if name != "reports":
            source = command.add_mutually_exclusive_group(required=True)
            source.add_argument(
                "--csv", nargs="+", help="folders that hold the three CSV files"
            )
            source.add_argument(
                "--parquet", help="a folder with the three Parquet tables"
            )
            command.add_argument(
                "--multi-line",
                action="store_true",
                help="allow line breaks in quoted CSV fields",
            )

    commands["train"].add_argument("--model", choices=MODELS, default="gbt_native")
    commands["train"].add_argument(
        "--feature-version", choices=FEATURE_VERSIONS, default="raw_v1"
    )
    commands["train"].add_argument("--experiment-id")
    submit_source = commands["submit"].add_mutually_exclusive_group()
    submit_source.add_argument(
        "--experiment-id", help="submit this run instead of the best"
    )
    submit_source.add_argument(
        "--predictions", help="submit this CSV file of ids and predictions"
    )
    return parser
