"""Test stages end to end through the CLI, using CSV files with a custom schema."""

import csv
import json
import random
from pathlib import Path

import pytest

from foldwright.cli import main
from foldwright.models.validation import load_model
from foldwright.plans.deliveries import run_delivery_stage
from foldwright.plans.stage import STEPS
from foldwright.queries import jobs
from foldwright.sources.csv_files import CsvInputFiles
from foldwright.sources.workspace import Workspace
from tests.awkward_tables import make_edge_case_tables, write_table
from tests.support import snapshot_files, pairwise_auc, rows

SMALL_SETTINGS = """
fold_count = 2
trees.gbt_native = { depth = 2, min_leaf_rows = 5, round_limit = 2 }
trees.gbt_text = { depth = 2, min_leaf_rows = 5, round_limit = 2 }
trees.gbt_ordinal = { depth = 2, min_leaf_rows = 5, round_limit = 2 }
"""


class Project:
    """Test helper that runs the CLI against a directory of CSV inputs and settings."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.output = folder / "output"
        (folder / "small.toml").write_text(SMALL_SETTINGS)

    def write(self, name, header, records):
        with (self.folder / name).open("w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([header, *records])

    def run(self, command, *options):
        source_args = [] if command == "reports" else ["--csv", str(self.folder)]
        path_args = [
            "--output",
            str(self.output),
            "--settings",
            str(self.folder / "small.toml"),
        ]
        return main([command, *source_args, *path_args, *options])


@pytest.fixture(scope="module")
def project(spark, tmp_path_factory):
    """Return a project with one completed stage run."""
    rng = random.Random(5)
    proj = Project(tmp_path_factory.mktemp("project"))
    records = []
    for i in range(300):
        hours = rng.uniform(0, 10)
        csv_hours = rng.choice(["NA", "inf"]) if i % 20 == 0 else hours
        label = int(hours + rng.gauss(0, 1) > 5)
        device = rng.choice(["a,b", 'c"d', ""])
        records.append([f"row {i}", csv_hours, device, i % 3 == 0, i % 2, label])
    header = ["key", "hours, daily", "gerät.name", "prediction", "side", "heavy use"]
    proj.write("train.csv", header, records[:240])
    proj.write("test.csv", header[:-1], [record[:-1] for record in records[240:]])
    proj.write(
        "sample_submission.csv",
        ["key", "heavy use"],
        [[r[0], 0.5] for r in records[240:]],
    )
    assert proj.run("stage") == 0
    return proj


def test_ledger_auc_matches_stored_predictions(spark, project):
    workspace = Workspace(spark, str(project.output))
    oof = workspace.oof_predictions().toArrow().to_pandas().groupby("experiment_id")
    runs = workspace.ledger.read().where("planned_experiment_id LIKE 'E00_'").collect()
    assert len(runs) == 6
    for run in runs:
        run_oof = oof.get_group(run.experiment_id)
        assert len(run_oof) == run_oof.id.nunique() == 240
        assert run.full_oof_auc == pytest.approx(
            pairwise_auc(run_oof.target, run_oof.prediction)
        )
        assert (run.full_oof_auc > 0.85) == (run.model != "dummy")


def test_saved_fold_models_reproduce_test_predictions(spark, project):
    workspace = Workspace(spark, str(project.output))
    run_id = "E002_gbt_native_raw_v1_s42"
    test_df = CsvInputFiles(spark, str(project.folder)).load().test
    fold_0_scores, fold_1_scores, full_scores = (
        dict(
            rows(
                load_model(workspace.models_of(run_id) / name).score(test_df),
                "id",
                "prediction",
            )
        )
        for name in ("fold_0", "fold_1", "full")
    )
    published_df = workspace.test_predictions().where(f"experiment_id = '{run_id}'")
    expected = {
        key: (fold_0_scores[key] + fold_1_scores[key]) / 2 for key in full_scores
    }
    assert dict(rows(published_df, "id", "prediction")) == expected


def test_best_run_is_submitted_and_reported(project):
    report = json.loads((project.output / "reports/baseline_report.json").read_text())
    summary = json.loads((project.output / "reports/stage_summary.json").read_text())
    assert report["status"] == "COMPLETE" and len(report["correlation"]) == 16
    assert report["best_auc"] == max(
        score["full_oof_auc"] for score in report["scores"]
    )
    assert summary["submission_experiment_id"] == report["best_experiment_id"]
    assert (summary["train_count"], summary["test_count"]) == (240, 60)
    with (project.output / "audit/column_summary.csv").open(encoding="utf-8") as file:
        columns = [row["column_name"] for row in csv.DictReader(file)]
    assert columns == [
        "key",
        "hours, daily",
        "gerät.name",
        "prediction",
        "side",
        "heavy use",
    ]


def test_reports_flag_iteration_limited_runs(spark, project):
    report = json.loads((project.output / "reports/baseline_report.json").read_text())
    assert all(
        run["iteration_limited"] == ("gbt" in run["model"]) for run in report["scores"]
    )
    gbt_runs_df = (
        Workspace(spark, str(project.output)).ledger.read().where("model LIKE 'gbt%'")
    )
    assert rows(gbt_runs_df, "round_limit") == [(2,)] * 4
    summary = (project.output / "reports/stage_summary.md").read_text()
    assert "E004_gbt_text" in summary.partition("## Limits")[2]
    assert "| gbt_text |" in summary.partition("## Correlation")[2]


def test_subsequent_commands_preserve_existing_artifacts(project):
    artifact_dirs = (
        "folds",
        "models",
        "oof",
        "predictions",
        "submissions",
        "experiments/ledger",
    )
    snapshots = [snapshot_files(project.output / name) for name in artifact_dirs]
    project.write(
        "own_test.csv",
        ["key", "prediction"],
        [[f"row {n}", 1] for n in range(240, 300)],
    )
    assert project.run("folds") == 0
    assert (
        project.run(
            "train", "--model", "dummy", "--experiment-id", "E000_dummy_raw_v1_s42"
        )
        == 0
    )
    assert project.run("submit") == 0
    assert (
        project.run("submit", "--predictions", str(project.folder / "own_test.csv"))
        == 0
    )
    assert project.run("submit", "--experiment-id", "unknown") == 2
    for name, files in zip(artifact_dirs, snapshots, strict=True):
        assert files.items() <= snapshot_files(project.output / name).items()
    assert (
        len(list((project.output / "submissions").glob("submission_*_metadata.json")))
        == 3
    )


def test_audit_rerun_overwrites_previous_output(project):
    summary_path = project.output / "audit/missing_summary.csv"
    original = summary_path.read_text(encoding="utf-8")
    summary_path.write_text("stale")
    assert project.run("audit") == 0
    assert summary_path.read_text(encoding="utf-8") == original


def test_missing_files_block_stage_and_are_reported(spark, tmp_path, capsys):
    proj = Project(tmp_path)
    proj.write("sample_submission.csv", ["key", "y"], [[1, 0.5]])
    assert proj.run("stage") == 2
    assert {step["status"] for step in json.loads(capsys.readouterr().out)} == {
        "BLOCKED"
    }

    workspace = Workspace(spark, str(proj.output))
    summary = workspace.data_summary.read_json()
    assert (summary["missing_files"], summary["sample_count"]) == (
        ["train.csv", "test.csv"],
        1,
    )
    assert rows(workspace.ledger.read(), "status") == [("BLOCKED_DATA",)] * 6
    assert len((workspace / "audit/column_summary.csv").read_text().splitlines()) == 1
    assert {path.name for path in proj.output.iterdir()} == {
        "audit",
        "experiments",
        "reports",
    }


def test_reports_show_blocked_status_for_empty_workspace(spark, tmp_path):
    assert Project(tmp_path).run("reports") == 2
    assert "BLOCKED" in (tmp_path / "output/reports/stage_summary.md").read_text()
    assert not (tmp_path / "output/experiments").exists()


def test_template_id_mismatch_blocks_audit_and_stage(spark, tmp_path):
    tables = make_edge_case_tables()
    tables["submission_template"].pop()
    for name in ("train_rows", "test_rows", "submission_template"):
        write_table(tmp_path, name, tables[name])
    assert rows(jobs.audit_run(spark, str(tmp_path))) == [("BLOCKED", *[None] * 10)]
    assert rows(jobs.stage_run(spark, str(tmp_path))) == [
        (step, "BLOCKED", None, None) for step in sorted(STEPS)
    ]


@pytest.mark.parametrize(
    ("train_ids", "test_ids", "fault", "status"),
    [
        ([*range(11), 0], [1, 2], "repeated_ids=1", "BAD_IDS"),
        (range(12), [1, 1, "NA"], "null_ids=1, repeated_ids=1", "BAD_IDS"),
        (range(9), [1, 2], "small_classes=1", "SMALL_CLASS"),
    ],
)
def test_invalid_ids_and_small_classes_block_training(
    spark, workspace, tmp_path, train_ids, test_ids, fault, status
):
    proj = Project(tmp_path)
    proj.write(
        "train.csv",
        ["key", "fold", "y"],
        [[row_id, 1, row_id % 2] for row_id in train_ids],
    )
    proj.write("test.csv", ["key", "fold"], [[row_id, "one"] for row_id in test_ids])
    proj.write(
        "sample_submission.csv", ["key", "y"], [[row_id, 0.5] for row_id in test_ids]
    )
    assert proj.run("baselines", "--settings", "") == 2
    ledger_df = Workspace(spark, str(proj.output)).ledger.read()
    assert set(rows(ledger_df, "status", "error_text")) == {
        ("BLOCKED_DATA", f"faults in the inputs: {fault}")
    }
    result = run_delivery_stage(workspace, CsvInputFiles(spark, str(tmp_path)))
    assert (result["status"], result["type_conflicts"]) == (status, ["fold"])
    assert not (proj.output / "models").exists() and not (workspace / "models").exists()
