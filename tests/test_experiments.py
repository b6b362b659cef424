import statistics
from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException

from foldwright.errors import InvalidDataError
from foldwright.models.prior import PriorModel
from foldwright.models.validation import predict_ensemble
from foldwright.plans.experiments import (
    BASELINES,
    Experiment,
    ExperimentData,
    run_experiment,
    run_experiments,
)
from foldwright.queries import jobs
from foldwright.queries.modelling_sql import PRIOR_MODEL_SCORES
from foldwright.sources.tables import Tables
from tests.support import snapshot_files, rows, run_sql


@pytest.fixture
def two_folds(workspace):
    return replace(workspace, settings=replace(workspace.settings, fold_count=2))


@pytest.fixture(scope="module")
def folded(spark):
    return spark.range(60).selectExpr(
        "id", "int(id % 2) AS fold", "int(id % 3 = 0) AS target", "id AS x"
    )


@pytest.mark.runs("restart_experiment", "sf0.001")
def test_restart_completes_after_failed_attempt(run):
    attempts = sorted(run.rows)
    priors = (
        run_sql(PRIOR_MODEL_SCORES, run.folder).to_pandas().groupby("side").prediction
    )
    sizes, means = priors.size(), priors.mean()
    completed = (
        "COMPLETE",
        sizes["train"],
        sizes["test"],
        pytest.approx(means["train"]),
    )
    assert [row[2:] for row in attempts] == [
        ("FAILED", 0, 0, None),
        completed,
        completed,
    ]
    assert [row[0] for row in attempts] == [1, 2, 3]
    assert len({row[1] for row in attempts if row[1].startswith("E000")}) == 3


@pytest.mark.runs("restart_experiment", "awkward")
def test_every_restart_attempt_validates_stored_folds(run):
    assert [row[2:] for row in run.rows] == [("FAILED", 0, 0, None)] * 3
    assert len({row[1] for row in run.rows if row[1].startswith("E000")}) == 3


def test_retry_leaves_previous_attempt_files_unchanged(two_folds, folded):
    def inject_failure(fold):
        raise OSError("x" * 5000)

    data = ExperimentData(folded, folded.select("id", "x"), two_folds.settings)
    failed_attempt = run_experiment(two_folds, data, BASELINES[0], inject_failure)
    assert (failed_attempt["status"], len(failed_attempt["error_text"])) == (
        "FAILED",
        2000,
    )
    assert (
        two_folds.oof_predictions().isEmpty() and two_folds.test_predictions().isEmpty()
    )

    snapshot = snapshot_files(two_folds.folder)
    assert run_experiment(two_folds, data, BASELINES[0])["status"] == "COMPLETE"
    assert snapshot.items() <= snapshot_files(two_folds.folder).items()


def test_failed_experiment_does_not_stop_other_experiments(two_folds, folded):
    experiments = [
        Experiment("forest"),
        Experiment("dummy", "raw_v9"),
        Experiment("dummy", name="007"),
    ]
    run_experiments(
        two_folds, folded.drop("fold"), folded.select("id", "x"), folded, experiments
    )
    assert rows(two_folds.ledger.read(), "status") == [
        ("COMPLETE",),
        ("FAILED",),
        ("FAILED",),
    ]
    assert rows(two_folds.ledger.read(), "entry_no") == [(1,), (2,), (3,)]
    assert rows(two_folds.test_predictions().select("file_name").distinct()) == [
        ("007_test.csv",)
    ]


def test_stale_folds_fail_every_baseline(spark, awkward):
    results = rows(jobs.train_baselines(spark, awkward))
    assert [row[0] for row in results] == [f"E00{i}" for i in range(6)]
    assert {row[3:] for row in results} == {("FAILED", None, None, None, None)}
    assert jobs.train_experiment(spark, awkward).isEmpty()


@pytest.mark.runs("train_experiment", "sf0.001")
def test_experiment_reports_fold_metrics(run):
    (row,) = run.rows
    assert row[:4] == ("manual_gbt_native_raw_v1_s42", "COMPLETE", 500, 200)
    assert row.mean_fold_auc == pytest.approx(statistics.mean(row.fold_auc))
    assert row.std_fold_auc == pytest.approx(statistics.pstdev(row.fold_auc))
    assert len(row.best_iterations) == 5
    assert row.refit_rounds == statistics.median(row.best_iterations)


@pytest.mark.parametrize("value", [None, 1.5, float("nan")])
def test_invalid_probability_fails_job(spark, value):
    with pytest.raises(SparkRuntimeException, match="fold 1 gave no probability"):
        predict_ensemble([PriorModel(0.5), PriorModel(value)], spark.range(1)).collect()


def test_ledger_rejects_duplicate_experiment_id(workspace):
    attempt = {"experiment_id": "a", "status": "FAILED"}
    workspace.ledger.record([attempt])
    with pytest.raises(InvalidDataError, match="already has"):
        workspace.ledger.record([attempt])


def test_append_arrivals_is_idempotent(spark, workspace, awkward):
    tables = Tables(spark, awkward)
    ledger = workspace.ledger
    ledger.start_from(tables["experiment_ledger"])
    rejected_df = ledger.append_arrivals(tables["ledger_arrivals"])
    assert {row.refusal for row in rejected_df.collect()} == {
        "null_id",
        "already_recorded",
        "claimed_by_earlier_arrival",
    }
    original_columns = tables["experiment_ledger"].columns
    assert ledger.read().columns == [*original_columns, "arrival_no", "worker_pool"]
    assert (
        rejected_df.count() + ledger.read().where("arrival_no IS NOT NULL").count()
        == 120
    )

    snapshot = snapshot_files(workspace.folder)
    assert ledger.append_arrivals(tables["ledger_arrivals"]).count() == 120
    assert snapshot_files(workspace.folder) == snapshot
