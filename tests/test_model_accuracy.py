"""Test held-out accuracy of the built-in tree queries on the 5,000-row training sample."""

import pytest

from foldwright.plans.stage import STEPS
from tests.conftest import ROUND_LIMIT
from tests.support import pairwise_auc, run_sql

AUC_FLOORS = {
    "E000": 0.45,
    "E001": 0.87,
    "E002": 0.78,
    "E003": 0.78,
    "E004": 0.7,
    "E005": 0.78,
}


def mark_sample_run(name):
    return pytest.mark.runs(name, "sf0.01")


@pytest.mark.parametrize(
    "floor",
    [
        pytest.param(0.78, marks=mark_sample_run("gbt_native_oof")),
        pytest.param(0.70, marks=mark_sample_run("gbt_text_oof")),
        pytest.param(0.83, marks=mark_sample_run("gbt_ordinal_oof")),
    ],
)
def test_out_of_fold_auc(run, floor):
    oof = run.table.to_pandas()
    assert len(oof) == oof.id.nunique() == 5000
    assert (
        oof.prediction.between(0, 1).all() and oof.rounds.between(1, ROUND_LIMIT).all()
    )
    assert pairwise_auc(oof.target, oof.prediction) >= floor


@mark_sample_run("missing_feature_ablation")
def test_ablation_covers_all_folds_with_comparable_auc(run):
    metrics = run.table.to_pandas().set_index("scope")
    assert sorted(metrics.index) == [*(f"fold_{fold}" for fold in range(5)), "overall"]
    assert metrics.row_count.sum() == 2 * metrics.row_count["overall"] == 10_000
    assert min(metrics.raw_auc["overall"], metrics.missing_auc["overall"]) >= 0.78
    assert abs(metrics.gain["overall"]) < 0.03


@mark_sample_run("early_stopping_curve")
def test_early_stopping_curves_improve_and_flag_one_best_round(run):
    curves = run.table.to_pandas().sort_values("round_no").groupby("fold")
    assert len(curves) == 5
    for _, curve in curves:
        assert list(curve.round_no) == list(range(1, ROUND_LIMIT + 1))
        assert list(curve.index[curve.is_best]) == [curve.held_out_auc.idxmax()]
        assert curve.held_out_auc.max() > max(0.8, curve.held_out_auc.iloc[0])


@mark_sample_run("gbt_feature_importance")
def test_hours_features_have_high_importance(run):
    importances = (
        run.table.to_pandas().pivot(index="fold", columns="feature").importance
    )
    hours = importances[["screen_hours", "social_hours", "sleep_hours"]]
    assert importances.shape == (5, 18) and list(
        importances.sum(axis=1)
    ) == pytest.approx([1] * 5)
    assert (hours.min(axis=1) > importances.gender).all() and (
        hours.sum(axis=1) >= 0.2
    ).all()
    assert (importances.form_version == 0).all()


@mark_sample_run("full_refit_scores")
def test_full_refit_meets_training_auc_threshold(run):
    scores = run.table.to_pandas()
    assert scores.side.value_counts().to_dict() == {"train": 5000, "test": 2000}
    assert (scores.rounds == scores.planned_rounds).all() and scores.rounds[
        0
    ] > ROUND_LIMIT
    labels = run_sql(
        "SELECT id, addicted_label FROM train_rows", run.folder
    ).to_pandas()
    train = scores[scores.side == "train"].merge(labels)
    assert pairwise_auc(train.addicted_label, train.prediction) >= 0.85


@mark_sample_run("stage_run")
def test_stage_completes_with_expected_row_counts(run):
    steps = {row.step: row for row in run.rows}
    assert {row.status for row in run.rows} == {"COMPLETE"}
    assert [steps[step].row_count for step in STEPS] == [20, *[5000] * 7, 2000, 6]
    assert all(steps[plan].oof_auc >= floor for plan, floor in AUC_FLOORS.items())
    assert steps["E000"].oof_auc <= 0.55
    assert steps["submission"].oof_auc == max(
        steps[plan].oof_auc for plan in AUC_FLOORS
    )


@mark_sample_run("train_baselines")
def test_all_baselines_complete_on_stored_folds(run):
    plans = {row.planned_experiment_id: row for row in run.rows}
    assert [row[3:6] for row in run.rows] == [("COMPLETE", 5000, 2000)] * 6
    assert all(plans[plan].full_oof_auc >= floor for plan, floor in AUC_FLOORS.items())
    assert plans["E000"].full_oof_auc <= 0.55 and plans["E000"].std_fold_auc == 0
