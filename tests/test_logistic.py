"""Compare logistic regression with a dense reference implementation fitted by Newton's method."""

import math

import numpy as np
import pytest

from foldwright.plans.stacking import BASE_MODELS
from foldwright.queries.common_sql import FEATURES
from foldwright.queries.scoring_sql import OOF_PIVOT
from tests.awkward_tables import make_edge_case_tables
from tests.support import pairwise_auc, run_sql

TABLES = make_edge_case_tables()
TRAIN = TABLES["train_rows"]
TEST = TABLES["test_rows"]
FOLD_BY_ID = {row["id"]: row["fold"] for row in TABLES["fold_assignments"]}


class ReferenceModel:
    def __init__(self, train_rows):
        self.terms = {("__intercept__", ""): lambda row: 1.0}
        for name, dtype in FEATURES.items():
            levels = {category(row[name]) for row in train_rows}
            if dtype in ("int", "double") and len(levels - {"__MISSING__"}) > 20:
                self.terms[name, ""] = fit_scaler(name, train_rows)
            else:
                self.terms |= {
                    (name, level): make_indicator(name, level) for level in levels
                }
        self.x = self.matrix(train_rows)
        self.y = np.array([row["addicted_label"] for row in train_rows])
        self.penalty = np.diag([0.0] + [1.0] * (len(self.terms) - 1))
        self.weights = fit_reference_model(self.x, self.y)

    def matrix(self, records):
        return np.array(
            [[term(row) for term in self.terms.values()] for row in records], float
        )

    def predict(self, records):
        return 1 / (
            1 + np.exp(-np.clip(self.matrix(records) @ self.weights, -700, 700))
        )

    def objective(self, weights):
        margins = self.x @ weights
        loss = np.sum(np.logaddexp(0, margins) - self.y * margins)
        return loss + weights @ self.penalty @ weights / 2


def fit_reference_model(x, y):
    """Fit L2-regularised weights. Column 0 of x must be all ones (the unpenalised intercept)."""
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)
    return weights


def category(value):
    if value is None or value != value:
        return "__MISSING__"
    return str(value + 0.0 if isinstance(value, float) else value)


def make_indicator(name, level):
    return lambda row: category(row[name]) == level


def fit_scaler(name, train_rows):
    def is_finite(row):
        return row[name] is not None and math.isfinite(row[name])

    median = np.median([row[name] for row in train_rows if is_finite(row)])
    imputed = np.array([row[name] if is_finite(row) else median for row in train_rows])
    mean, scale = imputed.mean(), imputed.std()
    return lambda row: ((row[name] if is_finite(row) else median) - mean) / scale


@pytest.fixture(scope="module")
def fold_models():
    return [
        ReferenceModel([r for r in TRAIN if FOLD_BY_ID.get(r["id"], k) != k])
        for k in range(5)
    ]


@pytest.fixture(scope="module")
def full_model():
    return ReferenceModel(TRAIN)


@pytest.mark.runs("logistic_oof", "awkward")
def test_oof_predictions_match_reference_models(run, fold_models):
    rows_by_id = {row.id: row for row in run.rows}
    assert rows_by_id.keys() == FOLD_BY_ID.keys() & {row["id"] for row in TRAIN}
    for fold, reference in enumerate(fold_models):
        held_out = [row for row in TRAIN if FOLD_BY_ID.get(row["id"]) == fold]
        scored = [rows_by_id[row["id"]] for row in held_out]
        assert [row[1:3] for row in scored] == [
            (fold, row["addicted_label"]) for row in held_out
        ]
        assert (
            np.abs(
                [row.prediction for row in scored] - reference.predict(held_out)
            ).mean()
            < 0.001
        )


@pytest.mark.runs("logistic_test_ensemble", "awkward")
def test_ensemble_averages_fold_predictions(run, fold_models):
    rows_by_id = {row.id: row for row in run.rows}
    by_fold = np.array([rows_by_id[row["id"]].fold_predictions for row in TEST])
    expected = np.array([model.predict(TEST) for model in fold_models]).T
    assert np.abs(by_fold - expected).mean() < 0.001
    assert [rows_by_id[row["id"]].prediction for row in TEST] == pytest.approx(
        by_fold.mean(axis=1)
    )


@pytest.mark.runs("logistic_full_weights", "awkward")
def test_published_weights_minimise_objective(run, full_model):
    actual = run.rows
    weights = {(row.feature, row.category): row.weight for row in actual}
    assert len(actual) == len(weights) and weights.keys() == full_model.terms.keys()
    objective = full_model.objective(
        np.array([weights[term] for term in full_model.terms])
    )
    assert [row.objective for row in actual] == pytest.approx([objective] * len(actual))
    assert objective <= full_model.objective(full_model.weights) * (1 + 1e-4)


@pytest.mark.runs("stream_score_test_rows", "awkward")
def test_streaming_predictions_match_reference_model(run, full_model):
    actual = run.rows
    assert len(actual) == len(TEST)
    predictions = [dict(actual)[row["id"]] for row in TEST]
    assert np.abs(predictions - full_model.predict(TEST)).mean() < 0.001


@pytest.mark.runs("id_holdout_validation", "awkward")
def test_id_holdout_matches_reference_fitted_on_earlier_blocks(run):
    sorted_rows = sorted(TRAIN, key=lambda row: row["id"])
    assert sorted(row.block_no for row in run.rows) == [1, 2, 3, 4, 5]
    for actual in run.rows:
        start, stop = (
            math.ceil(i * len(sorted_rows) / 6) for i in (actual[0], actual[0] + 1)
        )
        block = sorted_rows[start:stop]
        labels = [row["addicted_label"] for row in block]
        expected = ReferenceModel(sorted_rows[:start]).predict(block)
        assert actual[1:6] == (
            block[0]["id"],
            block[-1]["id"],
            start,
            len(block),
            sum(labels),
        )
        assert actual[6:] == pytest.approx(
            (expected.mean(), pairwise_auc(labels, expected)), abs=0.005
        )


@pytest.mark.runs("grouped_cv_comparison", "awkward")
def test_only_stratified_folds_leak_duplicates(run):
    auc = {}
    for scheme, oof in run.table.to_pandas().set_index("id").groupby("scheme"):
        assert len(oof) == len(TRAIN) and oof.leaked.any() == (scheme == "stratified")
        held_out = [row for row in TRAIN if oof.fold[row["id"]] == 0]
        expected = ReferenceModel(
            [row for row in TRAIN if oof.fold[row["id"]] != 0]
        ).predict(held_out)
        assert (
            abs(oof.prediction[[row["id"] for row in held_out]] - expected).mean()
            < 0.005
        )
        auc[scheme] = pairwise_auc(oof.target, oof.prediction)
        assert oof.oof_auc.unique() == pytest.approx([auc[scheme]])
    assert run.rows[0].optimism == pytest.approx(auc["stratified"] - auc["grouped"])


@pytest.mark.runs("stacked_submission", "sf0.01")
def test_stacked_model_matches_reference_fitted_on_base_predictions(run):
    features_sql = f"""SELECT id, fold, addicted_label AS label, 1.0 AS one, {", ".join(BASE_MODELS)}
        FROM ({OOF_PIVOT}) JOIN train_rows USING (id) JOIN fold_assignments USING (id)"""
    oof = run_sql(features_sql, run.folder).to_pandas().dropna().set_index("id")
    splits = dict(list(run.table.to_pandas().set_index("id").groupby("side")))
    assert (
        sorted(splits["train"].index) == sorted(oof.index)
        and len(splits["test"]) == 2000
    )
    x = oof[["one", *BASE_MODELS]].astype(float)
    for fold in range(5):
        weights = fit_reference_model(
            x[oof.fold != fold].values, oof.label[oof.fold != fold].values
        )
        expected = 1 / (1 + np.exp(-x[oof.fold == fold] @ weights))
        assert abs(splits["train"].prediction[expected.index] - expected).mean() < 0.002
