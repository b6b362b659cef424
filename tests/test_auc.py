import numpy as np
import pytest

from foldwright.operators.auc import approximate_auc, auc_bounds, roc_auc
from foldwright.operators.predictions import summarize_auc
from foldwright.queries import scoring
from foldwright.queries.scoring_sql import AUC_SUMMARY
from tests.support import (
    pairwise_auc,
    rows,
    run_sql,
    get_shuffle_partition_counts,
    make_stored_runs,
    table,
)


@pytest.fixture(scope="module")
def runs():
    rng = np.random.default_rng(0)
    y = rng.integers(0, 2, 3000)
    signal = (rng.random(3000) + 0.3 * y) / 1.3
    return {
        "plain": (y, signal),
        "same order": (y, signal**3),
        "tied": (y, signal.round(1)),
        "one third tied": (y, np.where(rng.random(3000) < 1 / 3, 0.4, signal)),
        "constant": (y, np.full(3000, 0.7)),
        "crowded": (y, 0.5 + signal * 1e-9),
        "near zero": (y, signal * 1e-200),
        "signed zeros": (y, np.where(y == 1, -0.0, 0.0)),
        "two rows": (np.array([1, 0]), np.array([0.30001, 0.3])),
        "one class": (np.ones(5, int), signal[:5]),
    }


@pytest.fixture(scope="module")
def exact(runs):
    return {name: pairwise_auc(*run) for name, run in runs.items()}


@pytest.fixture(scope="module")
def scored(spark, runs):
    values = [
        (name, int(y), float(p))
        for name, run in runs.items()
        for y, p in zip(*run, strict=True)
    ]
    return table(spark, "run string, target int, prediction double", values)


def test_exact_auc_matches_pairwise_reference(scored, exact):
    actual = dict(rows(roc_auc(scored, ["run"]), "run", "auc"))
    assert actual == pytest.approx(exact, abs=1e-15)
    assert actual["same order"] == actual["plain"]
    assert actual["constant"] == actual["signed zeros"] == 0.5


def test_auc_without_groups(scored, exact):
    (result,) = roc_auc(scored.where("run = 'one third tied'")).collect()
    assert result.auc == pytest.approx(exact["one third tied"])


def test_approximate_auc_is_within_error_bound_for_every_run(scored, exact):
    actual = dict(rows(approximate_auc(scored, ["run"]), "run", "auc_estimate"))
    assert actual == pytest.approx(exact, abs=0.002)


def test_approximate_auc_of_stored_runs(spark, awkward):
    expected = run_sql(AUC_SUMMARY, awkward).to_pylist()
    actual = {
        row.experiment_id: row for row in scoring.approx_auc(spark, awkward).collect()
    }
    assert len(actual) == len(expected)
    for run in expected:
        row = actual[run["experiment_id"]]
        assert row.positive_count + row.negative_count == run["row_count"]
        assert row.auc_estimate == pytest.approx(run["full_oof_auc"], abs=0.002)


def test_pair_counts_beyond_64_bits_do_not_overflow(spark):
    schema = "run string, level int, positive_count bigint, negative_count bigint"
    levels = table(
        spark, schema, [("a", 0, 10**12, 3 * 10**12), ("a", 1, 3 * 10**12, 10**12)]
    )
    (bounds,) = rows(auc_bounds(levels, ["run"]), "auc_low", "auc", "auc_high")
    assert bounds == pytest.approx((9 / 16, 12 / 16, 15 / 16))


def test_auc_summary_scales_shuffle_partitions_with_row_count(spark, small_tasks):
    _, oof = make_stored_runs(spark, 4000)
    summary = summarize_auc(oof)
    assert min(get_shuffle_partition_counts(summary)[:2]) >= 24
    actual = summary.toPandas().set_index("experiment_id")
    for name, run in oof.toPandas().groupby("experiment_id"):
        fold_aucs = [
            pairwise_auc(fold.target, fold.prediction)
            for _, fold in run.groupby("fold")
        ]
        overall_auc = pairwise_auc(run.target, run.prediction)
        expected = [4000, overall_auc, 5, np.mean(fold_aucs), np.std(fold_aucs)]
        assert list(actual.loc[name]) == pytest.approx(expected, abs=1e-12)
