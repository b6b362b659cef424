"""Tests for scoring and validating runs too large for the session's default partition count."""

import numpy as np
import pytest

from foldwright.operators import predictions, segments, significance
from tests.support import (
    pairwise_auc,
    rows,
    get_shuffle_partition_counts,
    make_stored_runs,
)


def test_auc_gains_are_exact_without_materializing_pairwise_rows(
    spark, small_tasks, executed_plans
):
    train, oof = make_stored_runs(spark, 3000)
    train = train.union(train.where("id % 10 = 0"))
    oof = oof.where("pmod(hash(id, experiment_id), 4) > 0")
    actual = rows(significance.auc_gain_significance(oof, train))
    assert len(actual) == 3
    assert not [plan for plan in executed_plans[:-1] if "experiment_b" in plan]
    predictions_by_run = oof.toPandas().pivot(
        index="id", columns="experiment_id", values="prediction"
    )
    for a, b, *metrics, _ in actual:
        paired = (
            train.toPandas().join(predictions_by_run, on="id").dropna(subset=[a, b])
        )
        positives, negatives = paired[paired.target == 1], paired[paired.target == 0]
        concordance_a, concordance_b = (
            (
                np.sign(positives[run].to_numpy()[:, None] - negatives[run].to_numpy())
                + 1
            )
            / 2
            for run in (a, b)
        )
        gains = concordance_b - concordance_a
        variance = sum(
            gains.mean(axis).var(ddof=1) / gains.shape[1 - axis] for axis in (0, 1)
        )
        expected = [
            *gains.shape,
            concordance_a.mean(),
            concordance_b.mean(),
            gains.mean(),
            variance**0.5,
        ]
        assert metrics == pytest.approx(expected, abs=1e-12)


def test_auc_by_category_scales_shuffle_partitions(spark, small_tasks, no_broadcast):
    train, oof = make_stored_runs(spark, 2000)
    scores = segments.auc_by_category(oof, train)
    assert min(get_shuffle_partition_counts(scores)) >= 12
    joined = (
        oof.join(train.select("id", "word", "note"), "id")
        .toPandas()
        .fillna("__MISSING__")
    )
    assert rows(
        scores, "experiment_id", "feature", "category", "row_count", "auc"
    ) == sorted(
        (
            run,
            feature,
            category,
            len(group),
            pytest.approx(pairwise_auc(group.target, group.prediction)),
        )
        for feature in ("word", "note")
        for (run, category), group in joined.groupby(["experiment_id", feature])
    )


def test_oof_checks_scale_shuffle_partitions_with_skewed_ids(spark, small_tasks):
    train, oof = make_stored_runs(spark, 3000)
    duplicates_df = oof.where("experiment_id = 'constant'").selectExpr(
        "-1L AS id", *oof.columns[1:]
    )
    checks = predictions.check_oof_predictions(oof.union(duplicates_df), train, train)
    assert get_shuffle_partition_counts(checks)[0] >= 12
    assert rows(checks) == [
        ("constant", 6000, 0, 3000, 2999, 0, 0, 0, 0, False),
        ("distinct", 3000, *[0] * 7, True),
        ("half tied", 3000, *[0] * 7, True),
    ]


def test_auc_by_fold_scales_shuffle_partitions(spark, small_tasks):
    _, oof = make_stored_runs(spark, 4000)
    scores = predictions.auc_by_fold(oof)
    assert min(get_shuffle_partition_counts(scores)) >= 12
    assert rows(scores, "experiment_id", "fold", "auc") == [
        (*key, pytest.approx(pairwise_auc(group.target, group.prediction), abs=1e-12))
        for key, group in oof.toPandas().groupby(["experiment_id", "fold"])
    ]
