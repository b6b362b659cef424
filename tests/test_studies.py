"""Tests for grouped folds, adversarial validation and ID batch detection."""

import math
import random
from fractions import Fraction

import pytest

from foldwright.errors import InvalidDataError
from foldwright.operators.grouped_folds import grouped_folds, find_near_duplicate_groups
from foldwright.operators.label import detect_id_batches
from foldwright.plans.studies import adversarial_validation
from tests.support import pairwise_auc, rows, brute_force_connected_components, table


def test_near_duplicate_groups_match_brute_force_connected_components(spark):
    rng = random.Random(0)
    choices = [
        [None, math.nan, 0.0, -0.0, 1.0, 2.0],
        [None, "", "a", "A"],
        *[range(5)] * 3,
    ]
    records = [(row_id, row_id % 2, *map(rng.choice, choices)) for row_id in range(120)]
    features = [
        [value if value == value else None for value in record[2:]]
        for record in records
    ]
    expected = brute_force_connected_components(
        range(120),
        lambda a, b: sum(x != y for x, y in zip(features[a], features[b])) <= 1,
    )
    schema = "id long, target int, high double, root string, a int, b int, c int"
    train_df = table(spark, schema, records)
    assert (
        dict(rows(find_near_duplicate_groups(train_df), "id", "group_id")) == expected
    )
    assert 10 < len(set(expected.values())) < 100


@pytest.mark.runs("grouped_folds", "sf0.01")
def test_grouped_folds_keep_groups_intact_and_are_stratified(run):
    folds = run.table.to_pandas()
    groups = folds.groupby("group_id")
    assert len(folds) == folds.id.nunique() == 5000 and groups.size().max() > 20
    assert (groups.fold.nunique() == 1).all() and (
        groups.size() == groups.group_size.max()
    ).all()
    assert (
        folds.groupby("target")
        .fold.value_counts(normalize=True)
        .between(0.195, 0.205)
        .all()
    )


def test_grouped_folds_require_five_groups_per_class(spark):
    members = [(0, 0)] * 30 + [(0, 1), (1, 1), (1, 1), (2, 1), (3, 1), (4, 1)]
    members += [(group_id, 0) for group_id in range(5, 9)]
    records = [(row_id, *member) for row_id, member in enumerate(members)]
    grouped_df = table(spark, "id long, group_id long, target int", records)
    assert len(set(rows(grouped_folds(grouped_df), "fold", "target"))) == 10
    with pytest.raises(InvalidDataError, match="groups of each class"):
        grouped_folds(grouped_df.where("group_id != 4"))


@pytest.mark.parametrize(
    ("blank_share", "low", "high"), [(0.1, 0.44, 0.56), (0.7, 0.75, 0.85)]
)
def test_adversarial_auc_is_high_only_with_injected_drift(
    spark, workspace, blank_share, low, high
):
    def make_dataset(seed, null_rate):
        feature_expr = f"if(rand({seed}) < {null_rate}, NULL, randn({seed + 100})) AS x"
        noise_expr = f"rand({seed + 200}) AS y"
        return spark.range(1000, numPartitions=1).selectExpr(
            "id", feature_expr, noise_expr
        )

    train_df = make_dataset(1, 0.1).selectExpr("*", "1 AS target")
    result = adversarial_validation(
        workspace, train_df, make_dataset(2, blank_share)
    ).toPandas()
    assert len(result) == 2000 and low < result.oof_auc[0] < high
    assert result.oof_auc[0] == pytest.approx(
        pairwise_auc(result.side == "test", result.prediction)
    )
    importance_df = spark.read.parquet(
        (workspace / "studies/adversarial/feature_importance").uri
    )
    assert (
        blank_share == 0.1
        or importance_df.where("feature = 'y' AND importance > 0.5").isEmpty()
    )


@pytest.mark.runs("adversarial_validation", "sf0.01")
def test_sample_data_has_mild_train_test_drift(run):
    assert len(run.rows) == 7000 and 0.57 <= run.rows[0].oof_auc <= 0.72


def test_id_batches_match_recursive_binary_segmentation(spark):
    rng = random.Random(1)
    rates = [0.2] * 300 + [0.8] * 200 + [1] * 150 + [0.5] * 330 + [0] * 20
    labels = [int(rng.random() < rate) for rate in rates]

    def find_segments(start, stop):
        segment = labels[start:stop]
        m, p = len(segment), sum(segment)
        scores = [
            (
                Fraction(
                    m * (sum(segment[:k]) * m - p * k) ** 2, k * (m - k) * p * (m - p)
                ),
                -k,
            )
            for k in range(50, m - 49)
            if 0 < p < m
        ]
        best_score, neg_offset = max(scores, default=(0, 0))
        if best_score <= 2 * math.log(len(labels)):
            return [(3 * start, 3 * (stop - 1), m, p, p / m)]
        return find_segments(start, start - neg_offset) + find_segments(
            start - neg_offset, stop
        )

    train_df = table(
        spark, "id long, target int", [(3 * i, y) for i, y in enumerate(labels)]
    )
    expected = [
        (i, *batch) for i, batch in enumerate(find_segments(0, len(labels)), start=1)
    ]
    assert (
        len(expected) >= 4
        and rows(detect_id_batches(train_df, block_rows=64)) == expected
    )
    assert detect_id_batches(train_df.limit(0)).isEmpty()
