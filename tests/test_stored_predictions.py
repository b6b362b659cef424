"""Test validation, blending and segment AUC of stored predictions against hand-computed values."""

import math

import pytest

from foldwright.operators import blending, predictions, segments
from foldwright.operators.missing import MissingPatterns
from foldwright.operators.significance import auc_gain_significance
from foldwright.sources.schemas import TABLE_SCHEMAS
from tests.support import rows, table

RUNS = {"first": "a", "second": "b"}
# Rows 1 and 3 have duplicate features but belong to different folds.
TRAIN_ROWS = [
    (1, 0, 0, None, "u"),
    (2, 0, 0, 1.0, "v"),
    (3, 1, 1, math.nan, "u"),
    (4, 1, 1, None, None),
]
RUN_A = [(1, 0, 0, 0.25), (2, 0, 0, 0.5), (3, 1, 1, 0.5), (4, 1, 1, 0.75)]
RUN_B = [
    (1, 0, 0, 0.5),
    (1, 0, 0, 0.75),
    (2, 1, 0, 0.25),
    (3, 1, None, 0.5),
    (3, 1, 1, 1.5),
]


@pytest.fixture(scope="module")
def folded(spark):
    return table(
        spark, "id long, fold int, target int, x double, word string", TRAIN_ROWS
    )


@pytest.fixture(scope="module")
def oof(spark):
    values = [("a", *row) for row in RUN_A] + [("b", *row) for row in RUN_B]
    return table(
        spark, TABLE_SCHEMAS["oof_predictions"], [*values, ("b", 9, 0, 0, math.nan)]
    )


def test_oof_validation_counts_each_violation(oof, folded):
    valid, invalid = (
        predictions.check_oof_predictions(oof, folded, folded)
        .orderBy("experiment_id")
        .collect()
    )
    assert tuple(valid) == ("a", 4, *[0] * 7, True)
    assert tuple(invalid) == ("b", 6, 1, 1, 2, 1, 1, 1, 1, False)


def test_pivot_keeps_max_valid_prediction_per_run_and_id(oof, folded):
    pivoted_df = blending.pivot_oof_predictions(oof, RUNS, list(RUNS))
    assert rows(pivoted_df) == [
        (1, 0.25, 0.75),
        (2, 0.5, 0.25),
        (3, 0.5, 0.5),
        (4, 0.75, None),
    ]
    cells = blending.prediction_correlation(pivoted_df, list(RUNS))
    expected_corr = -math.sqrt(3) / 2
    assert [cell["pair_count"] for cell in cells] == [4, 3, 3, 3]
    assert [cell["correlation"] for cell in cells] == pytest.approx(
        [1, expected_corr, expected_corr, 1]
    )
    assert rows(blending.blend_auc(pivoted_df, folded, list(RUNS))) == [
        ("blend", 3, 0.75),
        ("first", 3, 0.75),
        ("second", 3, 0.5),
    ]


def test_blend_is_null_when_any_member_prediction_is_missing(spark, folded):
    values = [
        ("a", 1, 0.25),
        ("b", 1, 0.5),
        ("b", 1, 0.75),
        ("a", 2, 0.5),
        ("b", 2, None),
    ]
    records = [(f"{run}_test.csv", *rest) for run, *rest in values]
    predictions_df = table(spark, TABLE_SCHEMAS["test_predictions"], records)
    assert rows(
        blending.blend_predictions(predictions_df, folded, RUNS, list(RUNS))
    ) == [
        (1, 2, 0.5),
        (2, 1, None),
        (3, 0, None),
        (4, 0, None),
    ]


def test_auc_is_computed_per_segment(oof, folded):
    def collect_scores(df, *segment_cols):
        return rows(df.filter("experiment_id = 'a'"), *segment_cols, "row_count", "auc")

    assert collect_scores(segments.auc_by_missing_pattern(oof, folded), "pattern") == [
        ("<none>", 1, None),
        ("x", 2, 1.0),
        ("x|word", 1, None),
    ]
    assert collect_scores(segments.auc_by_category(oof, folded), "category") == [
        ("__MISSING__", 1, None),
        ("u", 2, 1.0),
        ("v", 1, None),
    ]
    assert collect_scores(
        segments.auc_by_id_block(oof, folded.filter("id > 1"), 2), "block_no"
    ) == [
        (0, 2, 0.5),
        (1, 1, None),
    ]
    leakage_df = segments.auc_by_leakage(oof, folded.filter("id < 4"))
    assert collect_scores(leakage_df, "leaked") == [(False, 1, None), (True, 2, 1.0)]


def test_top_missing_patterns_and_pairs(folded):
    patterns = MissingPatterns.of(folded.drop("fold"))
    assert rows(
        patterns.top_patterns(), "place", "pattern", "row_count", "row_rate"
    ) == [
        (1, "x", 2, 0.5),
        (2, "<none>", 1, 0.25),
        (3, "x|word", 1, 0.25),
    ]
    assert rows(patterns.top_pairs()) == [("x", "word", 1, 1)]


def test_auc_gain_and_standard_error(spark, oof, folded):
    constant_df = table(
        spark, TABLE_SCHEMAS["oof_predictions"], [("c", i, 0, 0, 0.5) for i in range(5)]
    )
    std_error = math.sqrt(2 * 0.25**2 / 2 / 2)
    assert rows(auc_gain_significance(oof.union(constant_df), folded)) == [
        ("a", "b", 1, 2, 0.75, 0.5, -0.25, None, None),
        ("a", "c", 2, 2, 0.875, 0.5, -0.375, pytest.approx(std_error), True),
        ("b", "c", 1, 2, 0.5, 0.5, 0.0, None, None),
    ]
