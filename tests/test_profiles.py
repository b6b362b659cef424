"""Test audit queries that have no SQL equivalent, and audits of empty or very small tables."""

import math

import numpy as np
import pytest

from foldwright.functions.values import value_to_string
from foldwright.operators import drift, duplicates, kinds, profile
from foldwright.operators.layout import ValueCounts
from foldwright.operators.missing import MissingPatterns
from foldwright.queries import audit
from foldwright.queries.common_sql import COLUMNS, FEATURES
from foldwright.sources.tables import Tables
from tests.awkward_tables import make_edge_case_tables
from tests.support import get_physical_plan, get_physical_plan, rows, table


@pytest.fixture(scope="module")
def sides():
    """Return the edge-case train and test rows by split, with NaN replaced by None."""
    tables = make_edge_case_tables()
    return {
        split: [
            {k: None if v != v else v for k, v in row.items()}
            for row in tables[f"{split}_rows"]
        ]
        for split in ("train", "test")
    }


def test_distinct_estimates_are_within_five_percent(spark, awkward, sides):
    actual = audit.approx_distinct_profile(spark, awkward).collect()
    assert len(actual) == 2 * len(COLUMNS) - 1
    for split, name, count, estimate in actual:
        values = [row[name] for row in sides[split] if row[name] is not None]
        assert count == len(values) >= estimate
        assert (estimate == 0) == (count == 0)
        assert abs(estimate - len(set(values))) <= max(1, 0.05 * len(set(values)))


def test_distinct_estimates_of_large_columns(spark):
    large_df = spark.range(300_000).selectExpr(
        "id", "id % 50000 / 7 AS x", "'' AS empty"
    )
    estimates_df = profile.profile_approx_distinct(large_df)
    actual = dict(rows(estimates_df, "column_name", "unique_estimate"))
    assert actual == pytest.approx({"id": 300_000, "x": 50_000, "empty": 1}, rel=0.05)


def test_approximate_quantiles_are_within_rank_error(spark, awkward, sides):
    actual = audit.approx_quantile_profile(spark, awkward).collect()
    numeric_features = {
        name for name, dtype in FEATURES.items() if dtype in ("int", "double")
    }
    assert {row.feature for row in actual} == numeric_features - {"sleep_hours"}
    for split, name, percentile, count, value in actual:
        column = np.array([row[name] for row in sides[split]], float)
        values = np.sort(column[np.isfinite(column)])
        min_rank = np.searchsorted(values, value) + 1
        max_rank = np.searchsorted(values, value, "right")
        tolerance = 0.001 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_row_hashes_match_iff_features_match(spark, awkward, sides):
    hashes = {
        row[:2]: row.signature for row in audit.row_signatures(spark, awkward).collect()
    }
    feature_values = {
        (split, row["id"]): tuple(row[name] for name in FEATURES)
        for split, records in sides.items()
        for row in records
    }
    assert hashes.keys() == feature_values.keys()
    pairs = {(hashes[key], feature_values[key]) for key in hashes}
    assert len(pairs) == len(set(hashes.values())) == len(set(feature_values.values()))


def test_row_hashes_distinguish_null_positions(spark):
    df = table(
        spark, "id int, a int, b int", [(1, 1, None), (2, None, 1), (3, None, None)]
    )
    assert (
        duplicates.compute_row_hashes(df, df).select("signature").distinct().count()
        == 3
    )


def test_exact_duplicates_require_matching_id_and_label(spark):
    values = [
        (1, 1, "a"),
        (1, 1, "a"),
        (1, 0, "a"),
        (2, 1, "a"),
        (3, 1, None),
        (3, 1, None),
    ]
    train_df = table(spark, "id int, target int, x string", values)
    test_df = table(
        spark, "id int, x string", [(1, "a"), (1, "a"), (2, "b"), (9, None)]
    )
    assert rows(duplicates.duplicate_summary(train_df, test_df)) == [(2, 4, 2, 1, 1, 2)]


def test_empty_table_profile_has_one_row_per_column(spark):
    train_df = table(spark, "id bigint, target int, x double, word string", [])
    test_df = train_df.drop("target")
    value_counts = ValueCounts.of(train_df, test_df)
    patterns = MissingPatterns.of(train_df, test_df)
    profile_df = profile.profile_value_counts(value_counts)
    assert (
        rows(profile_df, "missing_rate", "top_frequency", "suspected_id")
        == [(None, 0, False)] * 4
    )
    assert (
        rows(profile.profile_numeric_columns(train_df), "q50", "negative_count")
        == [(None, 0)] * 4
    )
    assert (
        rows(kinds.infer_feature_kinds(train_df), "distinct_count", "kind")
        == [(0, "categorical")] * 2
    )
    missing_df = patterns.by_column().drop("feature")
    assert rows(missing_df) == [(0, None, 0, None, None, None, None, False)] * 2
    assert (
        rows(drift.train_test_summary(value_counts), "test_only_category_count")
        == [(0,)] * 2
    )
    assert rows(duplicates.duplicate_summary(train_df, test_df)) == [(0,) * 6]
    assert rows(patterns.row_summary()) == [(0, *[None] * 8)]


def test_moments_of_one_two_and_three_values(spark):
    df = table(spark, "a int, b int, c int", [(4, 1, 5), (None, 3, 5), (None, None, 5)])
    profile_df = profile.profile_numeric_columns(df)
    actual = rows(profile_df, "column_name", "q25", "std_value", "skew_value")
    assert actual == [
        ("a", 4, None, None),
        ("b", 1.5, math.sqrt(2), None),
        ("c", 5, 0, 0),
    ]


def test_table_without_numeric_features_has_no_outliers(spark):
    assert profile.find_outliers(
        table(spark, "id int, word string", [(1, "a")])
    ).isEmpty()


def test_double_formatting_matches_python_repr(spark):
    values = [
        2.0,
        -0.25,
        1e7,
        123456789.125,
        0.0001,
        0.1 + 0.2,
        math.inf,
        -math.inf,
        0.0,
    ]
    df = table(spark, "x double", [(value,) for value in values])
    formatted_df = df.selectExpr("x", value_to_string(df.schema["x"]))
    assert dict(formatted_df.collect()) == {value: repr(value) for value in values}


def test_label_balance_scans_only_label_column(spark, awkward):
    plan = get_physical_plan(audit.label_balance(spark, awkward))
    assert "ReadSchema: struct<addicted_label:int>" in plan


def test_numeric_profile_prunes_string_columns(spark, awkward):
    plan = get_physical_plan(
        profile.profile_numeric_columns(Tables(spark, awkward)["train_rows"])
    )
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and not any("string" in scan for scan in scans)
