"""Tests for feature versions and encoders."""

import pytest
from pyspark.sql import functions as F
from foldwright.operators.encoders import fit_encoder
from foldwright.operators.kinds import classify_features
from foldwright.operators.scaling import compute_numeric_statistics
from tests.support import rows, table


@pytest.fixture(scope="module")
def folded(spark):
    return spark.range(300).selectExpr(
        "id",
        "int(id % 3) AS fold",
        "if(id % 11 = 0, NULL, concat('w', id % 40)) AS word",
        "int(id % 12) AS level",
        "if(id % 7 = 0, double('nan'), sqrt(id)) AS size",
    )


@pytest.mark.parametrize("limit", [20, 100])
def test_features_are_numerical_only_above_cardinality_limit(spark, limit):
    cardinalities = {"at": limit, "over": limit + 1, "far": 50_000}
    df = spark.range(50_000).selectExpr(
        "int(id % 2) + 1 AS fold",
        *(f"id % {count} AS {name}" for name, count in cardinalities.items()),
    )
    (feature_types,) = classify_features(df, 1, limit)
    assert list(feature_types.numerical) == ["over", "far"]


def test_held_out_rows_do_not_leak_into_preprocessing(folded):
    def fit_preprocessing(df):
        feature_types = classify_features(df, 3)
        (statistics,) = (
            compute_numeric_statistics(df, feature_types).filter("fold = 0").collect()
        )
        return fit_encoder(df, feature_types).fits[0], tuple(statistics)

    overrides = {"word": "'leak'", "level": "int(id)", "size": "1e9"}
    modified_df = folded.withColumns(
        {n: F.expr(f"if(fold = 0, {v}, {n})") for n, v in overrides.items()}
    )
    dictionaries, statistics = fit_preprocessing(folded)
    refit_dictionaries, refit_statistics = fit_preprocessing(modified_df)
    assert dictionaries == refit_dictionaries
    assert statistics == pytest.approx(refit_statistics)


def test_inline_and_join_based_encoders_are_equivalent(folded):
    feature_types = classify_features(folded, 3)
    inline = fit_encoder(folded, feature_types)
    joined = fit_encoder(folded, feature_types, list_limit=4)
    assert inline.table is None and joined.table is not None
    for method in ("known_categories", "ordinal", "one_hot"):
        encoded = [
            rows(getattr(encoder, method)(folded, ["id"]))
            for encoder in (inline, joined)
        ]
        assert encoded[0] == encoded[1]
    assert rows(inline.only(2).codes(folded.sparkSession)) == rows(
        joined.only(2).codes(folded.sparkSession)
    )


def test_numeric_only_and_categorical_only_tables(spark, folded):
    numeric_df = folded.select("id", "fold", "size")
    categorical_df = folded.select("id", "fold", "word")
    encoder = fit_encoder(numeric_df, classify_features(numeric_df, 3))
    assert rows(encoder.one_hot(numeric_df, []).distinct()) == [(0, [])]
    assert compute_numeric_statistics(
        categorical_df, classify_features(categorical_df, 3)
    ).isEmpty()


def test_missing_value_sentinel_is_known_category_only_if_seen_as_literal(spark):
    values = [(1, 0, "__MISSING__"), (2, 1, None), (3, 1, "a"), (4, 0, None)]
    df = table(spark, "id int, fold int, word string", values)
    encoder = fit_encoder(df, classify_features(df, 2))
    assert dict(rows(encoder.known_categories(df, ["id"])))[1] is None
    assert rows(encoder.ordinal(df, ["id"])) == [(1, 0), (2, 0), (3, -1), (4, 0)]
