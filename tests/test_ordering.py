from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwright.operators.label import id_target_spearman, compute_rolling_positive_rate
from foldwright.operators.ordering import VALUE_RANGE, number_rows, with_value_range
from foldwright.operators.quantiles import exact_quantiles
from tests.support import rows, table


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    words_df = spark.range(3000, numPartitions=5).selectExpr("md5(string(id)) AS word")
    numbered_df, count = number_rows(words_df, [F.desc("word")])
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert count == 3000
    assert [position for _, position in rows(numbered_df)] == list(range(2999, -1, -1))


def test_number_rows_handles_empty_input(spark):
    numbered_df, count = number_rows(spark.range(0), ["id"])
    assert (numbered_df.collect(), count) == ([], 0)


def test_value_ranges_are_balanced_and_ordered_for_clustered_values(spark):
    clustered_df = spark.range(100_000).selectExpr(
        "if(id = 0, 0, 0.5 + id * 1e-13) AS x"
    )
    ranges = with_value_range(clustered_df, "x").groupBy(VALUE_RANGE)
    range_stats = rows(ranges.agg(F.min("x"), F.max("x"), F.count("*")))
    assert max(size for *_, size in range_stats) < 5000
    assert all(
        low[2] < high[1]
        for low, high in zip(range_stats, range_stats[1:], strict=False)
    )


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    columns = [
        rng.normal(size=4001),
        rng.integers(0, 4, 900),
        [7],
        [1, 2],
        [0] * 500 + [1] * 500,
    ]
    records = zip_longest(*(map(float, column) for column in columns))
    df = table(spark, ", ".join(f"x{i} double" for i in range(len(columns))), records)
    probs = {"lowest": 0.0, "q01": 0.01, "median": 0.5, "q99": 0.99, "highest": 1.0}
    actual = rows(exact_quantiles(df, df.schema.fields, probs))
    assert len(actual) == len(columns)
    for i, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(columns[i], list(probs.values())), abs=1e-12
        )


@pytest.mark.parametrize("block_rows", [7, 60, 1000])
def test_rolling_rate_is_independent_of_block_size(spark, many_partitions, block_rows):
    labels = np.random.default_rng(2).integers(0, 2, 6000)
    train_df = table(
        spark, "id bigint, target int", [(3 * i, int(y)) for i, y in enumerate(labels)]
    )
    actual = rows(
        compute_rolling_positive_rate(train_df, block_rows), "row_no", "positive_rate"
    )
    assert [row_no for row_no, _ in actual] == list(range(60, 6001))
    assert [rate for _, rate in actual] == pytest.approx(
        np.convolve(labels, [1 / 60] * 60, "valid")
    )


def test_rolling_rate_is_empty_when_input_is_shorter_than_window(spark):
    assert compute_rolling_positive_rate(
        spark.range(49).selectExpr("id", "1 AS target")
    ).isEmpty()


def test_spearman_uses_average_rank_for_tied_ids(spark):
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 40, 500)
    pairs = zip(
        ids.tolist(), (rng.random(500) < ids / 50).astype(int).tolist(), strict=True
    )
    train_df = table(spark, "id bigint, target int", pairs)
    expected = train_df.toArrow().to_pandas().rank().corr().iloc[0, 1]
    assert id_target_spearman(train_df).first().spearman == pytest.approx(expected)


@pytest.mark.parametrize("values", [[], [(1, 1)], [(1, 0), (2, 0)]])
def test_spearman_is_null_without_variance(spark, values):
    result_df = id_target_spearman(table(spark, "id bigint, target int", values))
    assert rows(result_df) == [(len(values), None)]
