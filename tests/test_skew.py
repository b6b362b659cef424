"""Test skewed joins where broadcasting is disabled and one key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from foldwright.operators.joins import lookup_join, have_same_rows
from tests.support import (
    assert_same_table,
    get_physical_plan,
    get_queries_with_sql,
    run_sql,
    table,
)


@pytest.fixture
def skewed(spark):
    return spark.range(30_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 30_000, 2).selectExpr("id AS key", "id + 1 AS value")


def test_small_lookup_is_broadcast(skewed, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, lookup, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_without_broadcast_matches_plain_join(
    no_broadcast, skewed, lookup, how
):
    joined_df = lookup_join(skewed, lookup, ["key"], how=how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert have_same_rows(joined_df, skewed.join(lookup, "key", how))


def test_hot_key_is_spread_across_partitions(
    no_broadcast, many_partitions, skewed, lookup
):
    joined_df = lookup_join(skewed, lookup, ["key"])
    counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(key = 0) AS hot")
    )
    assert max(row.hot for row in counts_df.collect()) < 5000


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_groups",
        "train_test_overlap_rows",
        "duplicate_optimism",
        "encode_ordinal",
        "delivery_exact_duplicates",
        "ledger_failures",
        "importance_by_model",
        "stream_test_drift",
    ],
)
def test_query_matches_reference_sql_without_broadcast(
    spark, no_broadcast, awkward, name
):
    query, statement = get_queries_with_sql()[name]
    assert_same_table(query(spark, awkward).toArrow(), run_sql(statement, awkward))


def test_have_same_rows_counts_duplicates_and_is_null_safe(spark):
    def make_id_df(*values):
        return table(spark, "id int", [(value,) for value in values])

    assert have_same_rows(make_id_df(1, None, 1), make_id_df(None, 1, 1))
    assert not have_same_rows(make_id_df(1, 1, 2), make_id_df(1, 2, 2))
