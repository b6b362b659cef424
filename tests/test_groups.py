import random

import pytest
from pyspark.sql import functions as F

from foldwright.operators.components import union_find
from foldwright.operators.groups import (
    salted_join,
    with_group_totals,
    filter_duplicate_keys,
)
from foldwright.sources.staging import Staging
from foldwright.sources.storage import Location
from tests.support import rows, brute_force_connected_components, table


@pytest.fixture
def skewed(spark, no_broadcast, many_partitions):
    """Build skewed data: half the rows have key 0, ten form pairs, and the rest have unique keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id < 20 THEN -1 - id div 4 ELSE id END"
    return spark.range(20_000, numPartitions=4).selectExpr("id", f"{key_expr} AS key")


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_group_totals_are_exact_and_limit_partition_skew(skewed):
    totals = with_group_totals(
        skewed, ["key"], "id", size=("sum", "1"), last=("max", "id")
    )
    assert rows(totals.filter("id IN (2, 5, 99)"), "id", "size", "last") == [
        (2, 10_000, 19_998),
        (5, 2, 7),
        (99, 1, 99),
    ]
    assert largest_partition_fraction(totals) < 0.35


def test_salted_join_has_inner_join_semantics(spark, skewed):
    lookup = table(
        spark, "key long, name string", [(0, "hot"), (99, "rare"), (-99, "unused")]
    )
    joined = salted_join(skewed, lookup, ["key"], "id")
    assert rows(joined.groupBy("name").count()) == [("hot", 10_000), ("rare", 1)]
    assert largest_partition_fraction(joined) < 0.6


def test_filter_keeps_only_rows_with_duplicate_keys(skewed):
    duplicates_df = filter_duplicate_keys(skewed, "key", "id")
    assert rows(duplicates_df, "id") == [
        (i,) for i in range(20_000) if i % 2 == 0 or i < 20
    ]
    assert largest_partition_fraction(duplicates_df) < 0.6


def test_union_find_handles_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((30, i) for i in range(30)),
        (5, 5),
        (-1, -2),
        (-2, -1),
    ]
    edges += [(50, 51), (51, 52), (52, 50)]
    expected = brute_force_connected_components(
        {node for edge in edges for node in edge},
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )
    with Staging(spark) as staging:
        actual = rows(union_find(table(spark, "a long, b long", edges), staging))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_staging_deletes_temporary_tables_and_preserves_result(spark):
    with Staging(spark) as staging:
        staged_df = staging.store(spark.range(5))
        files = staged_df.inputFiles()
        result = staging.result(staged_df.filter("id > 2"))
    assert files and not any(Location(spark, file).exists() for file in files)
    assert rows(result) == [(3,), (4,)]
