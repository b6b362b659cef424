"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import quoted
from foldwright.runtime import repartition_by_keys, materialize, get_parallelism

BROADCAST_SETTING = "spark.foldwright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
# Maximum number of hot keys to salt, and the fraction of rows sampled to detect them.
MAX_HOT_KEYS = 1000
SEARCH_SHARE = 0.01


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df``, sized as uncompressed JSON, fits the session's broadcast threshold."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    (size_bytes,) = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()
    return (size_bytes or 0) <= threshold


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int = 1,
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with one row per key.

    The lookup is broadcast if it is small enough. Otherwise the join runs in at least ``tasks``
    tasks and hot keys are salted by source partition id, which distributes even identical rows
    and is stable across task retries. Only the lookup rows for hot keys are replicated. Hot key
    detection affects task balance, never the result.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)

    key_hash = F.xxhash64(*map(quoted, keys))
    key_counts = (
        df.select(key_hash.alias("key"))
        .sample(SEARCH_SHARE, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = [
        row.key
        for row in key_counts.filter("count > 1")
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    ]
    salt_count = F.when(
        key_hash.isin(hot_keys), get_parallelism(df.sparkSession)
    ).otherwise(1)
    # The salted hash is the first join key, so the sort rarely has to compare wide keys.
    salted = df.withColumn(
        "_salted", key_hash.bitwiseXOR(F.spark_partition_id() % salt_count)
    )
    salted_lookup = lookup.withColumn(
        "_salted", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    salted_lookup = salted_lookup.withColumn(
        "_salted", key_hash.bitwiseXOR(F.col("_salted"))
    )
    if tasks > 1:
        salted = repartition_by_keys(salted, tasks, "_salted", *map(quoted, keys))
        salted_lookup = repartition_by_keys(
            salted_lookup, tasks, "_salted", *map(quoted, keys)
        )
    return salted.join(salted_lookup.hint("merge"), ["_salted", *keys], how).drop(
        "_salted"
    )


def compare_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two DataFrames as multisets, returning each distinct row with its count per side."""
    combined = left.selectExpr("*", "true AS _left").unionByName(
        right.selectExpr("*", "false AS _left")
    )
    return combined.groupBy(*map(quoted, left.columns)).agg(
        F.expr("count_if(_left) AS left_count"),
        F.expr("count_if(NOT _left) AS right_count"),
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames have the same rows, counting duplicates and ignoring order."""
    return compare_row_counts(left, right).filter("left_count != right_count").isEmpty()
