"""Group operations for skewed data, where one group may hold a large share of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwright.operators.joins import MAX_HOT_KEYS, SEARCH_SHARE
from foldwright.runtime import repartition_by_keys, get_parallelism


def with_group_totals(
    rows: DataFrame, keys: list[str], salt_by: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to each row, each specified as a (min, max or sum; expression) pair.

    Groups are salted by a hash of ``salt_by``. Only one partial aggregate per salt is merged for
    each group, so no task processes a whole group. Keys must not be null.
    """
    salted = rows.withColumn("_salt", salt_column(rows, salt_by))
    subtotals = salted.groupBy(*keys, "_salt").agg(
        *(
            F.expr(f"{function}({expr})").alias(name)
            for name, (function, expr) in aggregates.items()
        )
    )
    window = Window.partitionBy(*keys)
    totals = subtotals.withColumns(
        {
            name: F.expr(f"{function}({name})").over(window)
            for name, (function, _) in aggregates.items()
        }
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def aggregate_in_tasks(
    rows: DataFrame, tasks: int, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by high-cardinality keys, using at least ``tasks`` tasks.

    Map-side aggregation saves nothing on mostly unique keys and holds a whole input partition in
    memory, so it is used only for hot keys detected by sampling.
    """
    if tasks <= 1:
        return rows.groupBy(*keys).agg(*aggregates)
    keyed = rows.withColumn("_key", F.xxhash64(*keys))
    is_hot = is_hot_key(keyed.select("_key").sample(SEARCH_SHARE, seed=0), "_key", 2)
    cold_totals = (
        repartition_by_keys(keyed.filter(~is_hot), tasks, *keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return cold_totals.unionByName(keyed.filter(is_hot).groupBy(*keys).agg(*aggregates))


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], salt_by: str
) -> DataFrame:
    """Inner join ``rows`` to ``lookup``, salting the join keys by a hash of ``salt_by``.

    Lookup rows are replicated only for salts that occur, so rare keys add no overhead.
    """
    salted = rows.withColumn("_salt", salt_column(rows, salt_by))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, keys)
    return salted.join(salted_lookup, [*keys, "_salt"]).drop("_salt")


def filter_duplicate_keys(rows: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Return the rows whose integer key occurs more than once, using a single shuffle.

    Hot keys detected by sampling are known to be duplicates, so they can safely be salted.
    """
    is_hot = is_hot_key(rows.select(key).sample(SEARCH_SHARE, seed=0), key, 2)
    salted = rows.withColumn("_salt", F.when(is_hot, salt_column(rows, salt_by)))
    # XOR the salt into the key and back out, since Spark uses radix sort for a single integer key.
    xor_key = F.col(key).bitwiseXOR(F.coalesce("_salt", F.lit(0)))
    unsalted_count = F.count_if(F.col("_salt").isNull()).over(Window.partitionBy(key))
    counted = salted.withColumn(key, xor_key).withColumn("_size", unsalted_count)
    duplicates = counted.filter("_size > 1 OR _salt IS NOT NULL")
    return duplicates.withColumn(key, xor_key).drop("_salt", "_size")


def is_hot_key(rows: DataFrame, key: str, min_rows: int) -> Column:
    """Build a predicate for the top ``MAX_HOT_KEYS`` integer keys with ``min_rows`` rows or more."""
    counts = rows.groupBy(key).count().filter(F.col("count") >= min_rows)
    hot_keys = [
        f"{row[key]}L" for row in counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    return F.expr(f"{key} IN ({', '.join(hot_keys)})" if hot_keys else "false")


def salt_column(rows: DataFrame, salt_by: str) -> Column:
    """Return a hash-based salt in [0, session parallelism) that is stable across task retries."""
    return F.expr(
        f"int(pmod(xxhash64({salt_by}), {get_parallelism(rows.sparkSession)}))"
    )
