"""Exact verification of MinHash bucket candidates, without materializing a row per pair.

Texts are grouped with their likely matches into blocks of bounded size. A pair of blocks forms a
tile, which contains only the texts that share a bucket with the other block. Each tile compares
full shingle sets and emits, per text, only a link count and one edge for union-find. A bucket of
any size is therefore distributed over as many tasks as it needs, without dropping any links.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import aliased_columns
from foldwright.llm.batches import Columns, map_groups
from foldwright.llm.shingles import Shingles
from foldwright.operators.groups import salted_join, with_group_totals
from foldwright.sources.staging import Staging

Shingler = Callable[[list[bytes]], Shingles]

# Approximate limits on the bytes of text and the number of texts per block.
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 128


def verify_candidates(
    members_df: DataFrame,
    texts_df: DataFrame,
    shingler: Shingler,
    threshold: float,
    staging: Staging,
) -> DataFrame:
    """Return, per ``node`` and tile, the total weight of its ``links`` and a connected ``partner``.

    ``members_df`` has ``node`` and ``bucket``. ``texts_df`` has the ``text`` and ``weight`` of each
    of those nodes. Summing ``links`` across tiles gives a node's total, and the node-partner edges
    span each connected component.
    """
    texts_df = staging.store(texts_df.withColumn("size", F.length("text")))
    blocks_df = staging.store(
        _assign_blocks(members_df, texts_df.select("node", "size"))
    )
    edges_df = map_groups(
        _build_tiles(members_df, blocks_df, texts_df),
        ["low", "high"],
        partial(_verify_tile, shingler, Fraction(threshold).limit_denominator()),
        "node long, partner long, links long",
    )
    return staging.store(edges_df)


def _assign_blocks(members_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Assign texts to blocks, grouping them by the smallest node in any of their buckets.

    Large groups are split, and small ones are combined into blocks that are about half full.
    """
    load_sql = f"greatest(size, {BLOCK_BYTES // BLOCK_TEXTS})"
    half_block_bytes = BLOCK_BYTES // 2
    num_pooled_blocks = (
        sizes_df.selectExpr(f"sum({load_sql})").first()[0] or 0
    ) // half_block_bytes + 1
    bucket_leaders_df = with_group_totals(
        members_df, ["bucket"], "node", leader=("min", "node")
    )
    node_leaders_df = (
        bucket_leaders_df.groupBy("node")
        .agg(*aliased_columns(leader="min(leader)"))
        .join(sizes_df, "node")
    )
    salt_sql = f"pmod(xxhash64('block', node), ceil(load / {BLOCK_BYTES}))"
    block_sql = f"if(load > {half_block_bytes}, xxhash64(leader, {salt_sql}), pmod(xxhash64(leader), {num_pooled_blocks}))"
    group_loads_df = with_group_totals(
        node_leaders_df, ["leader"], "node", load=("sum", load_sql)
    )
    return group_loads_df.select("node", *aliased_columns(block=block_sql))


def _build_tiles(
    members_df: DataFrame, blocks_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Replicate each text once per block that it shares a bucket with, including its own."""
    bucket_blocks_df = (
        members_df.join(blocks_df, "node")
        .groupBy("bucket")
        .agg(*aliased_columns(met="collect_set(block)"))
    )
    candidate_blocks_df = (
        salted_join(members_df, bucket_blocks_df, ["bucket"], "node")
        .groupBy("node")
        .agg(*aliased_columns(met="array_distinct(flatten(collect_list(met)))"))
    )
    return (
        candidate_blocks_df.join(blocks_df, "node")
        .join(texts_df, "node")
        .withColumn("other", F.explode("met"))
        .select(
            "node",
            "weight",
            "block",
            "text",
            *aliased_columns(low="least(block, other)", high="greatest(block, other)"),
        )
    )


def _verify_tile(shingler: Shingler, threshold: Fraction, tile: pa.Table) -> Columns:
    tile = tile.sort_by("node")
    nodes, weights, blocks = (
        tile[name].to_numpy() for name in ("node", "weight", "block")
    )
    intersections = shingler(tile["text"].to_pylist()).overlaps()
    unions = (
        np.add.outer(intersections.diagonal(), intersections.diagonal()) - intersections
    )
    is_similar = intersections * threshold.denominator >= unions * threshold.numerator
    # Pairs within a block are counted only in that block's diagonal tile (low == high).
    group_ids = nodes if tile["low"][0] == tile["high"][0] else blocks
    links = (is_similar & np.not_equal.outer(group_ids, group_ids)) @ weights
    return {
        "node": nodes,
        "partner": nodes[_find_component_roots(is_similar)],
        "links": links,
    }


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, for a small graph with self-loops."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
