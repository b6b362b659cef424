"""Suffix sorting by prefix doubling (Manber and Myers, 1993), implemented with Spark sorts.

Suffixes only need to be sorted by their first ``window_size`` bytes, and only among phrases with
the same anchor, so a single shuffle by anchor covers all rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.sql import aliased_columns
from foldwright.runtime import (
    repartition_by_keys,
    get_parallelism,
    estimate_num_partitions,
)

# Maximum number of leading bytes used directly as a suffix's initial rank.
MAX_SEED_BYTES = 16

_SUFFIX = ["anchor", "doc_id", "place", "start"]


def find_duplicate_windows(phrases: DataFrame, window_size: int) -> DataFrame:
    """Return the byte windows that also occur in a document with a smaller ``doc_id``.

    Each input row has ``anchor``, ``doc_id``, ``place`` (unique within the document) and the binary
    ``phrase``. Each output row has the same keys and the window's ``start`` offset in the phrase.
    """
    width = math.ceil(window_size / 2)
    while width > MAX_SEED_BYTES:
        width = math.ceil(width / 2)
    # A phrase explodes to at most one row per byte, and a task holds all rounds' sorts at once.
    (max_suffixes,) = phrases.selectExpr("coalesce(sum(length(phrase)), 0)").first()
    num_partitions = max(
        estimate_num_partitions(max_suffixes), get_parallelism(phrases.sparkSession)
    )
    pairs = _initial_rank_pairs(
        repartition_by_keys(phrases, num_partitions, "anchor"), width, window_size
    )
    for offset in _doubling_offsets(width, window_size)[1:]:
        pairs = _pair_ranks(_rerank(pairs), offset)
    prefix_window = Window.partitionBy("anchor", "rank", "next_rank")
    with_earliest = pairs.select(
        *_SUFFIX, F.min("doc_id").over(prefix_window).alias("earliest")
    )
    return with_earliest.filter("doc_id > earliest").select(*_SUFFIX)


def _doubling_offsets(width: int, window_size: int) -> list[int]:
    """Return the bytes added per round to grow the prefixes from ``width`` to ``window_size``."""
    offsets = []
    while width < window_size:
        offsets.append(min(width, window_size - width))
        width += offsets[-1]
    return offsets


def _initial_rank_pairs(phrases: DataFrame, width: int, window_size: int) -> DataFrame:
    """Build the initial rank pairs, keeping only suffixes that contribute to a window.

    These start at a multiple of the pair length from the start of a window or of its second half.
    """
    offsets = _doubling_offsets(width, window_size)
    pair_length = width + offsets[0]
    num_windows = f"length(phrase) - {window_size - 1}"
    starts = F.expr(f"explode(sequence(0, length(phrase) - {pair_length}))")
    is_needed = f"least(start % {pair_length}, pmod(start - {offsets[-1]}, {pair_length})) < {num_windows}"
    # Strings also compare bytewise, even if invalid UTF-8, and sorts compare them without copying.
    ranks = aliased_columns(
        rank=f"string(substring(phrase, start + 1, {width}))",
        next_rank=f"string(substring(phrase, start + {1 + offsets[0]}, {width}))",
    )
    return (
        phrases.withColumn("start", starts).filter(is_needed).select(*_SUFFIX, *ranks)
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort and re-rank the pairs, dropping suffixes with a unique rank as they cannot be duplicates."""
    rank_window = Window.partitionBy("anchor").orderBy("rank", "next_rank")
    ranked = pairs.select(
        *_SUFFIX,
        F.rank().over(rank_window).alias("new_rank"),
        F.count("*").over(rank_window).alias("last_tie"),
    )
    return ranked.filter("last_tie > new_rank").select(
        *_SUFFIX, *aliased_columns(rank="new_rank")
    )


def _pair_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Pair each suffix's rank with the rank of the suffix ``offset`` bytes later.

    If that suffix was dropped, the extended prefix contains a unique substring and is dropped too.
    """
    phrase_window = Window.partitionBy("anchor", "doc_id", "place")
    stride_window = phrase_window.orderBy(F.col("start") % offset, "start")
    lead_columns = {
        f"next_{name}": F.lead(name).over(stride_window) for name in ("rank", "start")
    }
    return (
        ranks.withColumns(lead_columns)
        .filter(f"next_start = start + {offset}")
        .drop("next_start")
    )
