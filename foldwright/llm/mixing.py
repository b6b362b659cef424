"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

1. Compute each source's target word count from its weight, capped by the repeat limit.
2. Allocate the blocks of the mix to sources using the highest averages method.
3. Hash-partition each source's documents into shards, and allocate its blocks to them as in step 2.
4. Treat each shard as a circular buffer of documents in seeded order, and read its quota of blocks
   from a seeded start block. A quota larger than the shard wraps around and repeats documents
   evenly. Blocks are contiguous, so only the documents at either end of the range can be truncated.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from foldwright.functions.sql import literal, aliased_columns, quoted
from foldwright.llm.apportionment import allocate_capped_shares, sainte_lague
from foldwright.llm.batches import Columns, map_groups
from foldwright.llm.corpus import (
    ROW_KEY,
    WHITESPACE_CHARS,
    to_documents,
    to_text_rows,
    word_count,
)
from foldwright.runtime import Record, create_dataframe
from foldwright.sources.staging import Staging

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Planning collects and broadcasts one record per source, so inputs with more sources are rejected.
MAX_SOURCES = 200_000
# Target shard size. The shard count per source is capped because a single task apportions them.
DOCUMENTS_PER_SHARD = 128
MAX_SHARDS = 1 << 18
# The block size is reduced so that the smallest target spans at least this many blocks.
MIN_BLOCKS = 500


def cyclic_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    return lambda sources: dict(zip(sources, itertools.cycle(weights)))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    source_col: str = "source",
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan for a mix with ``share`` times the word count of the corpus.

    Returns one row per input row with ``doc_id``, ``size`` (in words), ``source_size``, ``target``
    (for its source), ``taken`` (including repeats), ``variant`` and ``spans``. Each span has a word
    offset, ``first``, and a length, ``words``. Sources meet their targets to within about one block
    of at most ``block_words``, and no word is sampled more than ``max_repeats`` times. The plan
    does not depend on partitioning.

    Null is treated as a regular source, and sources without a weight are not sampled. Null and
    empty texts have size 0. Duplicate rows are counted and planned separately.
    """
    doc_sizes = to_text_rows(documents, source=f"string({quoted(source_col)})").select(
        *ROW_KEY, "source", *aliased_columns(size=word_count("text"))
    )
    with Staging(documents.sparkSession) as staging:
        doc_sizes = staging.store(doc_sizes)
        plans = _plan_sources(
            _collect_source_totals(doc_sizes), weights, share, max_repeats, block_words
        )
        sources = create_dataframe(
            documents.sparkSession,
            plans,
            """name string, source_no int, source_size long, target double, blocks long,
            block_words long, shards long""",
        )
        sharded = doc_sizes.join(
            F.broadcast(sources), F.expr("source <=> name")
        ).withColumn(
            "shard", F.expr(f"pmod(xxhash64('shard', {seed}, doc_id, variant), shards)")
        )
        return staging.result(
            _select_blocks(sharded, _compute_shard_quotas(sharded), max_repeats, seed)
        )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a mix plan, returning one row per sampled span with its original ``doc_id``."""
    spans = plan.select(*ROW_KEY, "size", F.inline("spans"))
    spaced_words = f"regexp_extract_all(text, {literal(f'[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*')}, 0)"
    span_text = f"if(words = size, text, array_join(slice({spaced_words}, first + 1, words), ''))"
    rows = to_text_rows(documents).dropDuplicates(ROW_KEY).join(spans, ROW_KEY)
    return to_documents(rows.withColumn("text", F.expr(span_text)), documents)


def _collect_source_totals(doc_sizes: DataFrame) -> list[Row]:
    totals = doc_sizes.groupBy("source").agg(
        *aliased_columns(size="sum(size)", documents="count(*)")
    )
    rows = totals.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    return rows


def _plan_sources(
    totals: Sequence[Row],
    weights: Weights,
    share: float,
    max_repeats: int,
    block_words: int,
) -> list[Record]:
    if callable(weights):
        weights = weights([total.source for total in totals])
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    targets = allocate_capped_shares(
        share * sum(total.size for total in totals),
        [weights.get(total.source, 0) for total in totals],
        [max_repeats * total.size for total in totals],
    )
    min_target = min(filter(None, targets), default=0)
    block_words = max(1, min(block_words, int(min_target / MIN_BLOCKS)))
    block_counts = sainte_lague(targets, round(sum(targets) / block_words))
    return [
        {
            "name": total.source,
            "source_no": i,
            "source_size": total.size,
            "target": targets[i],
            "blocks": int(block_counts[i]),
            "block_words": block_words,
            "shards": min(math.ceil(total.documents / DOCUMENTS_PER_SHARD), MAX_SHARDS),
        }
        for i, total in enumerate(totals)
    ]


def _compute_shard_quotas(sharded: DataFrame) -> DataFrame:
    shards = sharded.groupBy("source_no", "blocks", "shard").agg(
        *aliased_columns(ring="sum(size)")
    )
    schema = "source_no int, shard long, ring long, quota long"
    return map_groups(shards, ["source_no"], _apportion_shards, schema)


def _apportion_shards(shards: pa.Table) -> Columns:
    shards = shards.sort_by("shard")
    quotas = sainte_lague(shards["ring"].to_numpy(), shards["blocks"][0].as_py())
    return {name: shards[name] for name in ("source_no", "shard", "ring")} | {
        "quota": quotas
    }


def _select_blocks(
    sharded: DataFrame, quotas: DataFrame, max_repeats: int, seed: int
) -> DataFrame:
    shard_window = (
        Window.partitionBy("source_no", "shard")
        .orderBy(F.expr(f"xxhash64('order', {seed}, doc_id)"), *ROW_KEY, "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = sharded.join(quotas, ["source_no", "shard"]).withColumn(
        "place", F.sum("size").over(shard_window) - F.col("size")
    )
    first_block = (
        f"pmod(xxhash64({seed}, source, shard), greatest(ring div block_words, 1))"
    )
    with_range = with_offsets.select(
        "*",
        *aliased_columns(
            ahead=f"place - {first_block} * block_words",
            wanted=f"least(quota * block_words, {max_repeats} * ring)",
        ),
    )
    # The document's word offset relative to the first block, for each pass over the shard.
    doc_starts = f"transform(sequence(0, {max_repeats}), turn -> ahead + turn * ring)"
    overlaps = f"""transform({doc_starts}, at -> named_struct(
        'first', int(least(greatest(-at, 0), size)),
        'words', int(greatest(least(at + size, wanted) - greatest(at, 0), 0))))"""
    spans = F.expr(f"filter({overlaps}, span -> span.words > 0)")
    return with_range.withColumn("spans", spans).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *aliased_columns(
            taken="aggregate(spans, 0L, (total, span) -> total + span.words)"
        ),
        "variant",
        "spans",
    )
