"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing.

Documents are hash-partitioned by id into pools of bounded size, and each pool is packed in one
task. Tokenisation runs after the shuffle because token ids are larger than the raw text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import aliased_columns
from foldwright.llm.batches import Columns, map_groups
from foldwright.llm.corpus import to_text_rows
from foldwright.llm.differencing import pack_bins
from foldwright.llm.tokens import ID_TYPE, get_cached_encoder
from foldwright.runtime import get_parallelism

# Target text size per pool. Pools shrink to avoid idle cores, but stay large enough to pack well.
POOL_BYTES = 2 << 20
MIN_POOL_BYTES = 512 << 10

_SEGMENT_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""


class Segment(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = 2048,
    max_piece: int = 512,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and assign every token to exactly one sequence.

    Each document first fills as many whole sequences as possible. The remainder is split into
    segments of at most ``max_piece`` tokens, which are bin-packed into shared sequences. Smaller
    segments reduce padding; with ``max_piece = capacity``, documents that fit are never split.

    Returns one row per segment with ``doc_id``, ``start`` (within the document), ``length``,
    ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` (within the sequence,
    contiguous from 0) and ``ids`` (little-endian uint32). Null and empty texts produce only
    ``end_id``. Duplicate rows are packed separately, as required for mixes that upsample documents.
    """
    if min(capacity, max_piece) < 1:
        raise ValueError("capacity and max_piece must be at least 1")
    spark = documents.sparkSession
    rows = to_text_rows(documents).select(
        "doc_id", "variant", *aliased_columns(text="binary(text)")
    )
    num_bytes = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    num_pools = max(
        1,
        math.ceil(num_bytes / POOL_BYTES),
        min(get_parallelism(spark), num_bytes // MIN_POOL_BYTES),
    )
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    pooled = rows.withColumn(
        "pool", F.expr(f"pmod(xxhash64(doc_id, variant), {num_pools})")
    )
    pack = partial(_pack_pool, definition, end_id, capacity, max_piece)
    return map_groups(pooled, ["pool"], pack, _SEGMENT_SCHEMA)


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return one row per sequence with ``length``, unpadded ``ids``, ``doc_ids`` and ``offsets``."""
    grouped = segments.groupBy("sequence_id").agg(
        *aliased_columns(
            length="sum(length)",
            parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
        )
    )
    return grouped.select(
        "sequence_id",
        "length",
        *aliased_columns(
            ids="aggregate(parts, binary(''), (ids, part) -> concat(ids, part.ids))",
            doc_ids="parts.doc_id",
            offsets="parts.offset",
        ),
    )


def _pack_pool(
    definition: Broadcast, end_id: int, capacity: int, max_piece: int, pool: pa.Table
) -> Columns:
    encoder = get_cached_encoder(definition.value)
    eos_bytes = ID_TYPE.type(end_id).tobytes()
    pool = pool.sort_by([("doc_id", "ascending"), ("variant", "ascending")])
    encoded = encoder.encode(pool["text"].combine_chunks())
    segments = [
        segment
        for doc_id, ids in zip(pool["doc_id"].to_pylist(), encoded)
        for segment in _split_document(doc_id, ids + eos_bytes, capacity, max_piece)
    ]
    sequences = [[segment] for segment in segments if segment.length == capacity]
    short_segments = [segment for segment in segments if segment.length < capacity]
    for indices in pack_bins([segment.length for segment in short_segments], capacity):
        sequences.append([short_segments[i] for i in sorted(indices)])

    columns = {name: [] for name in (*Segment._fields, "sequence_id", "offset")}
    for sequence_id, sequence in enumerate(sequences, pool["pool"][0].as_py() << 32):
        offset = 0
        for segment in sequence:
            for column, value in zip(columns.values(), (*segment, sequence_id, offset)):
                column.append(value)
            offset += segment.length
    return columns


def _split_document(
    doc_id: int, ids: bytes, capacity: int, max_piece: int
) -> Iterator[Segment]:
    itemsize = ID_TYPE.itemsize
    start, num_tokens = 0, len(ids) // itemsize
    while start < num_tokens:
        length = (
            capacity
            if num_tokens - start >= capacity
            else min(num_tokens - start, max_piece)
        )
        yield Segment(
            doc_id,
            start,
            length,
            num_tokens,
            ids[start * itemsize : (start + length) * itemsize],
        )
        start += length
