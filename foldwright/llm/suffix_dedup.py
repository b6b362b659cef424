"""Cross-document substring deduplication using a suffix array.

A suffix array of the raw corpus would need a row per byte. As in prefix-free parsing (Boucher et
al., 2019), it is built over a dictionary of the corpus's distinct phrases instead:

1. Split distinct texts into phrases, each with an anchor hash (``anchors``). A phrase whose anchor
   occurs in only one text cannot contain a duplicate and is filtered out.
2. Deduplicate identical phrases into one dictionary entry, assigned to the earliest document.
3. Sort the entries' suffixes in Spark by prefix doubling (``prefix_doubling``).
4. From each document, remove occurrences of other documents' entries and the duplicate windows
   within its own entries.

Hashes are only used to group candidates. Everything removed has been compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.sql import aliased_columns
from foldwright.llm.anchors import MIN_WINDOW, Phrases
from foldwright.llm.batches import (
    Columns,
    to_list_array,
    map_cogroups,
    map_groups,
    map_partitions,
    map_text_chunks,
    ranges,
    start_offsets,
    iter_text_chunks,
)
from foldwright.llm.corpus import ROW_KEY, to_text_rows
from foldwright.llm.prefix_doubling import find_duplicate_windows
from foldwright.operators.groups import is_hot_key, salt_column
from foldwright.operators.joins import SEARCH_SHARE
from foldwright.runtime import (
    repartition_by_keys,
    get_parallelism,
    session_settings,
    estimate_num_partitions,
)
from foldwright.sources.staging import Staging

# Approximate size of the blocks that texts are grouped into for anchor lookups.
BLOCK_BYTES = 2 << 20
# Each task in the shared-anchor search receives about this many blocks' worth of anchors.
BLOCKS_PER_BUCKET = 8
# An anchor is split as a hot key once it has this fraction of an average task's phrases.
HOT_TASK_SHARE = 0.5
# Sorting one phrase costs about as much as sorting this many narrow rows.
ROWS_PER_PHRASE = 3

# Keep Arrow batches small: sending one to Python holds several copies in off-heap memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BLOCK_BYTES)}
_CLEANED_SCHEMA = """doc_id long, n_bytes long, span_starts array<long>, span_stops array<long>,
    remaining binary"""


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Matching uses the original UTF-8 bytes, so overlapping matches count, while repeats within a
    single document are kept. Returns, for each row, ``doc_id``, ``n_bytes``, the merged removed
    spans as ``span_starts`` and ``span_stops``, and the ``remaining`` bytes. A span boundary may
    fall inside a multi-byte character.

    Nothing is removed from texts that are null, empty or shorter than ``window``. Rows with the
    same id are not deduplicated against each other.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"a window needs at least {MIN_WINDOW} bytes")
    texts_df = to_text_rows(documents).select(
        *ROW_KEY, *aliased_columns(text="binary(text)")
    )
    with Staging(documents.sparkSession) as staging:
        with session_settings(documents.sparkSession, _SMALL_BATCH_CONF):
            blocks_df = staging.store(_distinct_texts(texts_df, window))
            shared_anchors_df = staging.store(_find_shared_anchors(blocks_df, window))
        originals_df = staging.store(blocks_df.select(*ROW_KEY))
        phrases_df = staging.store(
            _find_shared_phrases(blocks_df, shared_anchors_df, window)
        )
        staging.release(blocks_df, shared_anchors_df)
        num_partitions = estimate_num_partitions(ROWS_PER_PHRASE * phrases_df.count())
        candidates_df = staging.store(
            _find_candidate_phrases(
                _split_hot_anchors(phrases_df, window, num_partitions), num_partitions
            )
        )
        staging.release(phrases_df)
        spans_df = staging.result(
            _collect_removal_spans(originals_df, candidates_df, window, num_partitions)
        )
    # A long enough text that is missing from the originals is an exact duplicate: remove all of it.
    default_spans_sql = f"if(length(text) < {window}, array(), array({_encode_span('0', 'length(text)')}))"
    joined_df = texts_df.join(spans_df, ROW_KEY, "left").withColumn(
        "cuts", F.expr(f"coalesce(cuts, {default_spans_sql})")
    )
    return map_text_chunks(joined_df, _remove_spans, _CLEANED_SCHEMA)


def _distinct_texts(texts_df: DataFrame, window: int) -> DataFrame:
    """Deduplicate texts of at least ``window`` bytes, keep the smallest id and add ``block``."""
    distinct_df = (
        texts_df.filter(F.length("text") >= window)
        .groupBy("variant", "text")
        .agg(*aliased_columns(doc_id="min(doc_id)"))
    )
    schema = "block long, doc_id long, variant int, text binary"
    return map_text_chunks(distinct_df, _assign_block, schema, BLOCK_BYTES)


def _assign_block(chunk: pa.RecordBatch) -> Columns:
    block = pa.repeat(chunk["doc_id"][0], len(chunk))
    return {"block": block, **dict(zip(chunk.column_names, chunk.columns))}


def _find_shared_anchors(blocks_df: DataFrame, window: int) -> DataFrame:
    """Return each block's anchors that occur in more than one text of the corpus."""
    block_count = blocks_df.select("block").distinct().count()
    buckets = max(
        get_parallelism(blocks_df.sparkSession), block_count // BLOCKS_PER_BUCKET
    )
    bucketed_df = map_partitions(
        blocks_df.select("block", "text"),
        partial(_anchors_by_bucket, window, buckets),
        "bucket long, block long, anchors array<long>",
    )
    return map_groups(
        bucketed_df,
        ["bucket"],
        _filter_shared_anchors,
        "block long, anchors array<long>",
    )


def _anchors_by_bucket(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit each block's anchors by bucket: twice if in several of its texts, otherwise once."""
    for batch in batches:
        for block in pc.unique(batch["block"]):
            anchor_arrays, text_indices = [], []
            for chunk in iter_text_chunks(
                batch.filter(pc.equal(batch["block"], block))
            ):
                phrases = Phrases.of(chunk["text"].to_pylist(), window)
                text_indices.append(phrases.owners + len(anchor_arrays) * len(batch))
                anchor_arrays.append(phrases.anchors)
            anchors = _cap_anchor_occurrences(
                np.concatenate(anchor_arrays), np.concatenate(text_indices)
            )
            bucket_ids, sizes = np.unique(
                (anchors >> 32) * buckets >> 32, return_counts=True
            )
            yield {
                "bucket": bucket_ids,
                "block": pa.repeat(block, len(bucket_ids)),
                "anchors": to_list_array(anchors, sizes),
            }


def _cap_anchor_occurrences(
    anchors: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    order = np.argsort(anchors)
    anchors = anchors[order]
    text_indices = text_indices[order]
    run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    is_shared = np.minimum.reduceat(text_indices, run_starts) < np.maximum.reduceat(
        text_indices, run_starts
    )
    return np.repeat(anchors[run_starts], 1 + is_shared)


def _filter_shared_anchors(asked: pa.Table) -> Columns:
    anchor_lists = asked["anchors"].combine_chunks()
    anchors = anchor_lists.flatten().to_numpy()
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    sizes = np.bincount(
        anchor_lists.value_parent_indices().to_numpy()[is_shared],
        minlength=len(anchor_lists),
    )
    return {
        "block": asked["block"].filter(sizes > 0),
        "anchors": to_list_array(anchors[is_shared], sizes[sizes > 0]),
    }


def _find_shared_phrases(
    blocks_df: DataFrame, shared_anchors_df: DataFrame, window: int
) -> DataFrame:
    """Return phrases with a shared anchor. ``place`` packs the text variant and the byte offset."""
    schema = "anchor long, doc_id long, place long, phrase binary"
    return map_cogroups(
        blocks_df,
        shared_anchors_df,
        "block",
        partial(_extract_block_phrases, window),
        schema,
    )


def _extract_block_phrases(window: int, block: pa.Table, answers: pa.Table) -> Columns:
    shared_anchors = np.sort(answers["anchors"].combine_chunks().flatten().to_numpy())
    columns = {"anchor": [], "doc_id": [], "place": [], "phrase": []}
    if not len(shared_anchors):
        return columns
    for chunk in iter_text_chunks(block):
        texts = chunk["text"].to_pylist()
        phrases = Phrases.of(texts, window)
        nearest = shared_anchors.take(
            np.searchsorted(shared_anchors, phrases.anchors), mode="clip"
        )
        text_indices, starts, window_counts, anchors = phrases.select(
            nearest == phrases.anchors
        )
        variants = chunk["variant"].to_numpy().astype(np.int64)
        columns["anchor"].append(anchors)
        columns["doc_id"].append(chunk["doc_id"].to_numpy()[text_indices])
        columns["place"].append(variants[text_indices] << 32 | starts)
        columns["phrase"].append(
            _extract_byte_ranges(
                texts, text_indices, starts, window_counts + window - 1
            )
        )
    return {name: pa.chunked_array(parts) for name, parts in columns.items()}


def _extract_byte_ranges(
    texts: list[bytes], text_indices: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    starts = (
        start_offsets(np.array([len(text) for text in texts]))[text_indices] + starts
    )
    values = np.frombuffer(b"".join(texts), np.uint8)[ranges(starts, sizes)]
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _split_hot_anchors(
    phrases_df: DataFrame, window: int, num_partitions: int
) -> DataFrame:
    """Split hot anchors to reduce skew, flagging their duplicate phrases as ``copied``.

    A hot anchor's remaining phrases are exploded into individual windows, each re-keyed by a hash
    of all of its bytes.
    """
    sample_df = phrases_df.select("anchor").sample(SEARCH_SHARE, seed=0)
    samples_per_task = (
        SEARCH_SHARE
        * phrases_df.count()
        / max(num_partitions, get_parallelism(phrases_df.sparkSession))
    )
    is_hot = is_hot_key(
        sample_df, "anchor", max(2, round(HOT_TASK_SHARE * samples_per_task))
    )
    phrases_df = phrases_df.withColumn("copied", F.lit(False))
    starts = F.expr(f"explode(sequence(0, if(copied, 0, length(phrase) - {window})))")
    substring_sql = f"if(copied, phrase, substring(phrase, start + 1, {window}))"
    windows_df = (
        _flag_duplicate_phrases(phrases_df.filter(is_hot))
        .withColumn("start", starts)
        .select(
            "doc_id",
            "copied",
            *aliased_columns(place="place + start", phrase=substring_sql),
        )
    )
    # Known duplicates need no further comparison, so spread them evenly across partitions.
    anchor = F.expr("if(copied, xxhash64(doc_id, place), xxhash64(phrase))")
    split_df = _flag_duplicate_phrases(windows_df).withColumn("anchor", anchor)
    return phrases_df.filter(~is_hot).unionByName(split_df)


def _flag_duplicate_phrases(phrases_df: DataFrame) -> DataFrame:
    """Flag duplicates within salted groups first, then among the earliest rows of those groups."""
    salt = salt_column(phrases_df, "doc_id")
    for salt_key in (salt, F.when(F.col("copied"), salt)):
        phrases_df = phrases_df.withColumn(
            "copied", F.col("copied") | _is_later_occurrence("phrase", salt_key)
        )
    return phrases_df


def _find_candidate_phrases(phrases_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``copied`` phrases and the dictionary entries that share an anchor with another."""
    anchor_window = Window.partitionBy("anchor")
    flagged_df = (
        repartition_by_keys(phrases_df, num_partitions, "anchor")
        .withColumn(
            "copied", F.col("copied") | _is_later_occurrence("anchor", "phrase")
        )
        .withColumn("entries", F.count_if(~F.col("copied")).over(anchor_window))
    )
    return flagged_df.filter("copied OR entries > 1").select(
        "doc_id",
        "place",
        "copied",
        *aliased_columns(
            size="length(phrase)",
            anchor="if(copied, NULL, anchor)",
            phrase="if(copied, NULL, phrase)",
        ),
    )


def _is_later_occurrence(*partition_cols: str | Column) -> Column:
    return F.col("doc_id") > F.min("doc_id").over(Window.partitionBy(*partition_cols))


def _collect_removal_spans(
    originals_df: DataFrame, candidates_df: DataFrame, window: int, num_partitions: int
) -> DataFrame:
    duplicates_df = find_duplicate_windows(
        candidates_df.filter("NOT copied"), window
    ).select("doc_id", *aliased_columns(place="place + start", size=str(window)))
    spans_df = duplicates_df.unionByName(
        candidates_df.filter("copied").select(duplicates_df.columns)
    ).select(
        "doc_id",
        *aliased_columns(
            variant="int(place >> 32)", cut=_encode_span("place & 4294967295", "size")
        ),
    )
    return (
        repartition_by_keys(
            originals_df.unionByName(spans_df, allowMissingColumns=True),
            num_partitions,
            *ROW_KEY,
        )
        .groupBy(*ROW_KEY)
        .agg(*aliased_columns(cuts="collect_list(cut)"))
    )


def _encode_span(start: str, size: str) -> str:
    """Return SQL that packs a byte span into one bigint that sorts by start offset."""
    return f"(bigint({start}) << 32) + {size}"


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    columns = {"span_starts": [], "span_stops": [], "remaining": []}
    for text, spans in zip(chunk["text"].to_pylist(), chunk["cuts"]):
        starts, sizes = np.divmod(np.sort(spans.values.to_numpy()), 1 << 32)
        max_stops = np.maximum.accumulate(starts + sizes)
        gaps = np.flatnonzero(starts[1:] > max_stops[:-1])
        starts = [*starts[:1].tolist(), *starts[gaps + 1].tolist()]
        stops = [*max_stops[gaps].tolist(), *max_stops[-1:].tolist()]
        remaining_parts = (
            text[stop:start] for stop, start in zip([0, *stops], [*starts, len(text)])
        )
        columns["span_starts"].append(starts)
        columns["span_stops"].append(stops)
        columns["remaining"].append(b"".join(remaining_parts))
    n_bytes = pc.binary_length(chunk["text"]).cast(pa.int64())
    return {"doc_id": chunk["doc_id"], "n_bytes": n_bytes, **columns}
