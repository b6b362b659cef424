"""Exact deduplication with counting quotient filters.

1. Each partition counts its text fingerprints, building one filter per fingerprint shard.
2. Filters are merged by shard. A million duplicates take two slots, so they cause no data skew.
3. Only documents whose fingerprint occurs more than once are compared, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwright.functions.sql import aliased_columns
from foldwright.llm.batches import Columns, map_groups, map_partitions
from foldwright.llm.corpus import (
    filter_kept_documents,
    normalize_whitespace,
    to_text_rows,
)
from foldwright.llm.quotient_filter import FINGERPRINT_BITS, QuotientFilter
from foldwright.operators.groups import salted_join, with_group_totals
from foldwright.runtime import get_parallelism
from foldwright.sources.staging import Staging

# Approximate cap on documents per merged filter, and on the number a task buffers at a time.
DOCUMENTS_PER_FILTER = 1 << 21


def find_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization.

    Returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalized text) for each row. Null and empty texts form one group.
    Duplicate rows each count toward ``group_size`` and get the same result. Shorter fingerprints
    produce more candidates to compare but never change the result.
    """
    normalized = to_text_rows(documents).select(
        "doc_id", *aliased_columns(text=normalize_whitespace("text"))
    )
    digest = "sha2(text, 256)"
    fingerprint = f"shiftrightunsigned(xxhash64(text), {64 - fingerprint_bits})"
    with Staging(documents.sparkSession) as staging:
        digests = staging.store(
            normalized.select(
                "doc_id", *aliased_columns(text_sha256=digest, fingerprint=fingerprint)
            )
        )
        matched = salted_join(
            digests, _find_duplicate_fingerprints(digests), ["fingerprint"], "doc_id"
        )
        candidate_ids = staging.store(matched.select("doc_id"))
        candidate_texts = staging.store(
            normalized.join(candidate_ids, "doc_id", "left_semi").select(
                "*", *aliased_columns(text_sha256=digest)
            )
        )
        verified = with_group_totals(
            candidate_texts,
            ["text_sha256", "text"],
            "doc_id",
            keep_id=("min", "doc_id"),
            group_size=("sum", "1"),
        )
        unique_docs = digests.join(candidate_ids, "doc_id", "left_anti").select(
            "doc_id", "text_sha256", *aliased_columns(keep_id="doc_id", group_size="1L")
        )
        return staging.result(
            unique_docs.unionByName(verified.drop("text")).select(
                "doc_id",
                "keep_id",
                "group_size",
                *aliased_columns(kept="doc_id = keep_id"),
                "text_sha256",
            )
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping the document with the smallest id in each group."""
    return filter_kept_documents(documents, find_exact_duplicates(documents))


def _find_duplicate_fingerprints(digests: DataFrame) -> DataFrame:
    shards = max(
        get_parallelism(digests.sparkSession),
        digests.count() // DOCUMENTS_PER_FILTER + 1,
    )
    filters = map_partitions(
        digests.select("fingerprint"),
        partial(_build_filters, shards),
        "shard long, filter binary",
    )
    return map_groups(
        filters, ["shard"], _extract_duplicate_fingerprints, "fingerprint long"
    )


def _build_filters(shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        buffered_rows += len(batch)
        if buffered_rows >= DOCUMENTS_PER_FILTER:
            yield _build_shard_filters(np.concatenate(buffer), shards)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _build_shard_filters(np.concatenate(buffer), shards)


def _build_shard_filters(fingerprints: np.ndarray, shards: int) -> Columns:
    fingerprints = fingerprints[np.argsort(fingerprints % shards)]
    shard_ids, offsets = np.unique(fingerprints % shards, return_index=True)
    parts = np.split(fingerprints, offsets[1:])
    return {
        "shard": shard_ids,
        "filter": [QuotientFilter.of(part).to_bytes() for part in parts],
    }


def _extract_duplicate_fingerprints(filters: pa.Table) -> Columns:
    merged = QuotientFilter.merge(
        map(QuotientFilter.from_bytes, filters["filter"].to_pylist())
    )
    fingerprints, counts = merged.entries()
    return {"fingerprint": fingerprints[counts > 1]}
