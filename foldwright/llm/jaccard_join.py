"""Jaccard similarity self-join on word n-grams, using MinHash LSH.

1. Documents with identical word sequences are collapsed to one representative.
2. Band hashes are shuffled, and texts that share no bucket with another text are pruned.
3. The remaining candidates are verified on their full n-gram sets (``tiles``).
4. Union-find groups the linked documents into connected components.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.sql import aliased_columns
from foldwright.llm.banding import Similarity
from foldwright.llm.batches import Columns, to_list_array, map_text_chunks
from foldwright.llm.corpus import ROW_KEY, filter_kept_documents, to_text_rows
from foldwright.llm.shingles import Shingles
from foldwright.llm.tiles import verify_candidates
from foldwright.operators.components import union_find
from foldwright.operators.groups import (
    salted_join,
    with_group_totals,
    filter_duplicate_keys,
)
from foldwright.sources.staging import Staging

NEAR_DUPLICATE_SIMILARITY = Similarity(
    shingle=5, threshold=0.8, recall=0.999999, max_hashes=192
)


def link_similar_documents(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Link similar documents and group them into connected components.

    Returns ``doc_id``, ``class_id`` (the smallest id in the component) and ``n_links`` (the number
    of other documents it is linked to, including exact duplicates) for each document.

    Words are split on whitespace and are case-sensitive. A text shorter than one n-gram is linked
    only to texts with the same words, so null and empty texts form one component. Rows that share
    an id are treated as one document, represented by one of their texts, chosen deterministically.
    """
    rows = to_text_rows(documents).select(
        *ROW_KEY, *aliased_columns(text="binary(text)")
    )
    with Staging(documents.sparkSession) as staging:
        signatures = staging.store(
            _with_duplicate_groups(staging.store(_compute_signatures(rows, similarity)))
        )
        representatives = signatures.filter("doc_id = original").withColumn(
            "node", F.col("doc_id")
        )
        members = representatives.select(
            "node", *aliased_columns(bucket="explode(buckets)")
        )
        members = staging.store(filter_duplicate_keys(members, "bucket", "node"))
        candidates = (
            representatives.join(members, "node", "left_semi")
            .join(rows, ROW_KEY)
            .dropDuplicates(ROW_KEY)
            .select("node", "text", *aliased_columns(weight="copies"))
        )
        shingler = partial(_build_word_shingles, similarity.shingle)
        edges = verify_candidates(
            members, candidates, shingler, similarity.threshold, staging
        )
        roots = union_find(edges.select("node", "partner"), staging)
        components = (
            representatives.join(
                edges.groupBy("node").agg(*aliased_columns(links="sum(links)")),
                "node",
                "left",
            )
            .join(roots, "node", "left")
            .select(
                "original",
                *aliased_columns(
                    class_id="coalesce(root, original)",
                    n_links="copies - 1 + coalesce(links, 0)",
                ),
            )
        )
        assignments = salted_join(
            signatures.select("doc_id", "original"), components, ["original"], "doc_id"
        )
        return staging.result(assignments.select("doc_id", "class_id", "n_links"))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each component."""
    components = link_similar_documents(documents, similarity)
    return filter_kept_documents(
        documents, components.withColumn("kept", F.expr("doc_id = class_id"))
    )


def _compute_signatures(rows: DataFrame, similarity: Similarity) -> DataFrame:
    signatures = map_text_chunks(
        rows,
        partial(_compute_chunk_signatures, similarity),
        "doc_id long, variant int, digest binary, buckets array<long>",
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("variant"))
    return signatures.withColumn("place", row_number).filter("place = 1").drop("place")


def _build_word_shingles(width: int, contents: list[bytes]) -> Shingles:
    return Shingles.of_words([content.split() for content in contents], width)


def _compute_chunk_signatures(similarity: Similarity, chunk: pa.RecordBatch) -> Columns:
    tokenized = [text.split() for text in chunk["text"].to_pylist()]
    banding = similarity.banding
    shingles = Shingles.of_words(tokenized, similarity.shingle, exact=False)
    buckets = shingles.bands(banding, similarity.seed)
    return {
        "doc_id": chunk["doc_id"],
        "variant": chunk["variant"],
        "digest": [hashlib.sha256(b" ".join(words)).digest() for words in tokenized],
        "buckets": to_list_array(buckets.ravel(), np.full(len(chunk), banding.bands)),
    }


def _with_duplicate_groups(signatures: DataFrame) -> DataFrame:
    """Add ``original`` (the smallest id with the same words) and ``copies`` (the group size)."""
    aggregations = {"original": ("min", "doc_id"), "copies": ("sum", "1")}
    return with_group_totals(signatures, ["digest"], "doc_id", **aggregations).drop(
        "digest"
    )
