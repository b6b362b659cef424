"""Predefined corpus queries, each taking a Spark session and a directory of Parquet tables.

They read ``documents`` (doc_id, text, source) and, for the classifiers, ``labels`` (doc_id,
quality, toxic). Each returns a summary of its operator's output, suitable for comparing runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.sql import aliased_columns
from foldwright.llm.exact_dedup import find_exact_duplicates
from foldwright.llm.jaccard_join import link_similar_documents
from foldwright.llm.labelled import HELD_OUT
from foldwright.llm.license_scan import scan_licenses
from foldwright.llm.line_dedup import remove_duplicate_lines
from foldwright.llm.mixing import cyclic_weights, plan_mix
from foldwright.llm.packing import pack_documents
from foldwright.llm.quality_classifier import fit_quality_model, score_quality
from foldwright.llm.quality_rules import apply_quality_rules
from foldwright.llm.suffix_dedup import remove_repeated_passages
from foldwright.llm.toxicity import fit_toxicity_model, score_toxicity
from foldwright.sources.tables import Tables

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def tokenizer_file() -> Path:
    """Return the default tokenizer's path, based on the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates and identify the document to keep from each group."""
    return find_exact_duplicates(_load_documents(spark, folder))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, in spans of at least 50 bytes."""
    return remove_repeated_passages(_load_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        *aliased_columns(
            n_removed="n_bytes - length(remaining)",
            n_spans="bigint(size(span_starts))",
            kept_sha256="sha2(remaining, 256)",
        ),
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return link_similar_documents(_load_documents(spark, folder))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without held-out labels."""
    documents = _load_documents(spark, folder)
    model = fit_toxicity_model(documents, _load_training_labels(spark, folder))
    return _with_prediction(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    return plan_mix(_load_documents(spark, folder), SOURCE_WEIGHTS).drop(
        "variant", "spans"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document segment in the packed 2048-token sequences."""
    segments = pack_documents(_load_documents(spark, folder), tokenizer_file(), END_ID)
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without held-out labels."""
    documents = _load_documents(spark, folder)
    model = fit_quality_model(documents, _load_training_labels(spark, folder))
    return _with_prediction(score_quality(documents, model), QUALITY_THRESHOLD)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences, from name matches (``base_labels``) or any match (``labels``)."""
    scanned = scan_licenses(_load_documents(spark, folder))
    return scanned.select(
        "*", *aliased_columns(names="filter(matches, found -> found.is_name)")
    ).select(
        "doc_id",
        "n_words",
        *aliased_columns(
            n_base="bigint(size(names))",
            first_word="array_min(names.first_word)",
            last_word="array_max(names.first_word)",
            base_labels="array_join(sort_array(array_distinct(names.label)), ',')",
            labels="array_join(sort_array(array_distinct(matches.label)), ',')",
            score="coalesce(array_max(matches.similarity), 0D)",
        ),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    return apply_quality_rules(_load_documents(spark, folder)).drop("text")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    cleaned = remove_duplicate_lines(_load_documents(spark, folder))
    removed_count = aliased_columns(n_removed="bigint(size(removed_lines))")
    return cleaned.select("doc_id", "n_lines", *removed_count, "removed_lines", "text")


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder)["documents"]


def _load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder)["labels"].filter(f"NOT {HELD_OUT}")


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        *aliased_columns(
            held_out=HELD_OUT, score="score", predicted=f"int(score >= {threshold}D)"
        ),
    )
