"""Selection of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import aliased_columns, quoted
from foldwright.llm.corpus import deduplicate_by_id

# Maximum number of labelled documents used to fit a classifier. All documents are still scored.
MAX_TRAINING_ROWS = 50_000

# Hold out 20% of the documents from training to measure accuracy.
HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def with_labels(
    rows: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return up to ``max_rows`` labelled documents, one row each, with a binary ``label``.

    Documents are sampled by a hash of their id. Labels other than 0 and 1 are ignored, and
    conflicting labels resolve to 1.
    """
    sampled_labels = (
        labels.select("doc_id", *aliased_columns(label=f"int({quoted(label_column)})"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="max(label)"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return deduplicate_by_id(rows.join(F.broadcast(sampled_labels), "doc_id"))
