"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.llm.exact_dedup import drop_exact_duplicates
from foldwright.llm.jaccard_join import drop_near_duplicates
from foldwright.llm.mixing import apply_mix_plan, plan_mix
from foldwright.llm.packing import pack_documents
from foldwright.llm.quality_rules import filter_by_quality_rules
from foldwright.llm.queries import END_ID, SOURCE_WEIGHTS, tokenizer_file
from foldwright.runtime import new_shared_path
from foldwright.sources.staging import Staging
from foldwright.sources.storage import Location
from foldwright.sources.tables import Tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip boilerplate lines from the rest."""
    return _refresh_n_chars(filter_by_quality_rules(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact duplicates."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return _refresh_n_chars(apply_mix_plan(docs, plan_mix(docs, SOURCE_WEIGHTS)))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks into 2048-token sequences."""
    return pack_documents(docs, tokenizer_file(), END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each in the shared directory.

    Only the final stage's output is retained.
    """
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = Tables(spark, sf_dir)["documents"]
    with Staging(spark) as staging:
        previous_outputs = []
        for _, stage in cleaning_stages:
            docs = staging.store(stage(spark, docs, sf_dir))
            staging.release(*previous_outputs)
            previous_outputs = [docs]
        output = Location(spark, new_shared_path(spark, last_name))
        return output.store(last_stage(spark, docs, sf_dir))


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
