"""Parse submission metadata from JSON documents, given as ``file_path`` and ``json_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.csv_text import parse_decimal, strict_cast
from foldwright.functions.json_text import instant, is_json_object
from foldwright.functions.sql import aliased_columns

SUBMISSION_PREFIX = "submissions/submission_"
METADATA_SUFFIX = "_metadata.json"

# Read every field as a string so that a type mismatch affects only that field.
_DOCUMENT_SCHEMA = """experiment_id string, model string, feature_version string, oof_auc string,
    random_state string, fold_version string, created_at string, prediction_summary string,
    source_prediction string, submission_file string"""
_SUMMARY_SCHEMA = "min string, max string, mean string, rows string"


def submission_documents(documents: DataFrame) -> DataFrame:
    """Parse each submission document into a typed row. Malformed ones keep only their path."""
    row_count_text = r"regexp_replace(summary.rows, r'\.0+\z', '')"
    return (
        _filter_submissions(documents)
        .select("*", *aliased_columns(readable=is_json_object("json_text")))
        .select(
            "*",
            *aliased_columns(
                document=f"from_json(if(readable, json_text, NULL), '{_DOCUMENT_SCHEMA}')"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                summary=f"from_json(document.prediction_summary, '{_SUMMARY_SCHEMA}')"
            ),
        )
        .selectExpr(
            "file_path",
            "readable",
            "document.experiment_id",
            "document.model",
            "document.feature_version",
            f"{parse_decimal('document.oof_auc')} AS oof_auc",
            "document.source_prediction",
            f"{instant('document.created_at')} AS created_at",
            f"{parse_decimal('summary.min')} AS prediction_min",
            f"{parse_decimal('summary.max')} AS prediction_max",
            f"{parse_decimal('summary.mean')} AS prediction_mean",
            f"{strict_cast(row_count_text, 'bigint')} AS row_count",
            "document.fold_version",
            f"{strict_cast('document.random_state', 'int')} AS random_state",
            "document.submission_file",
        )
    )


def with_latest_flag(submissions: DataFrame) -> DataFrame:
    """Add ``is_last``, which is true for the lexicographically greatest file path."""
    last_path = submissions.agg(F.max("file_path")).scalar()
    return submissions.withColumn("is_last", F.col("file_path") == last_path)


def get_latest_submission(documents: DataFrame) -> DataFrame:
    """Parse only the submission document with the lexicographically greatest path, if any."""
    return submission_documents(
        _filter_submissions(documents).orderBy(F.desc("file_path")).limit(1)
    )


def _filter_submissions(documents: DataFrame) -> DataFrame:
    return documents.filter(
        f"startswith(file_path, '{SUBMISSION_PREFIX}') AND endswith(file_path, '{METADATA_SUFFIX}')"
    )
