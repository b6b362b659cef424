"""Corpus schema and text handling conventions shared by all operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.sql import literal, aliased_columns, quoted

# Only ASCII whitespace separates words.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD = literal(f"[^{WHITESPACE_CHARS}]+")
_WHITESPACE_PATTERN = literal(f"[{WHITESPACE_CHARS}]+")

# Composite row key. The variant is a hash of the text that distinguishes rows with the same id.
ROW_KEY = ["doc_id", "variant"]


def words(text: str) -> str:
    """Build SQL that splits a text into an array of words."""
    return f"regexp_extract_all({text}, {WORD}, 0)"


def word_count(text: str) -> str:
    """Build SQL that counts the words in a text."""
    return f"bigint(regexp_count({text}, {WORD}))"


def normalize_whitespace(text: str) -> str:
    """Build SQL that collapses each run of whitespace into a single space.

    Most texts contain only single spaces and line feeds, so they skip the regex.
    """
    return let(
        "flat", f"replace({text}, chr(10), ' ')", normalize_line_whitespace("flat")
    )


def normalize_line_whitespace(line: str) -> str:
    """Codegen-compatible :func:`normalize_whitespace` for a column without line feeds."""
    needs_regex = " OR ".join(
        f"contains({line}, {whitespace})"
        for whitespace in ("'  '", "chr(9)", "chr(11)", "chr(12)", "chr(13)")
    )
    return (
        f"if({needs_regex}, regexp_replace({line}, {_WHITESPACE_PATTERN}, ' '), {line})"
    )


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    A regular column is not enough: Spark may inline it into a lambda and recompute it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def to_text_rows(documents: DataFrame, **columns: str) -> DataFrame:
    """Project documents to ``doc_id``, ``variant``, a non-null ``text`` and the given columns.

    The other input columns are nested in the ``rest`` struct to avoid name collisions.
    """
    return documents.filter("doc_id IS NOT NULL").select(
        *aliased_columns(
            doc_id="bigint(doc_id)",
            variant="hash(coalesce(string(text), ''))",
            text="coalesce(string(text), '')",
            rest=_other_columns_struct(documents),
            **columns,
        )
    )


def to_documents(df: DataFrame, template: DataFrame) -> DataFrame:
    """Invert :func:`to_text_rows`, restoring ``template``'s columns with the current ``text``."""
    return df.select(
        *(
            name if name == "text" else F.col("rest")[name].alias(name)
            for name in template.columns
        )
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts first."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def filter_kept_documents(documents: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one unmodified row for each document marked as ``kept`` in ``decisions_df``."""
    rows_df = documents.select(
        "doc_id", "text", *aliased_columns(rest=_other_columns_struct(documents))
    )
    filtered_df = rows_df.join(
        decisions_df.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    return to_documents(deduplicate_by_id(filtered_df), documents)


def _other_columns_struct(documents: DataFrame) -> str:
    return f"struct({', '.join(quoted(name) for name in documents.columns if name != 'text')})"
