"""Rule-based quality filters for within-document repetition and per-host boilerplate lines.

Implemented entirely in Spark SQL. Counting lines shuffles only their hashes, not their text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import literal, aliased_columns, quoted
from foldwright.llm.corpus import (
    ROW_KEY,
    WORD,
    to_documents,
    let,
    deduplicate_by_id,
    normalize_whitespace,
    to_text_rows,
    words,
)
from foldwright.operators.groups import salted_join
from foldwright.sources.staging import Staging

_SYMBOL = literal("[#*$%&|<>]")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A text fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are covered by repeated n-grams of ``repeat_window`` words.

    A line is boilerplate if it appears in more than ``max_line_documents`` of its host's documents
    and in more than ``max_line_share`` of them. A document also fails if removing boilerplate
    leaves fewer than ``min_words`` words, or less than ``min_left_percent`` of its words.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    max_line_share: float = 0.02
    min_left_percent: int = 20


def apply_quality_rules(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each document and remove its host's boilerplate lines.

    Returns one row per input row with ``doc_id``; the statistics ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of the original text; ``base_failed``;
    ``kept``; ``n_removed_lines``; ``n_words_left``; and the cleaned ``text``.

    Lines are compared after normalising case, whitespace and numbers, and blank lines are never
    removed. Identical texts count as one document, so exact duplicates are not mistaken for
    boilerplate. Rows with a null host are grouped as one host. Null and empty texts fail.
    """
    return _evaluate_rules(documents, host_col, rules).drop("rest")


def filter_by_quality_rules(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the rules, with boilerplate lines removed."""
    return to_documents(
        deduplicate_by_id(_evaluate_rules(documents, host_col, rules).filter("kept")),
        documents,
    )


def _evaluate_rules(
    documents: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    rows = to_text_rows(documents, host=f"xxhash64(string({quoted(host_col)}))")
    with Staging(documents.sparkSession) as staging:
        boilerplate = staging.result(
            _find_boilerplate(staging.store(_hash_lines(rows)), rules)
        )
    # Use a generator so that downstream filters do not recompute the statistics.
    with_stats = rows.select(
        "*", F.expr(f"inline({_text_statistics(rules.repeat_window)})")
    )
    joined = with_stats.join(boilerplate, ROW_KEY, "left").select(
        "*",
        *aliased_columns(
            base_failed=f"""n_words < {rules.min_words}
                OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words""",
            n_words_left="n_words - coalesce(removed_words, 0)",
        ),
    )
    return joined.select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split(),
        *aliased_columns(
            kept=f"""NOT base_failed AND n_words_left >= {rules.min_words}
                AND 100 * n_words_left >= {rules.min_left_percent} * n_words""",
            n_removed_lines="bigint(coalesce(array_size(removed), 0))",
            n_words_left="n_words_left",
            text=f"if(removed IS NULL, text, {_remove_lines('removed')})",
        ),
        "rest",
    )


def _hash_lines(rows: DataFrame) -> DataFrame:
    lines = rows.select(
        *ROW_KEY, "host", "text", *aliased_columns(content="xxhash64(text)")
    ).select(
        *ROW_KEY,
        "host",
        "content",
        F.expr(r"posexplode(split(text, '\n')) AS (line_no, line)"),
    )
    normalized_line = (
        f"regexp_replace(lower(trim({normalize_whitespace('line')})), '[0-9]+', '0')"
    )
    return lines.withColumn("line", F.expr(normalized_line)).select(
        *ROW_KEY,
        "host",
        "content",
        "line_no",
        *aliased_columns(
            line="xxhash64(line)",
            line_words="if(line = '', 0, regexp_count(line, ' ') + 1)",
        ),
    )


def _find_boilerplate(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each affected document."""
    host_sizes = (
        lines.filter("line_no = 0")
        .groupBy("host")
        .agg(*aliased_columns(host_size="count(DISTINCT content)"))
    )
    lines = lines.filter("line_words > 0")
    candidate_lines = (
        lines.groupBy("host", "line")
        .agg(*aliased_columns(documents="count(DISTINCT content)"))
        .filter(F.col("documents") > rules.max_line_documents)
    )
    frequent_lines = salted_join(candidate_lines, host_sizes, ["host"], "line").filter(
        F.col("documents") > rules.max_line_share * F.col("host_size")
    )
    matched_lines = salted_join(
        lines, frequent_lines.select("host", "line"), ["host", "line"], "doc_id"
    )
    return (
        matched_lines.select(*ROW_KEY, "line_no", "line_words")
        .distinct()
        .groupBy(*ROW_KEY)
        .agg(
            *aliased_columns(
                removed="collect_list(line_no)", removed_words="sum(line_words)"
            )
        )
    )


def _remove_lines(line_numbers: str) -> str:
    remaining_indices = f"array_except(sequence(0, size(lines) - 1), {line_numbers})"
    cleaned_text = rf"array_join(transform({remaining_indices}, no -> lines[no]), '\n')"
    return let("lines", r"split(text, '\n')", cleaned_text)


def _text_statistics(ngram_size: int) -> str:
    """Build SQL for a single-struct array of the statistics that depend only on the text."""
    lines = rf"filter(split(text, '\n'), line -> line RLIKE {WORD})"
    duplicate_lines = let("lines", lines, "size(lines) - size(array_distinct(lines))")
    return f"""transform(array({words("text")}), words -> struct(
        bigint(size(words)) AS n_words,
        bigint(length(array_join(words, ''))) AS word_chars,
        bigint(regexp_count(text, {_SYMBOL})) AS n_symbols,
        bigint({duplicate_lines}) AS n_dup_lines,
        bigint(if(size(words) > {ngram_size}, {_count_repeated_words(ngram_size)}, 0)) AS n_repeat_words))"""


def _count_repeated_words(ngram_size: int) -> str:
    """Build SQL that counts the ``words`` covered by an n-gram occurring more than once.

    A hash pre-check rules out most texts. For the rest, sorting makes duplicate n-grams adjacent.
    """
    starts = f"sequence(0, size(words) - {ngram_size})"
    combined_hash = " ^ ".join(
        f"shiftright(hashes[start + {i}], {i})" for i in range(ngram_size)
    )
    word_hashes = "transform(words, word -> xxhash64(word))"
    ngram_hashes = let(
        "hashes", word_hashes, f"transform({starts}, start -> {combined_hash})"
    )
    sorted_ngrams = f"""sort_array(transform({starts}, start -> named_struct(
        'phrase', array_join(slice(words, start + 1, {ngram_size}), ' '), 'start', start)))"""
    duplicates = """filter(ordered, (one, no) ->
        one.phrase = get(ordered, no - 1).phrase OR one.phrase = get(ordered, no + 1).phrase)"""
    coverage = f"""aggregate(
        transform(starts, (start, no) -> least({ngram_size}, get(starts, no + 1) - start)),
        0, (total, more) -> total + more)"""
    exact_count = let(
        "starts",
        let("ordered", sorted_ngrams, f"sort_array({duplicates}.start)"),
        coverage,
    )
    return f"if(size(array_distinct({ngram_hashes})) > size(words) - {ngram_size}, 0, {exact_count})"
