"""Licence detection by diagonal voting, in Spark SQL.

1. Document and template n-grams of ``GRAM_WORDS`` words are joined on their hashes.
2. Each hit votes for a diagonal: its document position minus its template position.
3. Word insertions and deletions shift the diagonal slightly, so neighbouring diagonals are merged.
4. Spans with enough votes are verified by their word-level edit distance from the template.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwright.functions.sql import literal, aliased_columns
from foldwright.llm.corpus import ROW_KEY, let, to_text_rows
from foldwright.llm.license_templates import TEMPLATES, LicenseTemplate
from foldwright.runtime import create_dataframe
from foldwright.sources.staging import Staging

GRAM_WORDS = 2
# Templates are broadcast, so their total word count is capped.
MAX_TEMPLATE_WORDS = 1_000_000

# After lowercasing, a word is a run of digits, lowercase ASCII letters and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORDS = f"""regexp_extract_all(
    translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), {literal(_WORD)}, 0)"""
# Spark's levenshtein compares characters, so words are encoded as code points starting at this one.
_FIRST_CODE_POINT = 0x100
_MAX_VOCABULARY = 0xD800 - _FIRST_CODE_POINT


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Find licence names and notices in documents.

    Returns ``doc_id``, ``n_words`` and ``matches`` (in text order) for each row. A match has
    ``first_word`` (0-based), ``n_words``, ``label``, ``is_name`` and ``similarity``, defined as
    1 - word edit distance / template word count. ASCII case and punctuation are ignored. Every
    occurrence of a name is found. Null and empty texts have no words and no matches.
    """
    spark = documents.sparkSession
    rows = to_text_rows(documents)
    patterns = _encode_templates(spark, templates, min_similarity)
    with Staging(spark) as staging:
        spans = staging.result(
            _find_candidate_spans(_count_diagonal_votes(rows, patterns), patterns)
        )
    scan_expr = f"""transform(array({_WORDS}), words -> struct(
        bigint(size(words)) AS n_words, coalesce({_verify_spans("spans")}, array()) AS matches))"""
    return rows.join(spans, ROW_KEY, "left").select(
        "doc_id", F.expr(f"inline({scan_expr})")
    )


def _encode_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    """Tokenize each template, compute its edit limit and encode each word as one character."""
    records = []
    for template_id, template in enumerate(templates):
        words = re.findall(_WORD, template.text.translate(_LOWER_CASE))
        if not GRAM_WORDS <= len(words) <= _MAX_VOCABULARY:
            raise ValueError(f"a template of {template.label} has {len(words)} words")
        word_to_char = {
            word: chr(_FIRST_CODE_POINT + i) for i, word in enumerate(words)
        }
        max_edits = (
            0 if template.is_name else int(round((1 - min_similarity) * len(words), 9))
        )
        records.append(
            {
                "template": template_id,
                "label": template.label,
                "is_name": template.is_name,
                "edits": max_edits,
                "wording": words,
                "letters": [word_to_char[word] for word in words],
            }
        )
    if sum(len(record["wording"]) for record in records) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates have over {MAX_TEMPLATE_WORDS} words")
    schema = """template int, label string, is_name boolean, edits int,
        wording array<string>, letters array<string>"""
    return create_dataframe(spark, records, schema)


def _explode_ngrams(df: DataFrame, words_col: str, position_col: str) -> DataFrame:
    """Return one row per word n-gram, with its hash and start position."""
    gram_words = ", ".join(
        f"{words_col}[{position_col} + {i}]" for i in range(GRAM_WORDS)
    )
    positions = f"if(size({words_col}) < {GRAM_WORDS}, NULL, sequence(0, size({words_col}) - {GRAM_WORDS}))"
    return (
        df.withColumn(position_col, F.expr(f"explode({positions})"))
        .withColumn("gram", F.expr(f"xxhash64({gram_words})"))
        .drop(words_col)
    )


def _count_diagonal_votes(rows: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the votes per diagonal and record its first and last matching template positions."""
    doc_ngrams = _explode_ngrams(
        rows.select(*ROW_KEY, *aliased_columns(words=_WORDS)), "words", "place"
    )
    template_ngrams = _explode_ngrams(
        patterns.select("template", "wording"), "wording", "template_place"
    )
    return (
        doc_ngrams.join(F.broadcast(template_ngrams), "gram")
        .groupBy(
            *ROW_KEY, "template", *aliased_columns(diagonal="place - template_place")
        )
        .agg(
            *aliased_columns(
                votes="count(*)",
                opens="min(template_place)",
                closes="max(template_place)",
            )
        )
    )


def _find_candidate_spans(diagonals: DataFrame, patterns: DataFrame) -> DataFrame:
    """Collect each document's bands of neighbouring diagonals with enough votes for a match.

    A match with ``edits`` edits shifts by at most that many diagonals, and each edit removes at
    most ``GRAM_WORDS`` votes. A band is represented by its highest-voted diagonal, along with the
    diagonals that align with the start and end of the template.
    """
    thresholds = patterns.select(
        "template",
        "edits",
        *aliased_columns(needed=f"size(wording) - {GRAM_WORDS} * (edits + 1) + 1"),
    )
    # Rescale so that neighbouring diagonals are within 1 of each other.
    scaled = diagonals.join(F.broadcast(thresholds), "template").withColumn(
        "scale", F.expr("diagonal / (edits + 0.5D)")
    )
    band_window = (
        Window.partitionBy(*ROW_KEY, "template").orderBy("scale").rangeBetween(-1, 1)
    )
    candidates = scaled.withColumn("merged", F.sum("votes").over(band_window)).filter(
        "merged >= needed"
    )
    sort_keys = {
        "peak": "struct(-votes, diagonal)",
        "opening": "struct(opens, -votes, diagonal)",
        "closing": "struct(-closes, -votes, diagonal)",
    }
    peaks = candidates.withColumns(
        {
            name: F.min_by("diagonal", F.expr(key)).over(band_window)
            for name, key in sort_keys.items()
        }
    ).filter("diagonal = peak")
    span = "struct(peak, opening, closing, label, is_name, edits, wording, letters)"
    return (
        peaks.drop("edits")
        .join(F.broadcast(patterns), "template")
        .groupBy(*ROW_KEY)
        .agg(*aliased_columns(spans=f"collect_list({span})"))
    )


def _verify_spans(spans_col: str) -> str:
    """Build SQL that finds each span's best bounds in ``words`` and filters by edit distance."""
    encoded_words = """array_join(transform(slice(words, start + 1, greatest(stop - start, 0)),
        word -> get(span.letters, int(array_position(span.wording, word)) - 1)), '', '?')"""
    alignments = f"""flatten(transform(
        array(greatest(span.peak, 0), greatest(span.opening, 0)),
        start -> transform(
            transform(array(span.peak, span.closing),
                diagonal -> least(diagonal + size(span.wording), size(words))),
            stop -> named_struct(
                'edits', levenshtein({encoded_words}, array_join(span.letters, '')),
                'start', start,
                'stop', stop))))"""
    match = """if(best.edits > span.edits, NULL, named_struct(
        'first_word', bigint(best.start),
        'n_words', bigint(best.stop - best.start),
        'label', span.label,
        'is_name', span.is_name,
        'similarity', 1 - best.edits / size(span.wording)))"""
    matches = f"transform({spans_col}, span -> {let('best', f'array_min({alignments})', match)})"
    return f"sort_array(array_compact({matches}))"
