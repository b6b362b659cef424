"""Learn a lexicon of toxic words and stems from labelled documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.sql import literal, aliased_columns
from foldwright.llm.batches import Columns, map_text_chunks
from foldwright.llm.corpus import let
from foldwright.llm.lexicon import (
    NO_ENTRY,
    WORD_PATTERN,
    LexiconEntry,
    LexiconMatcher,
    TokenizedBatch,
)
from foldwright.sources.staging import Staging

# Model size limits: the first caps toxic words and stems separately, the second false positives.
MAX_ALLOWLIST_WORDS = 5_000
MAX_HARMLESS = 50_000
# Minimum fraction of the documents containing a term that must be toxic.
MIN_PRECISION = 0.8
# Minimum word lengths for allowing an edit distance of 1 and 2, respectively.
EDIT_LENGTHS = (5, 9)
# Range of stem lengths, and how many distinct letters must follow a stem in toxic texts.
STEM_LENGTHS = (4, 10)
MIN_STEM_ENDINGS = 3


class Term(NamedTuple):
    """A lexicon entry with its weights for exact and fuzzy matches."""

    entry: LexiconEntry
    weight: float
    misspelt_weight: float


def make_toxic_term(word: str, weight: float = 1.0) -> Term:
    """Create a term for a toxic word, with a maximum edit distance based on its length."""
    max_edits = sum(len(word) >= length for length in EDIT_LENGTHS)
    return Term(LexiconEntry(word.lower(), max_edits), weight, weight)


def learn_terms(
    sample_df: DataFrame, known_words: Sequence[str], staging: Staging
) -> list[Term]:
    """Learn the words and stems that predict toxicity from texts with a 0/1 ``label``.

    False positives from clean texts are added with weight 0, so that they match only themselves.
    The more false positives a term has, the lower the weight of its other fuzzy matches.
    """
    vocabulary_df = staging.store(_document_frequencies(sample_df))
    toxic_count, clean_count, num_tested = vocabulary_df.selectExpr(
        "sum(toxic)", "sum(clean)", "count_if(toxic + clean > 2)"
    ).first()
    terms = list(map(make_toxic_term, known_words))
    if toxic_count and clean_count:
        select_terms = partial(
            _select_significant_terms,
            toxic_count / (toxic_count + clean_count),
            num_tested,
        )
        terms += [
            make_toxic_term(*weighted_word)
            for weighted_word in select_terms(vocabulary_df)
        ]
        terms += [
            Term(LexiconEntry(stem, is_stem=True), weight, 0.0)
            for stem, weight in select_terms(_stem_frequencies(vocabulary_df))
        ]
    false_positives = _find_false_positives(vocabulary_df, terms)
    false_positive_counts = Counter(term_index for _, term_index in false_positives)
    return [
        term._replace(
            misspelt_weight=term.misspelt_weight
            / (1 + false_positive_counts[term_index])
        )
        for term_index, term in enumerate(terms)
    ] + [Term(LexiconEntry(word), 0.0, 0.0) for word, _ in false_positives]


@lru_cache(maxsize=1)
def get_cached_matcher(entries: tuple[LexiconEntry, ...]) -> LexiconMatcher:
    """Return the worker's cached matcher, so that its transitions are reused across tasks."""
    return LexiconMatcher(entries)


def _document_frequencies(sample_df: DataFrame) -> DataFrame:
    """Count the toxic and clean documents that contain each word.

    Texts are first deduplicated by label and the MinHash of their word trigrams. Otherwise every
    rare word in a heavily duplicated toxic text would look toxic.
    """
    words_sql = f"regexp_extract_all(lower(text), {literal(WORD_PATTERN)}, 0)"
    trigram_hashes_sql = """transform(words,
        (word, no) -> xxhash64(word, get(words, no + 1), get(words, no + 2)))"""
    summary_sql = f"array(struct(array_min({trigram_hashes_sql}) AS family, array_distinct(words) AS words))"
    summaries_df = sample_df.select(
        "doc_id", "label", F.inline(F.expr(let("words", words_sql, summary_sql)))
    )
    row_number = F.row_number().over(
        Window.partitionBy("family", "label").orderBy("doc_id")
    )
    return (
        summaries_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("label", *aliased_columns(text="explode(words)"))
        .groupBy("text")
        .agg(*aliased_columns(toxic="sum(label)", clean="sum(1 - label)"))
    )


def _stem_frequencies(vocabulary_df: DataFrame) -> DataFrame:
    lengths = F.explode(F.sequence(*map(F.lit, STEM_LENGTHS)))
    prefix_counts_df = (
        vocabulary_df.withColumn("letters", lengths)
        .filter("length(text) > letters")
        .groupBy(*aliased_columns(longer="left(text, letters + 1)"))
        .agg(*aliased_columns(toxic="sum(toxic)", clean="sum(clean)"))
    )
    return (
        prefix_counts_df.groupBy(
            *aliased_columns(text="left(longer, length(longer) - 1)")
        )
        .agg(
            *aliased_columns(
                endings="count_if(toxic > 0)", toxic="sum(toxic)", clean="sum(clean)"
            )
        )
        .filter(F.col("endings") >= MIN_STEM_ENDINGS)
    )


def _select_significant_terms(
    toxic_rate: float, tested: int, counts: DataFrame
) -> list[tuple[str, float]]:
    """Return significantly toxic terms and their weights, correcting for ``tested`` comparisons."""
    total_sql = "(toxic + clean)"
    log_likelihood_ratio_sql = f"""toxic * ln(toxic / ({total_sql} * {toxic_rate}D))
        + clean * ln(greatest(clean, 1) / ({total_sql} * {1 - toxic_rate}D))"""
    significant_df = (
        counts.filter(f"toxic > {max(MIN_PRECISION, toxic_rate)}D * {total_sql}")
        .select(
            "text",
            *aliased_columns(
                weight=f"toxic / ({total_sql} + 1)", surprise=log_likelihood_ratio_sql
            ),
        )
        .filter(F.col("surprise") > math.log(tested + 2))
        .orderBy(F.desc("surprise"), "text")
    )
    return [(row.text, row.weight) for row in significant_df.take(MAX_ALLOWLIST_WORDS)]


def _find_false_positives(
    vocabulary_df: DataFrame, terms: Sequence[Term]
) -> list[tuple[str, int]]:
    """Return (word, term index) for mostly clean words that match a term without equalling it."""
    match_chunk = partial(_match_terms, tuple(term.entry for term in terms))
    schema = "text string, clean long, term int"
    matches_df = map_text_chunks(
        vocabulary_df.filter("clean > toxic"), match_chunk, schema
    )
    matches_df = matches_df.orderBy(F.desc("clean"), "text", "term")
    return [(row.text, row.term) for row in matches_df.take(MAX_HARMLESS)]


def _match_terms(entries: tuple[LexiconEntry, ...], chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    words = TokenizedBatch.of(texts)
    term_indices, _ = get_cached_matcher(entries).match(words)
    matches = zip(
        words.owners[term_indices != NO_ENTRY].tolist(),
        term_indices[term_indices != NO_ENTRY].tolist(),
    )
    term_by_row = {
        row: term for row, term in matches if texts[row] != entries[term].text
    }
    matched_rows = chunk.take(pa.array(term_by_row, pa.int64()))
    return {
        "text": matched_rows["text"],
        "clean": matched_rows["clean"],
        "term": list(term_by_row.values()),
    }
