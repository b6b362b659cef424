"""Toxicity scoring based on fuzzy lexicon matches and their context.

1. The lexicon is learned from labelled documents (``toxic_terms``).
2. Levenshtein automata over its trie match the terms, including misspellings (``lexicon``).
3. Matches are down-weighted in quotations or reported speech, and up-weighted in direct address.
4. Logistic regression, fitted on the labelled documents, maps the weighted sum to a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwright.llm.batches import (
    Columns,
    to_list_array,
    map_text_chunks,
    start_offsets,
)
from foldwright.llm.boosting import sigmoid
from foldwright.llm.corpus import to_text_rows
from foldwright.llm.labelled import MAX_TRAINING_ROWS, with_labels
from foldwright.llm.lexicon import LexiconEntry, LexiconMatcher, TokenizedBatch
from foldwright.llm.toxic_terms import Term, learn_terms, get_cached_matcher
from foldwright.sources.staging import Staging

# Prior means of the intercept, evidence and text length coefficients.
PRIOR_COEFFICIENTS = (-3.0, 5.0, 0.0)
_NEWTON_STEPS = 50
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ContextRules:
    """Rules for scaling a match's weight based on the surrounding words.

    ``quoted`` applies if a quotation opens before the match and closes after it within
    ``quote_window`` words. ``reported`` applies if a reporting word occurs up to ``cue_window``
    words before it. ``aimed`` applies if a second-person word occurs within the same distance on
    either side, but only outside quotations and reported speech.
    """

    quote_window: int = 12
    cue_window: int = 4
    quoted: float = 0.15
    reported: float = 0.4
    aimed: float = 1.5
    quote_marks: str = '"“”„«»'
    reporting_words: tuple[str, ...] = (
        *("said", "says", "wrote", "called", "quoted", "word", "words", "term", "slur"),
        *("sagte", "schrieb", "nannte", "wort"),
        *("dit", "écrit", "traité", "mot"),
        *("dijo", "escribió", "llamó", "palabra"),
    )
    address_words: tuple[str, ...] = (
        *("you", "your", "yourself"),
        *("bist", "dich", "dein"),
        *("toi", "tu", "vous"),
        *("eres", "tú", "usted"),
    )


class MatchSummary(NamedTuple):
    """The word count, total match weight and match positions of each text in a batch."""

    n_words: np.ndarray
    evidence: np.ndarray
    matched_words: pa.ListArray


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: a lexicon, context rules and logistic regression coefficients."""

    terms: tuple[Term, ...]
    context: ContextRules = ContextRules()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def inspect(self, batch: Sequence[str]) -> MatchSummary:
        words = TokenizedBatch.of(batch)
        entry_indices, edits = self._matcher.match(words)
        weights = self._weights[entry_indices, np.minimum(edits, 1)] / np.maximum(
            edits, 1
        )
        match_indices = np.flatnonzero(weights)
        text_indices = words.owners[match_indices]
        n_words = np.bincount(words.owners, minlength=len(batch))
        adjusted_weights = weights[match_indices] * self._context_factors(
            words, entry_indices, match_indices
        )
        return MatchSummary(
            n_words,
            np.bincount(text_indices, adjusted_weights, len(batch)).astype(float),
            to_list_array(
                match_indices - start_offsets(n_words)[text_indices],
                np.bincount(text_indices, minlength=len(batch)),
            ),
        )

    def probabilities(self, evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return sigmoid(_build_design_matrix(evidence, n_words) @ self.coefficients)

    @cached_property
    def _matcher(self) -> LexiconMatcher:
        """The matcher, with entries ordered as terms, reporting words, then address words."""
        cues = map(
            LexiconEntry, self.context.reporting_words + self.context.address_words
        )
        return get_cached_matcher((*(term.entry for term in self.terms), *cues))

    @cached_property
    def _weights(self) -> np.ndarray:
        """The exact and fuzzy match weights of each entry. The last row is for unmatched words."""
        num_zero_rows = (
            len(self.context.reporting_words) + len(self.context.address_words) + 1
        )
        weights = [(term.weight, term.misspelt_weight) for term in self.terms]
        return np.array(weights + [(0.0, 0.0)] * num_zero_rows)

    def _context_factors(
        self,
        words: TokenizedBatch,
        entry_indices: np.ndarray,
        match_indices: np.ndarray,
    ) -> np.ndarray:
        context = self.context
        text_indices = words.owners[match_indices]
        first_word = np.searchsorted(words.owners, text_indices, "left")
        last_word = np.searchsorted(words.owners, text_indices, "right") - 1
        window_start = np.maximum(match_indices - context.cue_window, first_word)
        window_end = np.minimum(match_indices + context.cue_window, last_word)
        is_address_word = entry_indices >= len(self.terms) + len(
            context.reporting_words
        )
        is_reporting_word = (entry_indices >= len(self.terms)) & ~is_address_word
        is_reported = _any_between(
            np.flatnonzero(is_reporting_word), window_start, match_indices
        )
        is_direct_address = _any_between(
            np.flatnonzero(is_address_word), window_start, window_end
        )
        factors = np.where(
            _is_quoted(words, match_indices, context), context.quoted, 1.0
        )
        factors *= np.where(is_reported, context.reported, 1.0)
        return np.where(is_direct_address & (factors == 1), context.aimed, factors)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    known_words: Sequence[str] = (),
    context: ContextRules = ContextRules(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_training_rows`` labelled documents.

    ``known_words`` are always included in the lexicon. Null labels are ignored. Without any labels
    the model has only the known words, and one undiscounted match classifies a text as toxic.
    """
    texts_df = to_text_rows(documents).select("doc_id", "text")
    with Staging(documents.sparkSession) as staging:
        sample_df = staging.store(
            with_labels(texts_df, labels, label, max_training_rows)
        )
        model = ToxicityModel(
            tuple(learn_terms(sample_df, known_words, staging)), context
        )
        scored_df = score_toxicity(sample_df, model).join(
            sample_df.select("doc_id", "label"), "doc_id"
        )
        train_table = (
            scored_df.select("doc_id", "label", "evidence", "n_words")
            .toArrow()
            .sort_by("doc_id")
        )
    predictors = _build_design_matrix(
        train_table["evidence"].to_numpy(), train_table["n_words"].to_numpy()
    )
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            predictors, train_table["label"].to_numpy()
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each document, without a shuffle.

    Returns, for each row, ``doc_id``, ``score`` (the probability of being toxic), ``n_words``,
    ``evidence`` and ``matched_words`` (the word positions of the matches). Null and empty texts are
    scored as texts with no matches.
    """
    return map_text_chunks(
        to_text_rows(documents).selectExpr("doc_id", "make_valid_utf8(text) AS text"),
        partial(_score_chunk, model),
        "doc_id long, score double, n_words long, evidence double, matched_words array<long>",
        _CHUNK_BYTES,
    )


def _score_chunk(model: ToxicityModel, chunk: pa.RecordBatch) -> Columns:
    summary = model.inspect(chunk["text"].to_pylist())
    scores = model.probabilities(summary.evidence, summary.n_words)
    return {"doc_id": chunk["doc_id"], "score": scores, **summary._asdict()}


def _any_between(
    positions: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, high, "right") > np.searchsorted(
        positions, low, "left"
    )


def _is_quoted(
    words: TokenizedBatch, match_indices: np.ndarray, context: ContextRules
) -> np.ndarray:
    """Flag matches after an odd number of their text's quote marks, with one near on each side."""
    quote_positions = np.flatnonzero(
        np.isin(words.codes, list(map(ord, context.quote_marks)), kind="sort")
    )
    if not len(quote_positions):
        return np.zeros(len(match_indices), bool)
    quote_offsets = np.append(
        np.searchsorted(quote_positions, words.text_starts), len(quote_positions)
    )
    text_indices = words.owners[match_indices]
    quotes_before = np.searchsorted(quote_positions, words.starts[match_indices])
    in_quotes = ((quotes_before - quote_offsets[text_indices]) % 2 == 1) & (
        quotes_before < quote_offsets[text_indices + 1]
    )
    next_word = np.searchsorted(words.starts, quote_positions)
    quote_starts = next_word[quotes_before - 1]
    quote_stops = next_word.take(quotes_before, mode="clip")
    return (
        in_quotes
        & (match_indices - quote_starts < context.quote_window)
        & (quote_stops - match_indices <= context.quote_window)
    )


def _build_design_matrix(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the intercept, evidence and length columns. Length can offset chance matches."""
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(n_words / 1000)]
    )


def _fit_logistic_regression(
    predictors: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with a unit-variance normal prior, using bounded Newton steps."""
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(predictors @ coefficients)
        gradient = predictors.T @ (probs - labels) + coefficients - PRIOR_COEFFICIENTS
        hessian = predictors.T * probs * (1 - probs) @ predictors + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())
