"""Quality classifier using histogram gradient-boosted trees on document-level text statistics."""

from __future__ import annotations

from collections import Counter
from functools import partial
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwright.functions.sql import aliased_columns
from foldwright.llm.batches import Columns, to_list_array, map_text_chunks
from foldwright.llm.boosting import Boosting, Forest
from foldwright.llm.corpus import to_text_rows
from foldwright.llm.labelled import MAX_TRAINING_ROWS, with_labels

_SYMBOLS = list(b"#*$%&|<>{}[]=_^~@\\/+")
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')


class TextStatistics(NamedTuple):
    """Language-independent text features used by the classifier."""

    words: float
    bytes_per_word: float
    words_per_line: float
    capital_share: float
    digit_share: float
    symbol_share: float
    stops_per_word: float
    commas_per_word: float
    exclamations_per_word: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    stutter_share: float
    repeated_triple_share: float
    repeated_line_share: float
    unfinished_line_share: float

    @classmethod
    def of(cls, text: bytes) -> TextStatistics:
        """Compute the features of a UTF-8 text. All features are 0 if it has no words."""
        words = text.split()
        if not words:
            return cls(*[0.0] * len(cls._fields))
        lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_bytes = lengths.sum()
        frequencies = Counter(words)
        trigrams = set(zip(words, words[1:], words[2:]))
        return cls(
            words=len(words),
            bytes_per_word=word_bytes / len(words),
            words_per_line=len(words) / len(lines),
            capital_share=histogram[ord("A") : ord("Z") + 1].sum() / word_bytes,
            digit_share=histogram[ord("0") : ord("9") + 1].sum() / word_bytes,
            symbol_share=histogram[_SYMBOLS].sum() / word_bytes,
            stops_per_word=histogram[ord(".")] / len(words),
            commas_per_word=histogram[ord(",")] / len(words),
            exclamations_per_word=histogram[ord("!")] / len(words),
            short_word_share=np.count_nonzero(lengths <= 3) / len(words),
            distinct_word_share=len(frequencies) / len(words),
            top_word_share=max(frequencies.values()) / len(words),
            stutter_share=sum(map(eq, words, words[1:])) / len(words),
            repeated_triple_share=(max(len(words) - 2, 0) - len(trigrams)) / len(words),
            repeated_line_share=1 - len(set(lines)) / len(lines),
            unfinished_line_share=np.mean(
                [not line.endswith(_SENTENCE_ENDS) for line in lines]
            ),
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    boosting: Boosting = Boosting(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Train the classifier on at most ``max_training_rows`` labelled documents.

    Features are extracted on the executors, so no text is collected to the driver. Null labels are
    ignored. With single-class labels the model favours that class; with no labels it predicts 0.5.
    """
    features_df = map_text_chunks(
        with_labels(_to_binary_text(documents), labels, label_col, max_training_rows),
        _extract_labelled_features,
        "doc_id long, label int, statistics array<double>",
    )
    sample = features_df.toArrow().sort_by("doc_id")
    features = sample["statistics"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, len(TextStatistics._fields))
    return Forest.fit(features, sample["label"].to_numpy(), boosting)


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of label 1) for each row, without a shuffle.

    Null and empty texts are scored with all features set to 0.
    """
    schema = "doc_id long, score double"
    return map_text_chunks(
        _to_binary_text(documents), partial(_score_chunk, model), schema
    )


def _to_binary_text(documents: DataFrame) -> DataFrame:
    return to_text_rows(documents).select(
        "doc_id", *aliased_columns(text="binary(text)")
    )


def _extract_features(chunk: pa.RecordBatch) -> np.ndarray:
    return np.array([TextStatistics.of(text) for text in chunk["text"].to_pylist()])


def _extract_labelled_features(chunk: pa.RecordBatch) -> Columns:
    features = _extract_features(chunk)
    statistics = to_list_array(
        features.ravel(), np.full(len(features), features.shape[1])
    )
    return {
        "doc_id": chunk["doc_id"],
        "label": chunk["label"],
        "statistics": statistics,
    }


def _score_chunk(model: Forest, chunk: pa.RecordBatch) -> Columns:
    return {
        "doc_id": chunk["doc_id"],
        "score": model.probabilities(_extract_features(chunk)),
    }
