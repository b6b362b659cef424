import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwright.llm import prefix_doubling
from foldwright.llm.anchors import Phrases
from foldwright.llm.prefix_doubling import find_duplicate_windows
from foldwright.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import (
    make_corpus,
    get_valid_documents,
    make_edge_case_documents,
    make_random_text,
    replace_random_words,
)
from tests.support import rows


def brute_force_suffix_dedup(documents, window):
    texts = sorted(
        (doc_id, text.encode()) for doc_id, text in get_valid_documents(documents)
    )
    first_seen, expected = {}, []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_seen.setdefault(text[start : start + window], doc_id) < doc_id:
                removal_mask[start : start + window] = [1] * window
        transitions = list(enumerate(itertools.pairwise([0, *removal_mask, 0])))
        expected.append(
            (
                doc_id,
                len(text),
                [offset for offset, transition in transitions if transition == (0, 1)],
                [offset for offset, transition in transitions if transition == (1, 0)],
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sorted(expected)


def make_overlapping_documents():
    """Build documents with overlapping content.

    Covers exact and near duplicates, passages at and just below the length threshold,
    periodic text, and matches that end inside a multibyte character.
    """
    rng = random.Random(1)
    base_text = make_random_text(1, 150)
    passage = make_random_text(2, 30)
    texts = [
        base_text,
        base_text,
        *(
            replace_random_words(base_text, num_edits, num_edits)
            for num_edits in range(1, 25)
        ),
    ]
    texts += [
        f"{make_random_text(i, 8)}#{passage}#{make_random_text(-i, 8)}"
        for i in range(50, 90)
    ]
    texts += [f"<{make_random_text(3, 40)[:size]}>" for size in (48, 49, 50, 51)] + [
        f"[{make_random_text(3, 40)}]"
    ]
    texts += [
        "ab" * 700,
        "ba" * 30 + "c",
        "a" * 49,
        "a" * 50,
        "a" * 900,
        f"{make_random_text(4, 20)} " * 3,
    ]
    texts += ["é" * 30 + "è", "é" * 30 + "ê", "x" * 10 + make_random_text(4, 20)]
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(12)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (500, make_random_text(5, 30) + " one"),
        (500, make_random_text(5, 30) + " other"),
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", max_size=80).map(str.encode), min_size=1), st.integers(8, 30)
)
def test_every_window_is_in_one_phrase_and_equal_windows_share_an_anchor(texts, window):
    anchors, covered = {}, []
    for text_index, first_start, num_windows, anchor in zip(*Phrases.of(texts, window)):
        for start in range(first_start, first_start + num_windows):
            covered.append((text_index, start))
            assert (
                anchors.setdefault(texts[text_index][start : start + window], anchor)
                == anchor
            )
    assert covered == [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize(
    ("window", "more"), [(50, make_edge_case_documents()), (9, []), (131, [])]
)
def test_removed_bytes_match_brute_force(spark, window, more):
    documents = make_overlapping_documents() + more
    result_df = remove_repeated_passages(make_corpus(spark, documents), window)
    assert rows(result_df) == brute_force_suffix_dedup(documents, window)


def test_skewed_anchors_and_small_blocks_do_not_change_results(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr("foldwright.llm.suffix_dedup.SEARCH_SHARE", 1.0)
    monkeypatch.setattr("foldwright.llm.suffix_dedup.HOT_TASK_SHARE", 0.02)
    monkeypatch.setattr("foldwright.llm.suffix_dedup.BLOCK_BYTES", 2000)
    documents = make_overlapping_documents()
    assert rows(
        remove_repeated_passages(make_corpus(spark, documents))
    ) == brute_force_suffix_dedup(documents, 50)


def test_suffix_sort_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("foldwright.runtime.SHUFFLED_ROWS_PER_TASK", 640)

    def count_partitions(num_phrases):
        phrases_df = spark.range(num_phrases).selectExpr(
            "id div 2 AS anchor",
            "id AS doc_id",
            "0L AS place",
            "binary(sha2(string(id div 2), 256)) AS phrase",
        )
        return find_duplicate_windows(phrases_df, 50).rdd.getNumPartitions()

    base_partitions = max(10, spark.sparkContext.defaultParallelism)
    assert (
        count_partitions(10 * base_partitions),
        count_partitions(30 * base_partitions),
    ) == (base_partitions, 3 * base_partitions)


def test_sorts_only_suffixes_required_by_windows(spark, monkeypatch):
    sorted_starts = []
    original_rerank = prefix_doubling._rerank

    def rerank_spy(pairs_df):
        sorted_starts.append(
            [start for (start,) in rows(pairs_df.filter("doc_id = 0"), "start")]
        )
        return original_rerank(pairs_df)

    monkeypatch.setattr(prefix_doubling, "_rerank", rerank_spy)
    phrases_df = spark.range(2).selectExpr(
        "id div 2 AS anchor",
        "id AS doc_id",
        "0L AS place",
        f"binary('{make_random_text(1, 20)[:52]}') phrase",
    )
    assert rows(find_duplicate_windows(phrases_df, 50), "doc_id", "start") == [
        (1, 0),
        (1, 1),
        (1, 2),
    ]
    assert sorted_starts == [[0, 1, 2, 24, 25, 26]]
