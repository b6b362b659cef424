from collections import Counter
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from foldwright.llm.apportionment import allocate_capped_shares, sainte_lague
from foldwright.llm.mixing import cyclic_weights, apply_mix_plan, plan_mix
from tests.llm.support import (
    make_corpus,
    get_valid_documents,
    make_edge_case_documents,
    make_random_text,
    split_words,
)
from tests.support import rows

# Sorted by code point. "B" is too small to fill its share, and "é" has no words.
SOURCE_SIZES = {"B": 5, "a": 400, "b": 100, "é": 0, None: 95}
DOCUMENTS = [
    (1000 * source_index + i, make_random_text(i, 20 if count else 0), source)
    for source_index, (source, count) in enumerate(SOURCE_SIZES.items())
    for i in range(count or 2)
]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1).filter(any), st.integers(0, 300))
def test_sainte_lague_matches_sequential_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)), key=lambda i: Fraction(votes[i], 2 * expected[i] + 1)
            )
        ] += 1
    assert sainte_lague(votes, seats).tolist() == expected


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(100, [5, 3, 1, 1, 0], [10, 40, 99, 99, 99]) == [
        10,
        40,
        25,
        25,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [10, 20]) == [10, 20]


def test_sources_meet_their_targets_and_documents_repeat_evenly(spark):
    plan_pdf = plan_mix(
        make_corpus(spark, DOCUMENTS), cyclic_weights(5, 2, 1)
    ).toPandas()
    by_source = plan_pdf.groupby(plan_pdf.doc_id // 1000)
    assert by_source.source_size.max().tolist() == [
        20 * count for count in SOURCE_SIZES.values()
    ]
    assert by_source.target.max().tolist() == [300, 4680, 2340, 0, 4680]
    assert by_source.taken.sum().tolist() == [300, 4680, 2340, 0, 4680]
    assert by_source.taken.min().tolist() == [60, 0, 20, 0, 40]
    assert by_source.taken.max().tolist() == [60, 20, 40, 0, 60]
    assert (plan_pdf.taken % 20 > 0).sum() <= 2 * 7


def test_plan_depends_on_seed_but_not_partitioning(spark):
    corpus_df = make_corpus(spark, DOCUMENTS)
    weights = {"a": 1, None: 1}
    baseline = rows(plan_mix(corpus_df, weights, share=0.5))
    assert rows(plan_mix(corpus_df.repartition(7), weights, share=0.5)) == baseline
    assert rows(plan_mix(corpus_df, weights, share=0.5, seed=1)) != baseline
    assert {
        doc_id // 1000 for doc_id, _, _, _, num_sampled, *_ in baseline if num_sampled
    } == {1, 4}


def test_mix_matches_planned_word_counts_for_edge_case_documents(spark):
    sources = ["a", None, "b"]
    documents = [
        (doc_id, text, sources[i % 3])
        for i, (doc_id, text) in enumerate(make_edge_case_documents())
    ]
    corpus_df = make_corpus(spark, documents)
    plan_df = plan_mix(corpus_df, cyclic_weights(1, 3))
    assert rows(plan_df, "doc_id", "size") == sorted(
        (doc_id, len(split_words(text)))
        for doc_id, text in get_valid_documents(documents)
    )
    assert plan_df.where("taken > 3 * size").isEmpty()
    mixed_df = apply_mix_plan(corpus_df, plan_df)
    original_texts = dict(get_valid_documents(documents))
    word_counts = Counter()
    for doc_id, text in rows(mixed_df, "doc_id", "text"):
        assert text in original_texts[doc_id]
        word_counts[doc_id] += len(split_words(text))
    assert mixed_df.dtypes == corpus_df.dtypes
    assert sorted(word_counts.items()) == rows(
        plan_df.where("taken > 0").groupBy("doc_id").sum("taken")
    )
