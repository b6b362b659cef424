import numpy as np
import pytest

from foldwright.llm.banding import Banding
from foldwright.llm.jaccard_join import drop_near_duplicates, link_similar_documents
from foldwright.llm.shingles import Shingles
from tests.llm.support import (
    make_corpus,
    get_valid_documents,
    jaccard_at_least,
    make_edge_case_documents,
    make_random_text,
    replace_random_words,
    split_words,
)
from tests.support import rows, brute_force_connected_components

BASE_TEXT = make_random_text(1, 200)
CHAIN_WORDS = make_random_text(2, 300).split()
DOCUMENTS = [
    *enumerate(replace_random_words(BASE_TEXT, i % 7, i) for i in range(70)),
    # Transitive chain: adjacent documents are similar, but the first and last do not overlap.
    *((200 - i, " ".join(CHAIN_WORDS[8 * i :][:100])) for i in range(20)),
    # One pair with a Jaccard similarity of exactly 0.8, and one just below it.
    *((300 + i, make_random_text(3, length)) for i, length in enumerate((54, 44))),
    *((310 + i, make_random_text(4, length)) for i, length in enumerate((55, 44))),
    (320, "one two three"),
    (321, "one  two\nthree "),
    (322, "one two three four"),
    *make_edge_case_documents(),
]


def brute_force_jaccard_join(documents):
    ngrams = {}
    for doc_id, text in get_valid_documents(documents):
        words = split_words(text)
        ngrams[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }

    def is_similar(left_id, right_id):
        return left_id != right_id and jaccard_at_least(
            ngrams[left_id], ngrams[right_id], 80
        )

    components = brute_force_connected_components(ngrams, is_similar)
    return sorted(
        (
            left_id,
            components[left_id],
            sum(is_similar(left_id, right_id) for right_id in ngrams),
        )
        for left_id in ngrams
    )


@pytest.mark.parametrize("block_texts", [256, 8])
def test_links_and_clusters_match_brute_force(
    spark, no_broadcast, monkeypatch, block_texts
):
    monkeypatch.setattr("foldwright.llm.tiles.BLOCK_TEXTS", block_texts)
    actual = rows(link_similar_documents(make_corpus(spark, DOCUMENTS)))
    assert actual == brute_force_jaccard_join(DOCUMENTS)
    assert {(301, 300, 1), (311, 311, 0), (200, 181, 1)} <= set(actual)


def test_band_collision_rate_matches_theoretical_probability():
    word_lists = [make_random_text(seed, 104).encode().split() for seed in range(600)]
    texts = [words[:length] for words in word_lists for length in (104, 84)]
    hashes = Shingles.of_words(texts, 5, exact=False).bands(Banding(20, 5), seed=0)
    assert np.mean(hashes[::2] == hashes[1::2]) == pytest.approx(0.8**5, abs=0.02)
    assert not (hashes[2::2] == hashes[:-2:2]).any()


def test_drop_near_duplicates_keeps_lowest_id_per_cluster(spark):
    unrelated_row = (9, make_random_text(5, 50), "s")
    corpus_df = make_corpus(
        spark,
        [
            (5, BASE_TEXT),
            (3, replace_random_words(BASE_TEXT, 1, 0)),
            unrelated_row,
            unrelated_row,
            (8, None),
        ],
    )
    assert rows(drop_near_duplicates(corpus_df)) == rows(
        corpus_df.filter("doc_id != 5").distinct()
    )


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.999, 128)
    assert banding == (18, 5) and banding.recall(0.8) >= 0.999 > Banding(17, 5).recall(
        0.8
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.999, 8)
