"""Tests for toxicity scoring. The toxic terms and sample texts are synthetic."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwright.llm.lexicon import (
    NO_ENTRY,
    LexiconEntry,
    LexiconMatcher,
    TokenizedBatch,
)
from foldwright.llm.toxic_terms import make_toxic_term
from foldwright.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    make_corpus,
    get_valid_documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import rows, table

BLOCKLIST_MODEL = ToxicityModel(
    (make_toxic_term("dimwit"), make_toxic_term("blockhead"), make_toxic_term("oaf"))
)
SHORT_WORDS = st.text("abcé", min_size=1, max_size=6)


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


@settings(database=None, deadline=None)
@given(st.dictionaries(SHORT_WORDS, st.integers(0, 2)), st.lists(SHORT_WORDS))
def test_matcher_finds_nearest_entry_by_edit_distance(lexicon, words):
    entries = [LexiconEntry(*entry) for entry in lexicon.items()]
    matches = LexiconMatcher(entries).match(TokenizedBatch.of([", ".join(words)]))
    for word, entry_index, edits in zip(words, *matches, strict=True):
        distances = ((distance(word, entry.text), i) for i, entry in enumerate(entries))
        candidates = [(dist, i) for dist, i in distances if dist <= entries[i].edits]
        assert (edits, entry_index) == min(candidates, default=(0, NO_ENTRY))


def test_stem_matches_any_suffix_unless_exact_entry_exists(monkeypatch):
    monkeypatch.setattr("foldwright.llm.lexicon.MAX_TABLE_CELLS", 1)
    matcher = LexiconMatcher(
        [LexiconEntry("dolt", is_stem=True), LexiconEntry("dolton")]
    )
    for _ in range(2):
        entries, _ = matcher.match(
            TokenizedBatch.of(["DOLTISH dolts", "", "adolts Dolton"])
        )
        assert entries.tolist() == [0, 0, NO_ENTRY, 1]


def test_misspelling_tolerance_scales_with_word_length():
    texts = [
        "a d1mwit",
        "a dim*it",
        "dimwit***",
        "blokhed",
        "dmwt",
        "oat loaf",
        "an oaf, an OAF",
    ]
    result = BLOCKLIST_MODEL.inspect(texts)
    assert result.evidence.tolist() == [1, 1, 1, 0.5, 0, 0, 2]
    assert result.matched_words.to_pylist() == [[1], [1], [0], [0], [], [], [1, 3]]


def test_context_separates_quotation_from_abuse():
    expected = {
        "what a dimwit": 1,
        "you are a dimwit": 1.5,
        'the sign read "you dimwit" in red': 0.15,
        "someone called you a dimwit": 0.4,
        "they said “dimwit” twice": 0.15 * 0.4,
        '"well" dimwit "indeed"': 1,
        'an unclosed " dimwit': 1,
        f'" {make_random_text(1, 40)} dimwit {make_random_text(2, 40)} " said you': 1,
        "dimwit": 1,
    }
    result = BLOCKLIST_MODEL.inspect(list(expected))
    assert result.evidence.tolist() == pytest.approx(list(expected.values()))
    is_toxic = BLOCKLIST_MODEL.probabilities(result.evidence, result.n_words) >= 0.5
    assert is_toxic.tolist() == [evidence >= 1 for evidence in expected.values()]


def test_learned_lexicon_generalizes_to_unseen_spellings(spark):
    insults = ["dimwit", "blockhead", *(f"nincom{suffix}" for suffix in "abcdefgh")]
    training = [(i, f"{make_random_text(i, 30)} dimwig", 0) for i in range(200)]
    training += [
        (
            200 + i,
            f"{insults[i % 2]} {make_random_text(200 + i, 30)} {insults[2 + i % 8]}",
            1,
        )
        for i in range(24)
    ]
    # Duplicates of a toxic text must not cause its benign words to be learned as toxic.
    training += [
        (300 + i, f"dimwit blockhead {make_random_text(300, 30)}", 1) for i in range(15)
    ]
    expected_by_text = {
        f"{make_random_text(400, 30)} dimmwit blockhaed dimwitt": True,
        f"nincompoop {make_random_text(401, 30)} nincompoopery": True,
        f"{make_random_text(402, 20_000)} dimwit blockhead dimwit": True,
        f"dimwig {make_random_text(403, 30)} dimwig dimwig": False,
        make_random_text(300, 30): False,
    }
    test_docs = [*enumerate(expected_by_text, 400), *make_edge_case_documents()]
    documents = make_corpus(spark, [row[:2] for row in training] + test_docs)
    labels = [(doc_id, label) for doc_id, _, label in training] + [
        (400, None),
        (1000, 0),
    ]
    model = fit_toxicity_model(
        documents, table(spark, "doc_id long, toxic int", labels)
    )
    scores = rows(
        score_toxicity(make_corpus(spark, test_docs), model), "doc_id", "score"
    )
    assert [(doc_id, score >= 0.5) for doc_id, score in scores] == sorted(
        (doc_id, expected_by_text.get(text, False))
        for doc_id, text in get_valid_documents(test_docs)
    )
