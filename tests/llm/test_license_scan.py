import re

import pytest

from foldwright.llm.license_scan import scan_licenses
from foldwright.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from tests.llm.support import (
    make_corpus,
    get_valid_documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import rows

NOTICE_WORDS = re.findall(r"\w+", NOTICE_TEMPLATES[0].text)


def matches(spark, texts, templates):
    scanned_df = scan_licenses(make_corpus(spark, enumerate(texts)), templates)
    return [
        [tuple(match) for match in doc_matches]
        for _, doc_matches in rows(scanned_df, "doc_id", "matches")
    ]


def test_finds_all_license_name_occurrences_without_false_positives(spark):
    texts = [
        "MIT License",
        "the mit-license, MIT\nLICENSE_apache (license)",
        "GNU General Public License",
        "general public, license general public",
        "permit license, mit licenses, MİT license, mit\u00a0license, public license",
        "mit x license, general x public license",
    ]
    actual = matches(spark, texts, NAME_TEMPLATES)
    assert [
        [(position, label) for position, _, label, *_ in doc_matches]
        for doc_matches in actual
    ] == [
        [(0, "mit")],
        [(1, "mit"), (3, "mit"), (5, "apache")],
        [(1, "gpl")],
        [(0, "gpl")],
        [],
        [],
    ]


def test_notice_matching_tolerates_insertions_deletions_and_substitutions(spark):
    notice_length = len(NOTICE_WORDS)
    variants = [
        NOTICE_WORDS,
        [*NOTICE_WORDS[:12], "really", "and", "truly", *NOTICE_WORDS[12:]],
        [*NOTICE_WORDS[:10], *NOTICE_WORDS[12:30], "changed", *NOTICE_WORDS[31:]],
        NOTICE_WORDS + NOTICE_WORDS,
        NOTICE_WORDS[: notice_length // 2],
        NOTICE_WORDS[notice_length // 2 :] + NOTICE_WORDS[: notice_length // 2],
    ]
    texts = [
        f"{make_random_text(1, 7)} {' '.join(words)} {make_random_text(2, 60)}"
        for words in variants
    ]
    texts += [" ".join(NOTICE_WORDS[3:]), " ".join(NOTICE_WORDS[:-2])]

    def make_match(first_word, num_words, num_edits):
        return (
            first_word,
            num_words,
            "mit",
            False,
            pytest.approx(1 - num_edits / notice_length),
        )

    assert matches(spark, texts, NOTICE_TEMPLATES) == [
        [make_match(7, notice_length, 0)],
        [make_match(7, notice_length + 3, 3)],
        [make_match(7, notice_length - 2, 3)],
        [
            make_match(7, notice_length, 0),
            make_match(7 + notice_length, notice_length, 0),
        ],
        [],
        [],
        [make_match(0, notice_length - 3, 3)],
        [make_match(0, notice_length - 2, 2)],
    ]


def test_each_standard_notice_matches_only_itself(spark):
    actual = matches(
        spark, [notice.text for notice in NOTICE_TEMPLATES], NOTICE_TEMPLATES
    )
    assert [[match[2:] for match in doc_matches] for doc_matches in actual] == [
        [(notice.label, False, 1.0)] for notice in NOTICE_TEMPLATES
    ]


def test_counts_words_and_finds_trailing_license_in_edge_case_documents(spark):
    documents = [
        (doc_id, text and f"{text} MIT license")
        for doc_id, text in make_edge_case_documents()
    ]
    expected = []
    for doc_id, text in get_valid_documents(documents):
        num_words = len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text))
        expected.append((doc_id, num_words, [num_words - 2] if text else []))
    scanned_df = scan_licenses(make_corpus(spark, documents))
    assert rows(scanned_df, "doc_id", "n_words", "matches.first_word") == sorted(
        expected
    )


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="1 words"):
        scan_licenses(make_corpus(spark, []), [LicenseTemplate("short", "Unlicense")])
