import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwright.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from foldwright.llm.quotient_filter import QuotientFilter
from tests.llm.support import (
    make_corpus,
    get_valid_documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import rows

DOCUMENTS = [
    *enumerate(
        ["a b", "a  b", "a\t\r\n\x0b\x0cb", "a\nb", " a b", "a b\n", "A b", "a\u00a0b"]
    ),
    *((100 + i, make_random_text(i if i % 3 else 0, 20)) for i in range(90)),
    (3, "the same id with another text"),
    *make_edge_case_documents(),
]
FINGERPRINTS = st.one_of(
    st.integers(0, 2**63 - 1), st.integers(0, 9), st.integers(2**63 - 9, 2**63 - 1)
)


@settings(database=None, deadline=None)
@given(st.lists(st.lists(FINGERPRINTS), min_size=1))
def test_quotient_filter_merge_preserves_fingerprint_counts(partitions):
    serialized = [
        QuotientFilter.of(np.array(partition, np.int64)).to_bytes()
        for partition in partitions
    ]
    fingerprints, counts = QuotientFilter.merge(
        map(QuotientFilter.from_bytes, serialized)
    ).entries()
    expected = Counter(
        fingerprint for partition in partitions for fingerprint in partition
    )
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(expected.items())


def test_quotient_filter_stores_duplicates_compactly():
    assert len(QuotientFilter.of(np.full(1_000_000, 7)).to_bytes()) < 64


@pytest.mark.parametrize("fingerprint_bits", [63, 3])
def test_groups_equal_texts_despite_fingerprint_collisions(spark, fingerprint_bits):
    normalized = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text))
        for doc_id, text in get_valid_documents(DOCUMENTS)
    ]
    expected = []
    for doc_id, text in normalized:
        group = [other_id for other_id, other_text in normalized if other_text == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append((doc_id, min(group), len(group), doc_id == min(group), digest))
    assert rows(
        find_exact_duplicates(make_corpus(spark, DOCUMENTS), fingerprint_bits)
    ) == sorted(expected)


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_group(spark):
    corpus_df = make_corpus(
        spark, [(4, "a  b", "s"), (9, "a b"), (1, None), (2, ""), *[(7, "c")] * 2]
    )
    deduplicated_df = drop_exact_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert rows(deduplicated_df) == rows(
        corpus_df.filter("doc_id IN (1, 4, 7)").distinct()
    )
