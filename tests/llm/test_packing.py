import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwright.llm.differencing import partition_balanced, pack_bins
from foldwright.llm.packing import assemble_sequences, pack_documents
from foldwright.llm.queries import tokenizer_file
from foldwright.llm.tokens import Encoder
from tests.llm.support import (
    make_corpus,
    get_valid_documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import rows

DOCUMENTS = [
    *((i, make_random_text(i, i * 7 % 150)) for i in range(200)),
    *make_edge_case_documents(),
]


def decode_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def test_differencing_matches_textbook_examples():
    assert [load for load, _ in partition_balanced([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in partition_balanced([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


def test_bin_count_increases_when_capacity_is_exceeded():
    assert len(pack_bins([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_bins([8, 7, 6, 5, 4], 15)) == 3


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_assigns_each_item_to_one_bin_within_capacity(sizes):
    bins = pack_bins(sizes, 20)
    assert sorted(i for bin_items in bins for i in bin_items) == list(range(len(sizes)))
    assert all(0 < sum(sizes[i] for i in bin_items) <= 20 for bin_items in bins)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encodes_by_word_only_when_token_ids_are_unchanged(monkeypatch, name, by_word):
    monkeypatch.setattr("foldwright.llm.tokens.CACHED_WORDS", 20)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(
        "utf-8"
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == encoder.by_bare_word == by_word
    whitespace = [" ", "\n", "\x1c", "\x85", "\u00a0"]
    edge_cases = st.sampled_from(
        [*whitespace, *"aJΣ.,\u030c", " Ab", "'s", "<|endoftext|>"]
    )

    @settings(database=None, deadline=None)
    @given(st.lists(st.one_of(edge_cases, st.text(max_size=4))).map("".join))
    def assert_matches_tokenizer(text):
        (token_ids,) = encoder.encode(pa.array([text], pa.binary()))
        assert (
            decode_token_ids(token_ids)
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_matches_tokenizer()


def test_chunks_reconstruct_documents_and_fill_sequences(spark, monkeypatch):
    monkeypatch.setattr("foldwright.llm.packing.POOL_BYTES", 300_000)
    packed_df = pack_documents(
        make_corpus(spark, DOCUMENTS), tokenizer_file(), 1, 512, 128
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    doc_counts = Counter(get_valid_documents(DOCUMENTS))
    tokens_by_doc = defaultdict(Counter)
    sequence_lengths = Counter()
    sequence_bytes = defaultdict(bytes)
    for chunk in packed_df.orderBy("offset").collect():
        assert (
            chunk.offset == sequence_lengths[chunk.sequence_id]
            and len(chunk.ids) == 4 * chunk.length
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
        sequence_bytes[chunk.sequence_id] += chunk.ids
        tokens_by_doc[chunk.doc_id, chunk.doc_tokens].update(
            enumerate(decode_token_ids(chunk.ids), chunk.start)
        )

    for (doc_id, text), count in doc_counts.items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert tokens_by_doc.pop((doc_id, len(token_ids))) == dict.fromkeys(
            enumerate(token_ids), count
        )
    assert not tokens_by_doc
    assert max(
        sequence_lengths.values()
    ) == 512 and sequence_lengths.total() > 0.99 * 512 * len(sequence_lengths)
    assert rows(assemble_sequences(packed_df), "sequence_id", "ids") == sorted(
        sequence_bytes.items()
    )


def test_documents_within_max_chunk_size_are_not_split(spark):
    corpus_df = make_corpus(spark, DOCUMENTS[:200])
    packed_df = pack_documents(corpus_df, tokenizer_file(), 1, max_piece=2048)
    assert rows(packed_df, "doc_id", "length") == rows(
        packed_df, "doc_id", "doc_tokens"
    )
    repacked_df = pack_documents(
        corpus_df.repartition(5), tokenizer_file(), 1, max_piece=2048
    )
    assert rows(repacked_df) == rows(packed_df)
