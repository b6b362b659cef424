"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from foldwright.llm.batches import to_list_array

# Token ids are serialized with this dtype, which matches the token file format.
ID_TYPE = np.dtype("<u4")
# Each worker caches token ids for this many words, and clears the cache once it holds more.
CACHED_WORDS = 2_000_000

_WORDS_PER_CALL = 256
# Synthetic text used to detect whether a tokenizer is whitespace-sensitive or case-sensitive.
_PROBE_TEXT = " It's  12.5%,\tisn't it?\n\nYes, Hello there. - ! ? 1 2 été \r\n"


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer ignores whitespace, a text's ids are the concatenated ids of its words. Each
    word is then encoded once and cached, which is several times faster. If it also ignores case and
    splits off punctuation, ``Word,`` and ``word`` share a cache entry.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget_words()
        probe = pa.array([_PROBE_TEXT], pa.binary())
        expected = self._encode_whole(probe)
        self.by_word = self._encode_by_word(probe) == expected
        self.by_bare_word = (
            self.by_word and self._encode_by_word(_normalize_texts(probe)) == expected
        )

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the serialized token ids of each UTF-8 text."""
        if not self.by_word:
            return self._encode_whole(texts)
        return self._encode_by_word(
            _normalize_texts(texts) if self.by_bare_word else texts
        )

    def _encode_whole(self, texts: pa.BinaryArray) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            _decode_texts(texts), add_special_tokens=False
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_by_word(self, texts: pa.BinaryArray) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        cache_indices = self._places_of(words.dictionary)
        token_ids = self._word_ids.take(cache_indices).take(words.indices)
        values = token_ids.values.to_numpy().astype(ID_TYPE, copy=False)
        text_offsets = token_ids.offsets.take(word_lists.offsets).to_numpy()
        return [part.tobytes() for part in np.split(values, text_offsets[1:-1])]

    def _places_of(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._words) > CACHED_WORDS:
            self._forget_words()
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        word_ids = pa.concat_arrays([self._word_ids, *map(self._ids_of_words, batches)])
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, new_words]),
            word_ids,
        )
        return cache_indices

    def _ids_of_words(self, words: pa.BinaryArray) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            _decode_texts(words), is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(np.array(encoding.ids, np.uint32), token_counts)

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def get_cached_encoder(definition: str) -> Encoder:
    """Return the worker's cached encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


def _normalize_texts(texts: pa.BinaryArray) -> pa.BinaryArray:
    """Lowercase the initial of capitalized ASCII words and split off trailing commas or periods."""
    content = np.frombuffer(b"".join([b" ", *texts.to_pylist(), b" "]), np.uint8)
    before = content[:-2]
    current = content[1:-1].copy()
    after = content[2:]
    current[
        (before == ord(" ")) & (current - ord("A") < 26) & (after - ord("a") < 26)
    ] += 32
    punct_positions = np.flatnonzero(
        ((current == ord(",")) | (current == ord("."))) & (before - ord("a") < 26)
    )
    offsets = np.append(0, np.cumsum(pc.binary_length(texts)))
    offsets = (offsets + np.searchsorted(punct_positions, offsets)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.insert(current, punct_positions, ord(" "))),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def _decode_texts(texts: pa.BinaryArray) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]
