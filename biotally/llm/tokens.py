"""Batch tokenization, with token ids serialized as little-endian unsigned 32-bit integers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

# Detects tokenizers that use context across whitespace: they encode this differently word by word.
_PROBE_TEXT = " It's 12.5 o'clock,  d'ÉTÉ\n\tΟΔΟΣ ́x 's\r\nthe end. "

# Word separator that encodes to a single token and rarely occurs inside other words.
_SEPARATOR = "^"
_WORDS_PER_CALL = 64

# Approximate size limit for an encoder's cache of words and their token ids.
_MAX_CACHE_BYTES = 64 * 2**20


def serialize_ids(ids) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


class BatchEncoder:
    """Encodes texts exactly as a ``tokenizers`` definition does, without adding special tokens.

    If the tokenizer drops whitespace and encodes words independently, each word is encoded once
    and cached, which avoids most of the work on natural-language text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._separator = self._encode(_SEPARATOR)
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._encode(word)
        ]
        self._by_word = (
            self._encode(_PROBE_TEXT) == per_word_ids and len(self._separator) == 1
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed into one binary value per text."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [serialize_ids(self._encode(text)) for text in texts], pa.binary()
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words in one call, or with ``_encode_each`` if any has the separator token."""
        ids = np.array(self._encode(f" {_SEPARATOR} ".join([*words, ""])), "<u4")
        word_ends = np.flatnonzero(ids == self._separator)
        if len(word_ends) != len(words):
            return self._encode_each(words)
        offsets = (
            np.append(0, word_ends - np.arange(len(word_ends))) * ID_BYTES
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(ids, word_ends))]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        is_hit = pc.is_in(self._words, words)
        cached_words = self._words.filter(is_hit)
        cached_ids = self._ids.filter(is_hit)
        new_words = words.filter(pc.invert(pc.is_in(words, cached_words)))
        new_word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        new_ids = [
            self._encode_words(new_word_list[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_word_list), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        order = pc.index_in(words, pa.concat_arrays([cached_words, new_words]))
        return pa.concat_arrays([cached_ids, *new_ids]).take(order)
