"""Batch encoding of texts into token id lists with the tokenizers library."""

from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickframe.llm.batches import decoded

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WORD_CACHE_SIZE = 1_500_000
_TEXTS_PER_CALL = 256
_SEPARATOR = b" \x01 "
_PUNCTUATION = ".,;:!?"


def encode_texts(tokenizer: Tokenizer, texts: list[bytes]) -> pa.ListArray:
    encodings = (
        tokenizer.encode_batch_fast([decoded(text)], add_special_tokens=False)[0]
        for text in texts
    )
    return pa.array(
        [np.array(encoding.ids, np.int32) for encoding in encodings], TOKEN_IDS_TYPE
    )


class WordEncoder:
    """Encoder that caches token ids per word, matching the output of ``encode_texts`` several times faster.

    Requires a tokenizer that discards whitespace and has no tokens that span whitespace.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._separator = encode_texts(tokenizer, [_SEPARATOR]).values.to_numpy()
        probe_text = "".join(
            f" {letter}x{letter}{punct}"
            for letter in ascii_letters
            for punct in _PUNCTUATION
        ).encode()
        raw_ids, normalized_ids = encode_texts(
            tokenizer, [probe_text, _normalize_texts([probe_text])[0].as_py()]
        )
        self._may_fold = raw_ids == normalized_ids

    def __call__(self, texts: list[bytes]) -> pa.ListArray:
        text_array = (
            _normalize_texts(texts) if self._may_fold else pa.array(texts, pa.binary())
        )
        word_lists = pc.ascii_split_whitespace(text_array.view(pa.string()))
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        """Look up the token ids of each word, encoding cache misses.

        Frequent words tend to be seen first, so nothing is evicted when the cache is full.
        """
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        chunks = (
            misses[start : start + _TEXTS_PER_CALL].to_pylist()
            for start in range(0, len(misses), _TEXTS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_words, chunks)])
        if len(ids) <= _WORD_CACHE_SIZE:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Encode words as one delimited string, which is twice as fast as encoding them individually.

        Falls back to per-word encoding if the separator tokens cannot be identified unambiguously.
        """
        ids = encode_texts(
            self._tokenizer, [_SEPARATOR.join([b"", *words, b""])]
        ).values.to_numpy()
        sep_indices = (
            np.flatnonzero(ids == self._separator) if len(self._separator) == 1 else []
        )
        if len(sep_indices) != len(words) + 1:
            return encode_texts(self._tokenizer, words)
        return pa.ListArray.from_arrays(
            (sep_indices - np.arange(len(sep_indices))).astype(np.int32),
            np.delete(ids, sep_indices),
        )


def _normalize_texts(texts: list[bytes]) -> pa.BinaryArray:
    """Lowercase word-initial capitals and split off trailing punctuation, which halves the distinct word count."""
    codes = np.frombuffer(bytearray(b" ".join([b"", *texts, b""])), np.uint8)
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def build_mask(chars: str) -> np.ndarray:
        return np.isin(np.arange(256), list(chars.encode()))

    upper_indices = np.flatnonzero(codes - ord("A") < 26)
    codes[
        upper_indices[
            build_mask(" \n")[codes[upper_indices - 1]]
            & build_mask(ascii_letters)[codes[upper_indices + 1]]
        ]
    ] += 32
    candidates = np.flatnonzero(codes - ord("!") <= ord("?") - ord("!"))
    punct_indices = candidates[
        build_mask(_PUNCTUATION)[codes[candidates]]
        & build_mask(ascii_letters)[codes[candidates - 1]]
    ]
    offsets = (offsets + np.searchsorted(punct_indices, offsets)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.insert(codes, punct_indices, ord(" "))),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)
