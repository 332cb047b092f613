"""Vectorized word tokenization, and hashing of words and n-grams."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reeltally.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    from_binary_array,
    from_list_array,
    mix64,
    unaligned_uint64_view,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(b" " if is_separator(byte) else byte.lower() for byte in all_bytes)


# Word separators: either ASCII whitespace or any non-alphanumeric ASCII character.
SPLIT_ON_WHITESPACE = _build_translation_table(bytes.isspace)
SPLIT_ON_PUNCTUATION = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


class TokenizedTexts:
    """A batch of texts split into words, with A-Z lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and has
    ``counts[t]`` words, starting at word index ``offsets[t]``. Separators are replaced with spaces.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, bounds = from_binary_array(texts)
        joined = b" ".join(data[start:end] for start, end in zip(bounds, bounds[1:]))
        self.data = joined.translate(translation_table)
        self.text_starts = bounds + np.arange(len(bounds))
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        self.starts = word_bounds[::2]
        self.ends = word_bounds[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends - self.starts)

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span, computed eight bytes at a time."""
        u64_view = unaligned_uint64_view(self.data)
        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN_GAMMA
            ^ _first_bytes(u64_view[starts], lengths)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ _first_bytes(u64_view[starts[pending] + offset], remaining)
            )
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[starts[i] : starts[i] + lengths[i]]
            )
        return hashes

    def phrase(self, start: int, n_words: int) -> bytes:
        """Return ``n_words`` words from word index ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + n_words - 1]].split()
        )


def window_hashes(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Hash each sliding window of ``n_words``, indexed by first word. Windows can span texts."""
    n_windows = max(len(hashes) - n_words + 1, 0)
    windows = hashes[:n_windows].copy()
    for shift in range(1, n_words):
        windows *= GOLDEN_GAMMA
        windows += hashes[shift : shift + n_windows]
    return windows


class WordCache:
    """Encode texts word by word, caching the token ids of each distinct word.

    Words are compared bytewise. When the cache exceeds ``max_bytes`` it evicts the newer half,
    since frequent words tend to appear early.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 40 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.StringArray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given the words of all texts as a ragged array."""
        dict_array = words.dictionary_encode()
        ids, id_offsets = from_list_array(
            self._ids_of(dict_array.dictionary).take(dict_array.indices)
        )
        return to_list_array(ids, id_offsets[offsets])

    def _ids_of(self, unique_words: pa.StringArray) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > self._max_bytes and len(
            self._words
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        match_indices = (
            pc.index_in(self._words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = unique_words.filter(cache_indices < 0)
        if len(new_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)


def _first_bytes(values: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    return values & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]
