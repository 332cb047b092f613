"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020).

Each shingle seeds its own Poisson process, which generates points ("darts") in the height-time
quadrant. A dart hits a document if its height is below the document's weight for that shingle.
Each dart maps to one signature coordinate, and the earliest hit per coordinate is kept. Two
documents match in a coordinate with probability equal to their weighted Jaccard similarity.

The quadrant is divided into unit cells with one dart each on average, and only the earliest cells
are evaluated. A signature of k coordinates thus costs about k log k darts plus one per shingle,
whereas classic MinHash costs k hashes per shingle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reeltally.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from reeltally.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts, window_hashes

# Pack the text index and shingle hash into 64 bits, so a single sort counts all shingles.
_SHINGLE_BITS = 51
_MAX_TEXTS = 2 ** (64 - _SHINGLE_BITS)
_NO_DART = np.iinfo(np.int64).max
# A dart's 64 random bits: its time and height within the cell, then its coordinate selector.
_DART_DTYPE = np.dtype([("moment", "<u4"), ("height", "<u2"), ("lot", "<u2")])
# Limits the number of darts in memory, even for very large texts.
_STRIPS_PER_BATCH = 16_384

# Poisson(1) inverse CDF table that maps 16 random bits to the number of darts in a cell.
_POISSON_COUNT_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class ShingleSets(NamedTuple):
    """The distinct ``shingles`` of each text and their ``weights``, stored as a ragged array."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the shingle sets of the texts at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        positions = concat_ranges(self.offsets[indices], sizes)
        return ShingleSets(
            self.shingles[positions], self.weights[positions], lengths_to_offsets(sizes)
        )

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hashes per text, equal for texts with the same shingles and weights."""
        hashes = mix64(mix64(self.shingles) ^ self.weights.view(np.uint64))
        return np.add.reduceat(
            np.column_stack([hashes, mix64(hashes + GOLDEN_GAMMA)]), self.offsets[:-1]
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Hash shingles of ``shingle_words`` words and weight each by 1 + ln(count).

    Log scaling prevents a frequently repeated line from dominating a text. A text that is empty
    or shorter than ``shingle_words`` produces a single shingle.
    """
    if len(texts) > _MAX_TEXTS:
        raise ValueError(f"at most {_MAX_TEXTS} texts can be shingled at once")
    words = TokenizedTexts(texts, SPLIT_ON_WHITESPACE)
    n_shingles = np.maximum(words.counts - shingle_words + 1, 1)
    starts = lengths_to_offsets(n_shingles + shingle_words - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    hashes = window_hashes(padded, shingle_words)[
        concat_ranges(starts[:-1], n_shingles)
    ]

    key_prefixes = np.arange(len(texts), dtype=np.uint64) << np.uint64(_SHINGLE_BITS)
    keys = np.repeat(key_prefixes, n_shingles) | (
        hashes >> np.uint64(64 - _SHINGLE_BITS)
    )
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.append(np.searchsorted(keys, key_prefixes), len(keys))
    return ShingleSets(
        keys & np.uint64(2**_SHINGLE_BITS - 1), 1 + np.log(counts), offsets
    )


def compute_signatures(sets: ShingleSets, n_coordinates: int) -> np.ndarray:
    """Return the earliest dart time per text and coordinate. The time also identifies the dart."""
    signatures = np.empty((len(sets.offsets) - 1, n_coordinates), np.int64)
    pending = np.arange(len(signatures))
    n_darts = n_coordinates * (math.log(n_coordinates) + 2)
    while len(pending):
        signatures[pending] = _find_earliest_darts(
            sets.take(pending), n_coordinates, n_darts
        )
        pending = pending[(signatures[pending] == _NO_DART).any(axis=1)]
        n_darts *= 2
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split signatures into equal-sized LSH bands and hash each band with its index."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def _find_earliest_darts(
    sets: ShingleSets, n_coordinates: int, n_darts: float
) -> np.ndarray:
    """Find the earliest hit per coordinate in a time range with ``n_darts`` expected hits."""
    # A strip is one unit of a shingle's height. Only the top strip can be partially covered.
    n_strips = np.ceil(sets.weights).astype(np.int64)
    shingle_indices = owners(n_strips)
    levels = concat_ranges(0, n_strips)
    text_indices = owners(np.diff(sets.offsets))[shingle_indices]
    height_limits = ((sets.weights[shingle_indices] - levels) * 2**16).astype(np.int32)
    seeds = mix64(
        sets.shingles[shingle_indices] + levels.view(np.uint64) * GOLDEN_GAMMA
    )

    n_cells = np.ceil(n_darts / sets.totals()).astype(np.int64)[text_indices]
    min_times = np.full((len(sets.offsets) - 1) * n_coordinates, _NO_DART)
    for start in range(0, len(seeds), _STRIPS_PER_BATCH):
        batch = slice(start, start + _STRIPS_PER_BATCH)
        strip_indices, cell_times, darts = _generate_darts(seeds[batch], n_cells[batch])
        dart_times = (cell_times << 32) | darts["moment"]
        dart_times[darts["height"] >= height_limits[batch][strip_indices]] = _NO_DART
        coordinates = (darts["lot"].astype(np.int64) * n_coordinates) >> 16
        np.minimum.at(
            min_times,
            text_indices[batch][strip_indices] * n_coordinates + coordinates,
            dart_times,
        )
    return min_times.reshape(-1, n_coordinates)


def _generate_darts(
    seeds: np.ndarray, n_cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the strip indices, cell times and darts for the first ``n_cells`` of each strip."""
    strip_indices = owners(n_cells)
    cell_times = concat_ranges(0, n_cells)
    cell_hashes = mix64(
        seeds[strip_indices] + cell_times.view(np.uint64) * GOLDEN_GAMMA
    )
    dart_counts = _POISSON_COUNT_TABLE[cell_hashes.astype(np.uint16)]
    cell_indices = owners(dart_counts)
    darts = mix64(
        cell_hashes[cell_indices]
        + concat_ranges(1, dart_counts).view(np.uint64) * GOLDEN_GAMMA
    )
    return (
        strip_indices[cell_indices],
        cell_times[cell_indices],
        darts.view(_DART_DTYPE),
    )
