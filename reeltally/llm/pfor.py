"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128, and the last block is padded with its final value. A block
stores each value's delta from the block minimum, bit-packed at the width needed for a chosen
percentile of the deltas. The few wider deltas are patched from an exception list. All fields are
little-endian:

    4 bytes      minimum
    1 byte       w, the bits per value
    1 byte       e, the number of exceptions
    1 byte       h, the bytes per exception
    16 w bytes   the low w bits of each delta
    e bytes      the positions of the exceptions in the block
    e h bytes    the remaining high bits of the exceptions

Blocks are variable-length, so they come with an index of start offsets for random access.
"""

import math

import numpy as np

from reeltally.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    unaligned_uint64_view,
)

BLOCK_VALUES = 128

_BYTES_PER_BIT = BLOCK_VALUES // 8
_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_patches", "u1"), ("patch_size", "u1")]
)


def pack(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Encode the values. Return the encoded blocks and the byte offset of each."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_VALUES)
    blocks = np.concatenate([values, padding]).astype("<u4").reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    deltas = blocks - minimum[:, None]
    percentile_value = sorted_blocks[
        :, max(math.ceil(BLOCK_VALUES * percentile / 100), 1) - 1
    ]
    width = _bit_length(percentile_value - minimum)
    patch_size = (_bit_length(sorted_blocks[:, -1] - minimum) - width + 7) // 8
    high_bits = deltas >> width[:, None]
    patched_block, patched_position = np.nonzero(high_bits)
    n_patches = np.bincount(patched_block, minlength=len(blocks))

    offsets = lengths_to_offsets(
        _HEADER.itemsize + _BYTES_PER_BIT * width + n_patches * (1 + patch_size)
    )
    starts = offsets[:-1]
    encoded = np.empty(offsets[-1], np.uint8)
    headers = np.rec.fromarrays([minimum, width, n_patches, patch_size], dtype=_HEADER)
    encoded[_range_indices(starts, _HEADER.itemsize).ravel()] = np.frombuffer(
        headers.tobytes(), np.uint8
    )
    data_offsets, position_offsets, patch_offsets = _section_offsets(
        starts, width, n_patches
    )
    for n_bits in np.unique(width[width > 0]):
        block_idx = np.flatnonzero(width == n_bits)
        bits = np.unpackbits(
            deltas[block_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        packed = np.packbits(bits[:, :n_bits], bitorder="little")
        encoded[
            _range_indices(data_offsets[block_idx], _BYTES_PER_BIT * n_bits).ravel()
        ] = packed
    encoded[concat_ranges(position_offsets, n_patches)] = patched_position
    patches = (
        high_bits[patched_block, patched_position]
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
    )
    byte_mask = np.arange(4) < patch_size[patched_block, None]
    encoded[concat_ranges(patch_offsets, n_patches * patch_size)] = patches[byte_mask]
    return encoded.tobytes(), starts


def unpack(encoded: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets, returning ``BLOCK_VALUES`` values per block."""
    byte_view = np.frombuffer(encoded, np.uint8)
    int64_view = unaligned_uint64_view(encoded).view("<i8")
    headers = byte_view[_range_indices(starts, _HEADER.itemsize).ravel()].view(_HEADER)
    minimum, width, n_patches, patch_size = (
        headers[f].astype(np.int64) for f in _HEADER.names
    )
    data_offsets, position_offsets, patch_offsets = _section_offsets(
        starts, width, n_patches
    )

    bit_offsets = 8 * data_offsets[:, None] + width[:, None] * np.arange(BLOCK_VALUES)
    deltas = (int64_view[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << width) - 1)[
        :, None
    ]
    block_idx = owners(n_patches)
    patches = int64_view[
        patch_offsets[block_idx] + concat_ranges(0, n_patches) * patch_size[block_idx]
    ]
    patches &= (1 << 8 * patch_size[block_idx]) - 1
    deltas[block_idx, byte_view[concat_ranges(position_offsets, n_patches)]] |= (
        patches << width[block_idx]
    )
    return (deltas + minimum[:, None]).astype("<u4").ravel()


def _section_offsets(
    starts: np.ndarray, width: np.ndarray, n_patches: np.ndarray
) -> list[np.ndarray]:
    """Return byte offsets of each block's packed data, exception positions and exception values."""
    data_offsets = starts.astype(np.int64) + _HEADER.itemsize
    position_offsets = data_offsets + _BYTES_PER_BIT * width
    return [data_offsets, position_offsets, position_offsets + n_patches]


def _range_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
