"""Patched frame-of-reference (PFOR) encoding for unsigned 32-bit integers.

Each block stores 128 values relative to their minimum. Its layout is:

- a header: the minimum (4 bytes), then the bit width, the exception count, and the byte length of
  an exception's high bits (1 byte each);
- the low bits of all values: one 16-byte bit plane per bit of the width;
- the exception list: the position and high bits of each value that exceeds the width.

Integers are little-endian. Given the block offsets, any block can be decoded independently.
"""

from math import ceil

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cellmeter.llm.arrays import lengths_to_offsets, expand_ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_BIT_PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return the bytes and the offset of each block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. The last
    block is padded with its final value.
    """
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    header["base"] = base = sorted_blocks[:, 0]
    header["width"] = width = _bit_length(
        sorted_blocks[:, ceil(BLOCK_SIZE * percentile / 100) - 1] - base
    )
    header["high_bytes"] = high_bytes = (
        _bit_length(sorted_blocks[:, -1] - base) - width + 7
    ) // 8
    blocks -= base[:, None]
    high_bits = (blocks >> header["width"][:, None]).ravel()
    exception_indices = np.flatnonzero(high_bits != 0)
    header["exceptions"] = exception_counts = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )

    bounds = lengths_to_offsets(
        _HEADER_DTYPE.itemsize
        + _BIT_PLANE_BYTES * width
        + exception_counts * (1 + high_bytes)
    )
    data = np.zeros(bounds[-1], np.uint8)
    block_offsets = bounds[:-1]
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[block_offsets] = header.view(
        np.uint8
    ).reshape(len(blocks), -1)
    byte_lanes = np.moveaxis(
        blocks.view(np.uint8).reshape(-1, BLOCK_SIZE, 4), 2, 0
    ).copy()
    for bit in range(width.max()):
        planes = np.packbits(byte_lanes[bit // 8] & (1 << bit % 8), bitorder="little")
        offsets = (
            block_offsets[width > bit] + _HEADER_DTYPE.itemsize + _BIT_PLANE_BYTES * bit
        )
        _sliding_windows(data, _BIT_PLANE_BYTES)[offsets] = planes.reshape(
            -1, _BIT_PLANE_BYTES
        )[width > bit]

    block_indices, offsets = _locate_exceptions(header, block_offsets)
    data[offsets] = exception_indices % BLOCK_SIZE
    for byte in range(high_bytes.max()):
        has_byte = high_bytes[block_indices] > byte
        data[offsets[has_byte] + 1 + byte] = (
            high_bits[exception_indices[has_byte]] >> 8 * byte & 0xFF
        )
    return data, block_offsets


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at ``block_offsets`` into a flat array of 128 values per block."""
    header = sliding_window_view(data, _HEADER_DTYPE.itemsize)[block_offsets].view(
        _HEADER_DTYPE
    )[:, 0]
    width = header["width"]
    values = np.zeros((len(block_offsets), BLOCK_SIZE), np.uint32)
    for low_bit in range(0, width.max(), 8):
        byte_lane = np.zeros(values.shape, np.uint8)
        for bit in range(low_bit, min(low_bit + 8, width.max())):
            planes = np.zeros((len(block_offsets), _BIT_PLANE_BYTES), np.uint8)
            offsets = (
                block_offsets[width > bit]
                + _HEADER_DTYPE.itemsize
                + _BIT_PLANE_BYTES * bit
            )
            planes[width > bit] = sliding_window_view(data, _BIT_PLANE_BYTES)[offsets]
            byte_lane |= np.unpackbits(planes, bitorder="little").reshape(
                byte_lane.shape
            ) * (1 << bit - low_bit)
        values |= byte_lane.astype(np.uint32) << low_bit

    block_indices, offsets = _locate_exceptions(header, block_offsets)
    high_bits = np.zeros(len(offsets), np.uint32)
    for byte in range(header["high_bytes"].max()):
        has_byte = header["high_bytes"][block_indices] > byte
        high_bits[has_byte] |= (
            data[offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    values[block_indices, data[offsets]] |= high_bits << width[block_indices]
    return (values + header["base"][:, None]).ravel()


def decode_range(
    data: np.ndarray, block_offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Return the values at positions ``[start, end)``, decoding only the blocks that hold them."""
    values = decode(data, block_offsets[start // BLOCK_SIZE : ceil(end / BLOCK_SIZE)])
    return values[start % BLOCK_SIZE :][: end - start]


def _locate_exceptions(
    header: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception entry."""
    counts = header["exceptions"].astype(np.int64)
    block_indices = np.repeat(np.arange(len(header)), counts)
    list_offsets = (
        block_offsets
        + _HEADER_DTYPE.itemsize
        + _BIT_PLANE_BYTES * header["width"].astype(np.int64)
    )
    entry_indices = expand_ranges(np.zeros_like(counts), counts)
    return block_indices, list_offsets[block_indices] + entry_indices * (
        1 + header["high_bytes"][block_indices]
    )


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    return sliding_window_view(data, size, writeable=True)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
