"""Helpers for ragged arrays, stored as flat values and row offsets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges of total size at most ``max_size``. An oversized row gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def serialize_token_ids(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each row's token ids as a binary value of little-endian uint32 integers."""
    offsets_buffer = pa.array(4 * offsets, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(token_ids, "<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


class Words(NamedTuple):
    """Texts split on ASCII whitespace, dictionary-encoded to process each distinct word once.

    Text ``i`` consists of ``spellings[codes[bounds[i]:bounds[i + 1]]]``. Every text has at least
    one word, because a blank text yields a single empty string.
    """

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
