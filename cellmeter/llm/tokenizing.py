"""Tokenize text inside Spark tasks with the ``tokenizers`` library."""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from cellmeter.llm.arrays import Words, lengths_to_offsets, expand_ranges, chunk_by_size
from cellmeter.llm.tasks import Batches, slice_batches

# The tokenizer uses about 100 bytes of memory per input byte in a single call.
_ENCODE_BATCH_BYTES = 16 << 10
_SLICE_BYTES = 4 << 20
_ID_BATCH_SIZE = 1 << 16
_WHITESPACE_PROBE_TEXT = " It's  12 o'clock,\tnot\r\n\nnoon . Déjà\vvu\f? "
# Latin-1 letters, which normalization never splits, with an optional trailing period or comma.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]*[.,]?$"


class Encoder:
    """Caching encoder that matches ``tokenizers`` without special tokens, padding or truncation.

    If the tokenizer drops whitespace and never merges across it, texts can be encoded word by
    word. Each distinct word is then tokenized once and cached, and the cache is cleared when its
    words exceed ``memory_bytes``. If the tokenizer is also case-insensitive and splits off
    punctuation, "Word," is assembled from "word" and ",". Other tokenizers encode each full text.
    """

    def __init__(self, tokenizer_json: str, memory_bytes: int = 32 << 20):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._memory_bytes = memory_bytes
        self._forget()
        full_text_ids, *per_word_ids = self._call(
            [_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split()]
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = (
            full_text_ids == list(chain(*per_word_ids))
            and added_tokens == " ".join(added_tokens).split()
        )
        raw_ids, normalized_ids = self._call(["Naïve, YES.", "naïve , yes ."])
        has_added_words = any(
            re.match(_PLAIN_WORD_PATTERN, token) for token in added_tokens
        )
        self._simplifies = raw_ids == normalized_ids and not has_added_words
        if self._by_word:
            # Words never contain a newline, so it can delimit the words batched into one call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._line_break = self._tokenizer.token_to_id("\n")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            per_text_ids = [
                np.array(self._call([text.as_py()])[0], np.uint32) for text in texts
            ]
            return np.concatenate(per_text_ids), lengths_to_offsets(
                [len(ids) for ids in per_text_ids]
            )
        words = Words.of(texts)
        parts = self._parts(words.spellings).dictionary_encode()
        cache_indices = self._entries(parts.dictionary)[parts.indices.to_numpy()]
        ids, offsets = _gather_token_ids(
            self._ids, self._bounds, cache_indices.reshape(2, -1).T.ravel()
        )
        ids, offsets = _gather_token_ids(
            ids, offsets[::2].astype(np.int32), words.codes
        )
        return ids.astype(np.uint32), offsets[words.bounds]

    def _parts(self, words: pa.Array) -> pa.Array:
        """Return all words, normalized where safe, followed by the punctuation stripped from each."""
        can_normalize = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), self._simplifies
        )
        normalized = pc.if_else(
            can_normalize, pc.ascii_lower(pc.ascii_rtrim(words, ".,")), words
        )
        was_stripped = pc.less(pc.binary_length(normalized), pc.binary_length(words))
        punctuation = pc.if_else(was_stripped, pc.utf8_slice_codeunits(words, -1), "")
        return pa.concat_arrays([normalized, punctuation])

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any misses."""
        if self._spellings.nbytes > self._memory_bytes:
            self._forget()
        input_indices = (
            pc.index_in(self._spellings, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._spellings) + np.arange(len(misses))
        if len(misses):
            self._learn(words.take(misses).cast(pa.string()))
        return cache_indices

    def _learn(self, new_words: pa.Array) -> None:
        words = new_words.to_numpy(zero_copy_only=False)
        chunk_ranges = chunk_by_size(
            pc.binary_length(new_words).to_numpy(), _ENCODE_BATCH_BYTES
        )
        chunks = ("\n".join(words[start:end]) + "\n" for start, end in chunk_ranges)
        ids = np.concatenate(
            [np.array(self._call([chunk])[0], np.uint32) for chunk in chunks]
        )
        is_delimiter = ids == self._line_break
        end_offsets = (
            len(self._ids) + np.flatnonzero(is_delimiter) - np.arange(len(words))
        )
        self._spellings = pa.concat_arrays([self._spellings, new_words])
        self._bounds = np.concatenate([self._bounds, end_offsets], dtype=np.int32)
        self._ids = np.concatenate(
            [self._ids, ids[~is_delimiter].astype(np.min_scalar_type(ids.max()))]
        )

    def _forget(self) -> None:
        self._spellings = pa.array([], pa.string())
        self._ids, self._bounds = np.empty(0, np.uint8), np.zeros(1, np.int32)

    def _call(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast = field(compare=False)
    end_id: int
    identity: str = field(default_factory=lambda: uuid4().hex)

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | Path, end_id: int
    ) -> "Vocabulary":
        """Load and broadcast a tokenizer JSON file, which only needs to exist on the driver."""
        return cls(spark.sparkContext.broadcast(Path(path).read_text("utf-8")), end_id)

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield (batch slice, token ids, offsets), appending ``end_id`` to each encoded ``text``."""
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = _get_cached_encoder(self).encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


def _gather_token_ids(
    ids: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the selected rows and their new offsets."""
    starts = offsets[row_indices]
    lengths = offsets[1:][row_indices] - starts
    chunks = [
        ids[expand_ranges(starts[lo:hi], lengths[lo:hi])]
        for lo, hi in chunk_by_size(lengths, _ID_BATCH_SIZE)
    ]
    return np.concatenate(chunks), lengths_to_offsets(lengths)


@lru_cache(maxsize=1)
def _get_cached_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return one encoder per worker process, so a job's tasks share its word cache."""
    return Encoder(vocabulary.definition.value)
