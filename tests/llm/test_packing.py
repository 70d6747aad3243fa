"""Tests that sequence packing preserves all tokens, respects capacity and needs little padding."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm import packing, queries
from tests.compare import to_records, rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, ids_to_bytes, read_columns


def expected_chunks(docs: list[tuple], library_ids, capacity: int) -> list[tuple]:
    doc_ids, texts, *_ = zip(*docs)
    return [
        (doc_id, start // capacity, start, [*ids, 1][start : start + capacity])
        for doc_id, ids in zip(doc_ids, library_ids(texts))
        for start in range(0, len(ids) + 1, capacity)
    ]


def check_and_count_sequences(packed_rows: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    pieces_by_sequence = defaultdict(list)
    for row in packed_rows:
        pieces_by_sequence[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == list(accumulate([0, *lengths[:-1]]))
            and sum(lengths) <= capacity
        )
    return len(pieces_by_sequence)


def test_corpus_packing_is_within_one_percent_of_optimal(
    spark, sample_dir, library_ids
):
    pieces = expected_chunks(
        read_columns(sample_dir, "documents", "doc_id", "text"), library_ids, 4096
    )
    packed_rows = to_records(queries.packed_pieces(spark, sample_dir))
    expected = [(*key, len(ids), crc32(ids_to_bytes(ids))) for *key, ids in pieces]
    assert Counter(tuple(row.values())[:5] for row in packed_rows) == Counter(expected)
    min_sequences = ceil(sum(row["length"] for row in packed_rows) / 4096)
    assert check_and_count_sequences(packed_rows, 4096) <= 1.01 * min_sequences


def test_edge_case_rows_preserve_tokens_across_pools(spark, odd_docs, library_ids):
    pieces_df = packing.tokenize_and_split(
        odd_docs, queries.load_vocabulary(spark, 1), 5000
    )
    packed_df = packing.pack_pieces(
        packing.pack_pieces(pieces_df, 5000), 5000, pool_pieces=10
    )
    packed_rows = to_records(packed_df)
    expected = expected_chunks(EDGE_CASE_DOCUMENTS, library_ids, 5000)
    assert Counter(tuple(row.values())[:5] for row in packed_rows) == Counter(
        (*key, len(ids), ids_to_bytes(ids)) for *key, ids in expected
    )
    sequences = dict(
        rows(packing.assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert len(sequences) == check_and_count_sequences(packed_rows, 5000)
    for row in packed_rows:
        assert sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])


def test_duplicate_rows_do_not_skew_pools(table):
    values = [(n, 0, 1 + n % 9) for n in range(2000)] + [(None, 0, 1)] * 1000
    pieces_df = table("doc_id long, piece int, length long", values)
    packed_rows = to_records(packing.pack_pieces(pieces_df, 10, pool_pieces=100))
    assert Counter(tuple(row.values())[:3] for row in packed_rows) == Counter(values)
    assert max(Counter(row["sequence_id"] >> 32 for row in packed_rows).values()) <= 200
    assert (
        check_and_count_sequences(packed_rows, 10)
        <= 1.1 * sum(length for *_, length in values) / 10
    )


def test_two_small_items_replace_a_larger_one_and_save_a_bin():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [
        sorted(lengths[i] for i in indices)
        for indices in packing.pack_best_two_fit(lengths, 10)
    ]
    assert bins == [[2, 3, 5], [2, 4, 4]]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 30), max_size=25))
def test_closed_bins_cannot_be_improved_by_insertion_or_swap(lengths):
    unpacked = set(range(len(lengths)))
    for indices in packing.pack_best_two_fit(lengths, 30):
        assert unpacked >= set(indices) and len(set(indices)) == len(indices)
        unpacked -= set(indices)
        bin_lengths, unpacked_lengths = [lengths[i] for i in indices], [
            lengths[i] for i in unpacked
        ]
        free_space = 30 - sum(bin_lengths)
        assert 0 <= free_space < min(unpacked_lengths, default=31)
        gains = [
            sum(pair) - min(bin_lengths) for pair in combinations(unpacked_lengths, 2)
        ]
        assert len(bin_lengths) == 1 or not any(
            0 < gain <= free_space for gain in gains
        )
    assert not unpacked


def test_rejects_oversized_and_null_length_pieces(table):
    pieces_df = table(
        "doc_id long, piece int, length long", [(1, 0, 11), (2, 0, None), (3, 0, 10)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(pieces_df, 10)


def test_empty_input(spark, no_docs):
    assert packing.pack_pieces(
        packing.tokenize_and_split(no_docs, queries.load_vocabulary(spark, 1), 8), 8
    ).isEmpty()
