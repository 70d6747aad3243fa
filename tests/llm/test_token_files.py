"""Tests for parity with the tokenizers library and lossless PFOR block and token file round trips."""

from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellmeter.llm import pfor, queries, token_files
from cellmeter.llm.tokenizing import Encoder
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, ids_to_bytes, read_columns

deterministic_settings = settings(
    max_examples=600, deadline=None, database=None, derandomize=True
)

_EDGE_CASE_FRAGMENTS = [
    "Word",
    "ÉTÉ",
    *".,ßÿ \n\t\v\x1c\x85\xa0Σİ\u0301",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
_TEXTS = st.lists(
    st.text(max_size=6) | st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=12
).map("".join)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, name):
    tokenizer_json = (tokenizer_dir / name).read_text("utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, memory_bytes=2000)

    @deterministic_settings
    @given(st.lists(_TEXTS, min_size=1, max_size=5))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


@deterministic_settings
@given(
    stretches=st.lists(
        st.tuples(st.integers(1, 200), st.integers(0, 32)), min_size=1, max_size=6
    ),
    percentile=st.sampled_from([1, 50, 90, 100]),
    data=st.data(),
)
def test_pfor_round_trips_arbitrary_values_and_ranges(stretches, percentile, data):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [rng.integers(0, 1 << bits, count) for count, bits in stretches]
    )
    start = data.draw(st.integers(0, len(values) - 1))
    end = data.draw(st.integers(start + 1, len(values)))
    encoded = pfor.encode(values, percentile)
    assert pfor.decode(*encoded)[: len(values)].tolist() == values.tolist()
    assert (
        pfor.decode_range(*encoded, start, end).tolist() == values[start:end].tolist()
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = 1_000_000 + np.arange(256) % 8
    values[130] = 2**32 - 1
    data, block_offsets = pfor.encode(values)
    header_bytes = 7
    packed_bytes = 48
    exception_bytes = 5
    assert block_offsets.tolist() == [0, header_bytes + packed_bytes]
    assert len(data) == 2 * (header_bytes + packed_bytes) + exception_bytes


def test_corpus_round_trips_through_token_files(spark, sample_dir, library_ids):
    doc_ids, texts = zip(
        *sorted(read_columns(sample_dir, "documents", "doc_id", "text"))
    )
    ids = [[*token_ids, 2] for token_ids in library_ids(texts)]
    lengths = list(map(len, ids))
    checksums = [crc32(ids_to_bytes(token_ids)) for token_ids in ids]
    expected = zip(doc_ids, accumulate([0, *lengths]), lengths, checksums)
    assert sorted(rows(queries.token_file_index(spark, sample_dir))) == list(expected)


def test_edge_case_rows_round_trip_across_shards(
    spark, odd_docs, library_ids, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.read.parquet(*odd_docs.inputFiles())
    output_dir = str(tmp_path)
    token_files.write_tokens(
        docs_df, queries.load_vocabulary(spark, 2), output_dir, segment_tokens=300
    )
    assert len(list(tmp_path.glob("segments/*.parquet"))) > 4

    actual = rows(token_files.read_tokens(spark, output_dir).orderBy("start"))
    doc_ids, starts, lengths, ids = zip(*actual)
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]
    assert list(starts) == list(accumulate([0, *lengths[:-1]]))
    expected_doc_ids, texts, *_ = zip(*EDGE_CASE_DOCUMENTS)
    expected = [ids_to_bytes([*token_ids, 2]) for token_ids in library_ids(texts)]
    assert Counter(zip(doc_ids, ids)) == Counter(zip(expected_doc_ids, expected))
    range_df = token_files.read_tokens(spark, output_dir, between=(2, 4)).orderBy(
        "start"
    )
    assert rows(range_df) == [row for row in actual if row[0] in (2, 3, 4)]


def test_empty_input(spark, no_docs, tmp_path):
    token_files.write_tokens(no_docs, queries.load_vocabulary(spark, 2), str(tmp_path))
    assert token_files.read_tokens(spark, str(tmp_path)).isEmpty()
