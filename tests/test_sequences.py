"""Test that block-partitioned operators return the same result regardless of block boundaries."""

from itertools import pairwise
from random import Random

import pytest

from cellmeter import tables
from cellmeter.functions.clock import DAY, HOUR, SECOND
from cellmeter.operators import feed, recharges
from cellmeter.plans import inputs, subscribers
from tests.builders import messages
from tests.compare import assert_rows, assert_same, query_duckdb


@pytest.mark.parametrize("block_bits", [(0,), (2, 5), (1, 3, 6), (40,)])
def test_offset_gaps_within_and_across_blocks(frame, block_bits):
    offsets = sorted([*Random(1).sample(range(400), 150), 2**31, 2**31 + 1, 2**45])
    messages_df = frame(
        tables.MESSAGES, [messages(None, message_offset=n)[0] for n in offsets]
    )
    assert_rows(
        feed.offset_gaps(messages_df, block_bits).select(
            "first_missing", "last_missing"
        ),
        [(low + 1, high - 1) for low, high in pairwise(offsets) if high - low > 1],
    )


@pytest.mark.parametrize("block", [SECOND, HOUR, 400 * DAY])
def test_recharge_cycles_within_and_across_blocks(spark, awkward_dir, block):
    cycles_df = recharges.compute_recharge_cycles(
        inputs.read_valid_events(spark, awkward_dir), block
    )
    assert_same(cycles_df, query_duckdb(awkward_dir, subscribers.RECHARGE_CYCLES_SQL))
