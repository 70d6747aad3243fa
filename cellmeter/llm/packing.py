"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Pieces are hash-partitioned into pools of a few thousand, each with a representative mix of lengths,
and each pool is packed by its own task. This costs at most one partially filled sequence per pool.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from cellmeter.llm.arrays import serialize_token_ids, expand_ranges
from cellmeter.llm.documents import doc_id, text, row_struct
from cellmeter.llm.tasks import Batches, map_batches, map_groups
from cellmeter.llm.tokenizing import Vocabulary
from cellmeter.sources.scratch import materialize

_PIECE_KEY_COLUMNS = ("doc_id", "piece", "length")
_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_PIECES_PER_BATCH = 512


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize documents, splitting only those longer than ``capacity`` into pieces of that length.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Null or empty text yields only the end
    token. Rows with a null or duplicate id are processed normally, other columns are ignored,
    and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")

    def split_documents(batches: Batches) -> Batches:
        for batch, token_ids, doc_offsets in vocabulary.encode(batches):
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": serialize_token_ids(token_ids, piece_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(docs.select(doc_id(), text()), split_documents, schema)


def pack_pieces(pieces: DataFrame, capacity: int, pool_pieces: int = 8192) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; a length that is null, negative or
    above ``capacity`` raises ``ValueError``. Other columns are passed through, so drop ``ids`` first
    if only the placement is needed. Existing placement columns are overwritten, and duplicate rows
    are each placed. Length ties are broken by id, so the result is independent of input
    partitioning unless duplicates grow a pool beyond twice ``pool_pieces``.
    """
    row_id = monotonically_increasing_id().alias("serial")
    materialized = materialize(
        pieces.drop(*_PLACEMENT_COLUMNS).select(
            row_struct(), *_PIECE_KEY_COLUMNS, row_id
        )
    )
    total_count, valid_count = materialized.agg(
        count("*"), count_if(col("length").between(0, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 0 to {capacity}"
        )
    num_pools = max(1, ceil(total_count / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            pool, [(name, "descending") for name in _PIECE_KEY_COLUMNS]
        ).to_numpy()
        lengths = pool["length"].to_numpy()[order].tolist()
        sequence_ids, offsets = np.zeros((2, len(pool)), np.int64)
        first_id = pool["pool"][0].as_py() << 32
        for sequence_id, bin_items in enumerate(
            pack_best_two_fit(lengths, capacity), first_id
        ):
            offset = 0
            for item in bin_items:
                sequence_ids[order[item]], offsets[order[item]] = sequence_id, offset
                offset += lengths[item]
        packed = pa.table(
            [pool["row"], sequence_ids, offsets], ["row", *_PLACEMENT_COLUMNS]
        )
        return pa.Table.from_batches(packed.to_batches(_PIECES_PER_BATCH))

    pooled = _assign_pools(materialized, num_pools, 2 * pool_pieces)
    schema = StructType(
        [
            materialized.schema["row"],
            *(StructField(n, LongType()) for n in _PLACEMENT_COLUMNS),
        ]
    )
    return map_groups(pooled, ["pool"], num_pools, pack_pool, schema).select(
        "row.*", *_PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect its ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_two_fit(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins and yield the item indices of each bin.

    Fill each bin greedily with the longest item that fits. If it holds more than one item, swap
    the shortest for the pair of unpacked items that best fills the resulting gap, and repeat as
    long as that makes the bin fuller.
    """
    pending = _PendingItems(lengths)
    while pending.lengths:
        bin_items, gap = [], capacity
        while (length := pending.longest_within(gap)) is not None:
            bin_items.append(pending.take(length))
            gap -= length
        while gap and len(bin_items) > 1:
            shortest = min(bin_items, key=lengths.__getitem__)
            pair = pending.tightest_pair(gap + lengths[shortest])
            if sum(pair) <= lengths[shortest]:
                break
            bin_items.remove(shortest)
            bin_items += map(pending.take, pair)
            pending.put(shortest, lengths[shortest])
            gap += lengths[shortest] - sum(pair)
        yield bin_items


def _assign_pools(pieces: DataFrame, num_pools: int, max_pool_size: int) -> DataFrame:
    """Assign each piece a ``pool``, rebalancing pools skewed by duplicates that hash identically."""
    hashed = pieces.withColumn(
        "pool", pmod(xxhash64(*_PIECE_KEY_COLUMNS), lit(num_pools))
    )
    oversized_pools = (
        hashed.groupBy("pool").count().filter(col("count") > max_pool_size)
    )
    if oversized_pools.isEmpty():
        return hashed
    rehashed_pool = when(
        col("count").isNotNull(), pmod(xxhash64("serial"), lit(num_pools))
    )
    flagged = hashed.join(materialize(oversized_pools), "pool", "left")
    return flagged.withColumn("pool", coalesce(rehashed_pool, "pool")).drop("count")


class _PendingItems:
    """Unpacked items indexed by length. ``lengths`` holds the sorted distinct lengths."""

    def __init__(self, lengths: list[int]):
        self.lengths: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def longest_within(self, gap: int) -> int | None:
        index = bisect_right(self.lengths, gap)
        return self.lengths[index - 1] if index else None

    def tightest_pair(self, gap: int) -> tuple[int, ...]:
        """Return the lengths of the two items that best fill ``gap``, or ``()`` if no pair fits."""
        best_pair, best_sum = (), 0
        low, high = 0, bisect_right(self.lengths, gap) - 1
        while low <= high and best_sum < gap:
            shorter = self.lengths[low]
            longer = self.lengths[high]
            if shorter + longer > gap:
                high -= 1
                continue
            if shorter + longer > best_sum and (
                low < high or len(self._items[shorter]) > 1
            ):
                best_pair = (longer, shorter)
                best_sum = shorter + longer
            low += 1
        return best_pair
