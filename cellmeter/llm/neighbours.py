"""Approximate nearest neighbour search by inner product, using LSH forests.

Each vector belongs to exactly one shard of bounded size. A task builds the forest for one shard and
searches it for one block of queries, since rebuilding a forest is cheaper than transferring it.
The top results from all shards are then merged per query.
"""

from math import ceil, comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from cellmeter.llm.forest import LSHForest
from cellmeter.llm.tasks import map_groups

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Partition both vectors and queries even for small searches, to keep several cores busy.
_MIN_PARTITIONS = 4


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    trees: int = 128,
    rows_per_shard: int = 16_384,
    queries_per_block: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs have ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision. Each true neighbour is found with probability at least ``recall``, regardless of the
    data distribution; well-separated neighbours require fewer comparisons.

    A query never matches its own id or vectors of a different dimension. If fewer than ``k``
    candidates remain, all are returned. Ties are broken by the smaller id. Rows are dropped if their
    id is null, or their vector is null, empty, all zeros, or contains a null or non-finite value.
    Rows are deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1 or trees < 1 or not 0 < recall < 1:
        raise ValueError("k and trees must be positive, and recall between 0 and 1")
    num_shards = max(_MIN_PARTITIONS, ceil(vectors.count() / rows_per_shard))
    num_blocks = max(_MIN_PARTITIONS, ceil(queries.count() / queries_per_block))
    # Random shards each hold few true neighbours, so recall is only needed up to a rank bound.
    overflow_prob = (1 - recall) / 2
    rank_bound = _shard_rank_bound(k, num_shards, overflow_prob)

    def search_shard(group: pa.Table) -> pa.Table:
        query_rows = group.filter(group["is_query"])
        index_rows = group.filter(pc.invert(group["is_query"]))
        if not len(query_rows) or not len(index_rows):
            return _NEIGHBOUR_SCHEMA.empty_table()
        forest = LSHForest(*_deduplicate_vectors(index_rows), trees, seed)
        matches = forest.search(
            *_deduplicate_vectors(query_rows), k, rank_bound, recall + overflow_prob
        )
        return pa.table(list(matches), schema=_NEIGHBOUR_SCHEMA)

    index_rows = _filter_valid_vectors(vectors).withColumns(
        {
            "is_query": lit(False),
            "shard": _hash_partition_id(num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    query_rows = _filter_valid_vectors(queries).withColumns(
        {
            "is_query": lit(True),
            "shard": _explode_partition_ids(num_shards),
            "block": _hash_partition_id(num_blocks),
        }
    )
    combined = index_rows.unionByName(query_rows).withColumn(
        "dimensions", size("embedding")
    )
    group_keys = ["dimensions", "shard", "block"]
    schema = "query_id long, vec_id long, score double"
    matches = map_groups(
        combined, group_keys, num_shards * num_blocks, search_shard, schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _shard_rank_bound(k: int, num_shards: int, overflow_prob: float) -> int:
    """Bound the ``k``-th neighbour's rank in its shard, with confidence ``1 - overflow_prob``."""
    rank, cumulative_prob = 0, 0.0
    while cumulative_prob < 1 - overflow_prob and rank < k:
        cumulative_prob += (
            comb(k - 1, rank)
            * (num_shards - 1) ** (k - 1 - rank)
            / num_shards ** (k - 1)
        )
        rank += 1
    return rank


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity and a null element makes the predicate null, so both are dropped.
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        col("vec_id").cast("long"), "embedding", xxhash64("embedding").alias("checksum")
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids and one double-precision vector per id."""
    table = table.sort_by("checksum")
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    values = (
        table["embedding"]
        .take(first_indices)
        .combine_chunks()
        .flatten()
        .cast(pa.float64())
    )
    return ids, values.to_numpy().reshape(len(ids), -1)
