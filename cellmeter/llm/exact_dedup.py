"""Exact deduplication with skew handling for heavy hitters.

Grouping by digest would send all duplicates of a very common text to one task. A Misra-Gries
summary finds these digests, and an exact count verifies them and selects the row to keep for each.
The result is broadcast so that their duplicates are resolved map-side. Only the remaining rows are
shuffled, and none of their digests accounts for more than ``1 / counters`` of the input.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from cellmeter.llm.documents import doc_id, text, row_struct
from cellmeter.llm.tasks import Batches, map_batches
from cellmeter.sources.scratch import materialize

_WHITE_SPACE = " \t\n\v\f\r"


def find_exact_duplicates(docs_df: DataFrame, counters: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` per row.

    Texts are duplicates if they match after removing ASCII whitespace. The text with the most code
    points is kept, with ties broken by smallest id, nulls last. ``counters`` limits the size of
    the summaries and the broadcast.

    Null and blank texts are duplicates of each other, and texts are hashed in full regardless of
    length. Identical rows are all returned, with only one marked as kept. Other columns are
    ignored, and empty input returns no rows.
    """
    # A materialized unique id breaks ties, so that only one of several identical rows is kept.
    ranking_key = _ranking_key().withField("serial", monotonically_increasing_id())
    digests_df = materialize(docs_df.select(_text_digest(), ranking_key.alias("claim")))
    joined_df = digests_df.join(
        broadcast(find_heavy_hitters(digests_df, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    shuffled_df = joined_df.filter(~_is_known_duplicate()).withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": coalesce("group_size", count("*").over(digest_window)),
        }
    )
    keep_id = col("winner.doc_id").alias("keep_id")
    is_kept = (~_is_known_duplicate()).alias("kept")
    result_df = shuffled_df.unionByName(joined_df.filter(_is_known_duplicate()))
    return result_df.select("claim.doc_id", keep_id, "group_size", is_kept, "digest")


def drop_exact_duplicates(docs_df: DataFrame, counters: int = 4096) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    heavy_hitters_df = find_heavy_hitters(
        materialize(docs_df.select(_text_digest(), _ranking_key())), counters
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("claim"))
    return (
        docs_df.select(row_struct(), _text_digest(), _ranking_key())
        .join(broadcast(heavy_hitters_df), "digest", "left")
        .filter(~_is_known_duplicate())
        .select("row", row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(digests_df: DataFrame, counters: int) -> DataFrame:
    """Find duplicate digests that account for more than ``1 / (counters + 1)`` of the rows.

    Returns at most ``counters`` rows of ``digest``, ``group_size`` and ``winner`` (the smallest
    ranking key). Merged Misra-Gries summaries have no false negatives regardless of partitioning,
    and an exact count removes the false positives.
    """
    if counters < 1:
        raise ValueError(f"counters must be positive, got {counters}")
    summaries_df = map_batches(
        digests_df.select("digest"),
        lambda batches: misra_gries(batches, counters).to_batches(),
        "digest binary, count long",
    )
    merged_df = summaries_df.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates_df = merged_df.orderBy(desc("count"), "digest").limit(counters)
    return materialize(
        digests_df.join(broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.min("claim").alias("winner"))
        .filter(col("group_size") > max(1, digests_df.count() // (counters + 1)))
    )


def misra_gries(batches: Batches, counters: int) -> pa.Table:
    """Build a Misra-Gries summary of at most ``counters`` digests.

    For ``n`` rows, each ``count`` underestimates the true count by at most ``n / (counters + 1)``.
    """
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        grouped = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")])
        counts = totals["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], counts], schema=summary.schema).filter(
            counts > 0
        )
    return summary


def _text_digest() -> Column:
    normalized = text()
    for character in _WHITE_SPACE:
        normalized = replace(normalized, lit(character))
    return unhex(sha2(normalized, 256)).alias("digest")


def _ranking_key() -> Column:
    """Build the sort key that ranks duplicates. The row with the smallest key is kept."""
    neg_length = -length(text())
    id_is_null = col("doc_id").isNull()
    sort_key = struct(
        neg_length.alias("shortness"), id_is_null.alias("anonymous"), doc_id()
    )
    return sort_key.alias("claim")


def _is_known_duplicate() -> Column:
    """Check whether the group's ``winner`` outranks this row. False if ``winner`` is null."""
    return coalesce(col("winner") < col("claim"), lit(False))
