"""Shared helpers for document DataFrames with ``doc_id``, ``text`` and optional extra columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cellmeter.sources.scratch import materialize

# Broadcasting this many document keys takes roughly 100 MB.
_MOST_BROADCAST_KEYS = 1_000_000


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def doc_key() -> Column:
    """Build a composite key shared only by duplicate rows, even if ids are null or reused."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("doc_key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def exclude_by_doc_key(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_key`` is not in ``excluded_df``.

    Counts the keys and broadcasts them if there are at most a million, to avoid shuffling text.
    """
    keys_df = materialize(excluded_df.select("doc_key").distinct())
    if keys_df.count() <= _MOST_BROADCAST_KEYS:
        keys_df = broadcast(keys_df)
    return (
        docs_df.select(row_struct(), doc_key())
        .join(keys_df, "doc_key", "left_anti")
        .select("row.*")
    )


def random_sample(rows: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` rows using a seeded hash of ``doc_id``.

    A map-side filter first reduces the input to about twice that many rows.
    """
    return (
        rows.filter(_hash_uniform(seed) * rows.count() < 2 * max_rows)
        .orderBy(_hash_uniform(seed))
        .limit(max_rows)
    )


def sample_per_group(
    rows: DataFrame, group_col: Column, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows per group, prefiltering to avoid sorting entire groups."""
    group_key = struct(group_col.alias("name"))
    hashed_df = rows.select(
        row_struct(), group_key.alias("group"), _hash_uniform(seed).alias("draw")
    )
    group_counts_df = materialize(hashed_df.groupBy("group").count())
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("draw"))
    return (
        hashed_df.join(group_counts_df, "group")
        .filter(col("draw") * col("count") < 2 * max_rows)
        .withColumn("place", row_number)
        .filter(col("place") <= max_rows)
        .select("row.*")
    )


def _hash_uniform(seed: int) -> Column:
    """Hash the seed and ``doc_id`` to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), doc_id()), 11) / float(1 << 53)
