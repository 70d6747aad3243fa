"""Skew-resistant lag: pair consecutive rows without sorting all of a key's rows in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnull, lag, lead, lit, struct, when


def find_consecutive_pairs(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    blocks: Sequence[Column],
    keep: Callable[[Column, Column], Column],
) -> DataFrame:
    """Find the pairs of consecutive rows per key that satisfy ``keep(previous, current)``.

    Returns the key and two structs of ``order_cols``, ``previous`` and ``current``.

    ``blocks`` are expressions over ``order_cols`` that partition a key's rows into nested buckets,
    from finest to coarsest. Rows are paired within the finest buckets first. Only the first and
    last rows of a bucket advance to the next level, and finally to a pass over the whole key. Even
    a hot key therefore sends at most two rows per coarsest bucket to that final task.
    """
    previous = col("previous")
    current = struct(*order_cols)
    is_boundary = col("on_edge")
    is_match = keep(previous, current)
    null_previous = when(lit(False), current).alias("previous")
    df = df.select(key, *order_cols, null_previous, lit(True).alias("on_edge"))
    for block in [*blocks, lit(0)]:
        # Resolved pairs stay partitioned by their finest bucket, separate from the boundary rows.
        bucket = when(is_boundary, block).otherwise(blocks[0])
        window = Window.partitionBy(key, is_boundary, bucket).orderBy(*order_cols)
        adjacent_cols = {
            "before": lag(current).over(window),
            "after": lead(lit(0)).over(window),
        }
        df = (
            df.withColumns(adjacent_cols)
            .withColumn("previous", coalesce(previous, "before"))
            .withColumn("on_edge", is_boundary & (isnull("before") | isnull("after")))
            .filter(is_boundary | is_match)
        )
    return df.filter(is_match).select(key, previous, current.alias("current"))
