"""Salted lookup joins for tables with skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cellmeter.sources.scratch import materialize


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
    part_rows: int = 1024,
    most_hot_keys: int = 10_000,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup``, which must have one row per ``join_key``.

    Rows with a hot key are salted into buckets of about ``part_rows`` rows by hashing ``spread_by``,
    and the lookup row is replicated to each bucket. Only hashes of the ``most_hot_keys`` most
    frequent keys are broadcast; any key beyond that limit has at most ``1 / most_hot_keys`` of the
    rows. The salt is deterministic per row, so a retried task partitions its rows the same way.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Allow more salt buckets than partitions so that hashing distributes them evenly.
    required_salts = least(ceil(col("count") / part_rows), lit(4 * num_partitions))
    hot_keys = materialize(
        df.groupBy(xxhash64(join_key).alias("key_hash"))
        .count()
        .filter(col("count") > part_rows)
        .orderBy(desc("count"))
        .limit(most_hot_keys)
        .select("key_hash", required_salts.alias("parts"))
    )

    def add_salt_count(side: DataFrame) -> DataFrame:
        hashed = side.withColumn("key_hash", xxhash64(join_key))
        return hashed.join(broadcast(hot_keys), "key_hash", "left").drop("key_hash")

    num_salts = coalesce("parts", lit(1))
    salted = add_salt_count(df).withColumn("salt", pmod(xxhash64(spread_by), num_salts))
    replicated = add_salt_count(lookup).withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Materializing gives Spark the lookup's size, so it can broadcast a small one and skip the shuffle.
    return salted.join(
        materialize(replicated.drop("parts")), [join_key, "salt"], how
    ).drop("parts", "salt")
