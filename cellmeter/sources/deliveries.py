"""Split a recorded table into replay batches (deliveries) ordered by arrival time."""

import re
from math import ceil, inf
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_micros

from cellmeter.sources.dataset import Dataset
from cellmeter.sources.scratch import scratch_folder
from cellmeter.tables import Table

# Keep row groups small: decoding is slow, and a row group cannot be split across tasks.
_ROW_GROUP_BYTES = 8 << 20


def split_by_arrival(
    dataset: Dataset, table: Table, arrival_col: str, min_batches: int, batch_bytes: int
) -> list[DataFrame]:
    """Return one stream per batch: at least ``min_batches``, more if ``batch_bytes`` requires it.

    Files with non-overlapping time ranges are streamed in place. If there are too few files or
    they overlap, the table is copied in a single pass and partitioned into equal time ranges.
    """
    df = dataset.read(table)
    arrival_us = unix_micros(arrival_col)
    # Safe to collect: one row per file is no more than Spark already holds to plan the scan.
    files = (
        df.groupBy("_metadata.file_path", "_metadata.file_size")
        .agg(F.min(arrival_us).alias("first"), F.max(arrival_us).alias("last"))
        .collect()
    )
    if not files:
        return [dataset.stream(table)]
    total_bytes = sum(file.file_size for file in files)
    num_batches = max(min_batches, ceil(total_bytes / batch_bytes))
    groups = _group_consecutive_files(files, total_bytes / num_batches)
    max_group_bytes = max(sum(file.file_size for file in group) for group in groups)
    if len(groups) >= min_batches and max_group_bytes <= 2 * batch_bytes:
        path_groups = [[unquote(file.file_path) for file in group] for group in groups]
        return [
            dataset.spread(table, _read_stream(dataset.spark, table, paths))
            for paths in path_groups
        ]

    start_us = min(file.first for file in files)
    end_us = max(file.last for file in files)
    batch_index = floor(
        (arrival_us - start_us) / ((end_us - start_us) // num_batches + 1)
    )
    staging_dir = f"{scratch_folder(dataset.spark, 'inbox')}/{table.name}"
    writer = dataset.spread(table, df).withColumn("delivery", batch_index).write
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        "delivery"
    ).parquet(staging_dir)
    return [
        _read_stream(dataset.spark, table, [f"{staging_dir}/delivery={i}"])
        for i in range(num_batches)
    ]


def _group_consecutive_files(files: list[Row], target_bytes: float) -> list[list[Row]]:
    """Group files to roughly ``target_bytes``, splitting only where time ranges do not overlap."""
    groups = []
    group_bytes = inf
    max_arrival_us = -inf
    for file in sorted(files, key=lambda file: (file.first, file.last)):
        if file.first >= max_arrival_us and group_bytes + file.file_size > target_bytes:
            groups.append([])
            group_bytes = 0
        groups[-1].append(file)
        group_bytes = group_bytes + file.file_size
        max_arrival_us = max(max_arrival_us, file.last)
    return groups


def _read_stream(spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
    """Stream files or directories, with ``maxFileAge`` raised so Spark does not skip old files."""
    base_dir = commonprefix(paths).rpartition("/")[0]
    escaped_paths = (
        re.sub(r"[\\,{}\[\]*?]", r"\\\g<0>", path[len(base_dir) + 1 :])
        for path in paths
    )
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    return reader.parquet(f"{base_dir}/{{{','.join(escaped_paths)}}}")
