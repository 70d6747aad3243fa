"""Read and write a tokenized corpus compressed in patched frame-of-reference (PFOR) blocks.

A token folder contains two tables. ``segments`` has one file per shard (a range of document ids).
Each row holds consecutive whole documents: their ids and lengths, their tokens as ``pfor`` blocks,
and the block offsets. ``shards`` stores each shard's global token offset and is written last.
Parquet serves only as an uncompressed container: it lets Spark commit the files safely on any file
system, split them across readers and skip segments by id.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from cellmeter.llm import pfor
from cellmeter.llm.arrays import lengths_to_offsets, serialize_token_ids, chunk_by_size
from cellmeter.llm.documents import doc_id, text
from cellmeter.llm.tasks import Batches, map_batches
from cellmeter.llm.tokenizing import Vocabulary

_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int32()),
        "block_starts": pa.list_(pa.int32()),
        "blocks": pa.binary(),
    }
)
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    percentile: float = 90,
    segment_tokens: int = 1 << 16,
) -> None:
    """Tokenize ``docs`` and write the token ids to a new token folder, sorted by ``doc_id``.

    Each block's bit width fits ``percentile`` percent of its token ids. A null or empty text
    encodes to just the end-of-document token, and a text longer than ``segment_tokens`` gets its
    own segment. Null ids sort last, ties are broken by text hash, and duplicate rows are kept.
    Other columns are ignored, and empty input produces a folder that reads back as empty.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, got {percentile}"
        )

    def encode_segments(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch, token_ids, offsets in vocabulary.encode(batches):
            segments = []
            lengths = np.diff(offsets).astype(np.int32)
            for start, end in chunk_by_size(lengths, segment_tokens):
                blocks, block_starts = pfor.encode(
                    token_ids[offsets[start] : offsets[end]], percentile
                )
                doc_ids = batch["doc_id"][start:end]
                segments.append(
                    {
                        "shard": shard,
                        "start_in_shard": tokens_written + offsets[start],
                        "n_tokens": offsets[end] - offsets[start],
                        "first_id": pc.min(doc_ids).as_py(),
                        "last_id": pc.max(doc_ids).as_py(),
                        "doc_ids": doc_ids.to_pylist(),
                        "doc_lengths": lengths[start:end],
                        "block_starts": block_starts.astype(np.int32),
                        "blocks": blocks.tobytes(),
                    }
                )
            tokens_written += len(token_ids)
            yield pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)

    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    texts = docs.select(doc_id(), text()).withColumn("text_hash", xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    segments = map_batches(
        sorted_texts, encode_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    segments.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{folder}/segments")

    shards = (
        _read_segments(docs.sparkSession, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
    )
    shard_start = F.sum("n").over(Window.orderBy("shard")) - col("n")
    shards.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_tokens(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document in a token folder.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers. If ``between`` gives an inclusive ``doc_id`` range, only the blocks of those
    documents are decoded.
    """

    def decode_segments(batches: Batches) -> Batches:
        for batch in batches:
            for segment in batch.to_struct_array():
                doc_ids = segment["doc_ids"].values
                start, end = 0, len(doc_ids)
                if between:
                    non_null_ids = doc_ids.drop_null().to_numpy()
                    start = (non_null_ids < between[0]).sum()
                    end = (non_null_ids <= between[1]).sum()
                if start >= end:
                    continue
                offsets = lengths_to_offsets(segment["doc_lengths"].values.to_numpy())[
                    start : end + 1
                ]
                blocks = np.frombuffer(segment["blocks"].as_buffer(), np.uint8)
                block_starts = segment["block_starts"].values.to_numpy()
                token_ids = pfor.decode_range(
                    blocks, block_starts, offsets[0], offsets[-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "start": segment["start"].as_py() + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": serialize_token_ids(token_ids, offsets - offsets[0]),
                    }
                )

    segments = _read_segments(spark, folder)
    if between:
        segments = segments.where(
            (col("last_id") >= between[0]) & (col("first_id") <= between[1])
        )
    # Small enough to broadcast: one row per shuffle partition of the job that wrote the folder.
    shards = spark.read.schema("shard int, shard_start long").parquet(
        f"{folder}/shards"
    )
    with_offsets = segments.join(broadcast(shards), "shard")
    with_offsets = with_offsets.withColumn(
        "start", col("shard_start") + col("start_in_shard")
    )
    return map_batches(
        with_offsets,
        decode_segments,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{folder}/segments"
    )
