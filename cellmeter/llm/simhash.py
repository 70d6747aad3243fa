"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

A pivot table stores the Hamming distances from a set of fingerprints to reference fingerprints
(pivots). By the triangle inequality, the largest difference between two fingerprints' pivot
distances is a lower bound on their distance, which prunes nearly every pair. The remaining
candidate pairs are verified exactly.

A single table for the whole corpus would not fit in one task, so fingerprints are bucketed into
many tables of bounded size, such that every near-duplicate pair shares at least one table.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cellmeter.llm.components import find_connected_components, find_local_components
from cellmeter.llm.documents import doc_key, text, row_struct, exclude_by_doc_key
from cellmeter.llm.lookup import salted_join
from cellmeter.llm.tasks import Batches, map_batches, map_groups
from cellmeter.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    pivots: int = 32,
    table_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id``
    is the minimum id in the connected component. The search is exact; ``pivots`` and
    ``table_rows`` only affect performance. Fingerprints are deduplicated before the search, so
    exact duplicates add no work to it.

    Null and blank texts have fingerprint 0 and are matched normally. Texts are never truncated.
    Rows that share an id form one graph node, and all of them are returned. A row with a null id
    adds no edges: it takes the component of its fingerprint, or null if there is none. Other
    columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or pivots < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            "shingle_words and pivots must be positive, and max_distance 0 to 63"
        )
    if table_rows < 2**max_distance:
        raise ValueError(
            f"table_rows must be at least {2**max_distance} at this distance"
        )

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                compute_simhash(value.as_py(), shingle_words) for value in batch["text"]
            ]
            yield batch.set_column(1, "fingerprint", pa.array(fingerprints, pa.int64()))

    texts = docs.select(doc_key(), text().cast("binary").alias("text"))
    schema = "doc_key struct<doc_id: long, text_hash: long>, fingerprint long"
    fingerprinted = materialize(map_batches(texts, add_fingerprints, schema))
    nodes = materialize(
        fingerprinted.groupBy("fingerprint")
        .agg(F.min("doc_key.doc_id").alias("node"))
        .dropna()
    )
    roots = find_connected_components(
        find_spanning_edges(nodes, max_distance, pivots, table_rows)
    )
    component_id = coalesce("root", "node").alias("component_id")
    components = nodes.join(roots, "node", "left").select("fingerprint", component_id)
    labelled = salted_join(
        fingerprinted, components, "fingerprint", spread_by="doc_key", how="left"
    )
    return labelled.select("doc_key.doc_id", "doc_key", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each component, with all columns unchanged.

    If several rows share that id, only one is kept. All rows with a null component are kept.
    """
    labelled = find_near_duplicates(docs, shingle_words, max_distance).dropna(
        subset="component_id"
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    labelled = materialize(
        labelled.select("doc_id", "doc_key", is_canonical.alias("leads"))
    )
    canonical_by_id = labelled.filter("leads").groupBy("doc_id")
    duplicate_ids = materialize(
        canonical_by_id.agg(
            F.min("doc_key").alias("doc_key"), count("*").alias("n")
        ).filter("n > 1")
    )
    tied_rows = labelled.join(duplicate_ids, "doc_id", "left_semi")
    unique_docs = exclude_by_doc_key(
        docs, labelled.filter(~col("leads")).unionByName(tied_rows)
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    min_key_docs = docs.select(row_struct(), doc_key()).join(
        duplicate_ids, "doc_key", "left_semi"
    )
    return unique_docs.union(min_key_docs.dropDuplicates(["doc_key"]).select("row.*"))


def compute_simhash(content: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of a text's word shingle hashes as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = content.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, 0xFFFF), ">u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, pivots: int, table_rows: int
) -> DataFrame:
    """Return edges (``left``, ``right``) that span all nodes with near-duplicate fingerprints.

    Each pivot table emits at most one edge per row, regardless of how many of its pairs match.
    """
    pivot_fingerprints = np.random.default_rng(0).integers(
        0, 1 << FINGERPRINT_BITS, pivots, dtype=np.uint64
    )

    def build_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids = table["node"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        roots = np.arange(len(ids))
        for left, right in find_candidate_pairs(
            fingerprints, pivot_fingerprints, max_distance
        ):
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = find_local_components(
                len(ids), roots[left[is_match]], roots[right[is_match]]
            )[roots]
        is_non_root = ids != ids[roots]
        return pa.table({"left": ids[is_non_root], "right": ids[roots[is_non_root]]})

    bucketed, row_count = _assign_lsh_buckets(nodes, max_distance + 1, table_rows)
    num_tables = max(1, ceil(row_count / table_rows))
    assignments = bucketed.select(
        "node", "fingerprint", pmod("cell", lit(num_tables)).alias("table")
    )
    return map_groups(
        assignments, ["table"], num_tables, build_edges, "left long, right long"
    )


def find_candidate_pairs(
    fingerprints: np.ndarray, pivot_fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs whose distances to every pivot differ by at most ``max_distance``.

    For each pivot and distance, a bitmap marks the rows within range of that distance. A row's
    candidates are the intersection of its bitmaps, so pruned pairs are never generated.
    """
    pivot_table = np.bitwise_count(pivot_fingerprints[:, None] ^ fingerprints).astype(
        np.int8
    )
    distances = np.arange(FINGERPRINT_BITS + 1, dtype=np.int8)[:, None]
    bitmaps = [
        np.packbits(abs(column - distances) <= max_distance, axis=1)
        for column in pivot_table
    ]
    for start in range(0, len(fingerprints), 1024):
        chunk_distances = pivot_table[:, start : start + 1024]
        candidates = reduce(
            np.bitwise_and,
            (bitmap[dist] for bitmap, dist in zip(bitmaps, chunk_distances)),
        )
        left, right = np.divmod(
            np.flatnonzero(np.unpackbits(candidates).view(bool)),
            8 * candidates.shape[1],
        )
        left += start
        yield left[left < right], right[left < right]


def _assign_lsh_buckets(
    nodes: DataFrame, num_bands: int, max_rows: int
) -> tuple[DataFrame, int]:
    """Replicate nodes into LSH buckets (``cell``) of at most ``max_rows`` rows.

    With more bands than differing bits, near-duplicate fingerprints match on at least one full
    band and share that band's bucket. Oversized buckets are split recursively on the bits that
    still vary within them. Returns the bucketed rows and their count.
    """
    pending = nodes.withColumn("cell", lit(0))
    masks = lit(
        [
            _to_signed_int64(
                sum(1 << bit for bit in range(band, FINGERPRINT_BITS, num_bands))
            )
            for band in range(num_bands)
        ]
    )
    finalized = []
    row_count = num_bands * nodes.count()
    while True:
        bucket_id = xxhash64("cell", "mask", col("fingerprint").bitwiseAND(col("mask")))
        bucketed = pending.withColumn("mask", explode(masks))
        bucketed = bucketed.select("node", "fingerprint", bucket_id.alias("cell"))
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_buckets = materialize(
            bucketed.groupBy("cell")
            .agg(count("*").alias("rows"), varying_bits.alias("varying"))
            .filter(col("rows") > max_rows)
            .select(
                "cell",
                "rows",
                _build_band_masks(col("varying"), num_bands).alias("masks"),
            )
        )
        oversized_row_count = oversized_buckets.agg(F.sum("rows")).first()[0]
        if not oversized_row_count:
            return reduce(DataFrame.unionByName, finalized, bucketed), row_count
        finalized.append(bucketed.join(oversized_buckets, "cell", "left_anti"))
        pending = materialize(bucketed.join(oversized_buckets, "cell"))
        masks = col("masks")
        row_count += (num_bands - 1) * oversized_row_count


def _build_band_masks(bits: Column, num_bands: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_bands`` masks."""
    all_bits = lit([_to_signed_int64(1 << bit) for bit in range(FINGERPRINT_BITS)])
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(band: int) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % num_bands == band)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(num_bands)))


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
