"""Tests that exact deduplication does not depend on which digests are treated as heavy hitters."""

from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from cellmeter.llm import documents, exact_dedup, queries
from tests.compare import assert_same, query_duckdb, rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, row_counts


def test_matches_reference_sql(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents")
    expected = query_duckdb(sample_dir, queries.EXACT_COPIES_SQL, documents=docs)
    assert_same(queries.exact_copies(spark, sample_dir), expected)


@pytest.mark.parametrize("counters", [1, 4, 4096])
def test_deduplicates_edge_cases_and_heavy_hitter(table, counters):
    hot_rows = [(100 + n, "hot " + " " * (n % 3) + "text", "en", "a") for n in range(9)]
    data = [
        *EDGE_CASE_DOCUMENTS,
        *hot_rows,
        hot_rows[2],
        (None, hot_rows[2][1], None, None),
    ]
    groups = {}
    expected = Counter()
    expected_deduped = Counter()
    for doc_id, text, *_ in data:
        digest = sha256(b"".join((text or "").encode().split())).digest()
        groups.setdefault(digest, []).append(
            (-len(text or ""), doc_id is None, doc_id, text)
        )
    for digest, members in groups.items():
        members.sort()
        expected_deduped[members[0][2:]] += 1
        for rank, (_, _, doc_id, _) in enumerate(members):
            expected[doc_id, members[0][2], len(members), rank == 0, digest] += 1

    docs = table(DOCUMENT_SCHEMA, data, files=3)
    assert Counter(rows(exact_dedup.find_exact_duplicates(docs, counters))) == expected
    deduped_df = exact_dedup.drop_exact_duplicates(docs, counters)
    assert deduped_df.schema == docs.schema
    assert row_counts(deduped_df, "doc_id", "text") == expected_deduped


def test_broadcast_path_keeps_one_identical_row_across_partitions(table):
    data = [(n, f"text {n}", "en", "a") for n in range(200)] + [
        (None, None, None, None)
    ] * 100
    result_df = exact_dedup.find_exact_duplicates(
        table(DOCUMENT_SCHEMA, data, files=4).repartition(4)
    )
    result_rows = rows(result_df.select("doc_id", "kept", spark_partition_id()))
    assert Counter(is_kept for doc_id, is_kept, _ in result_rows if doc_id is None) == {
        True: 1,
        False: 99,
    }
    assert (
        max(
            Counter(
                partition_id
                for doc_id, _, partition_id in result_rows
                if doc_id is None
            ).values()
        )
        < 100
    )


def test_misra_gries_respects_size_and_error_bounds():
    rng = Random(0)
    stream = [b"%d" % int(rng.paretovariate(0.5)) for _ in range(5000)]
    batches = pa.table({"digest": stream}).to_batches(70)
    summary = dict(rows(exact_dedup.misra_gries(batches, 9)))
    assert len(summary) <= 9
    for digest, count in Counter(stream).items():
        assert count - len(stream) / 10 <= summary.get(digest, 0) <= count


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digest = (
        when(col("id") % 3 == 1, -1).otherwise(col("id")).cast("string").cast("binary")
    )
    digests = spark.range(3000, numPartitions=7).select(
        digest.alias("digest"), expr("id claim")
    )
    assert rows(exact_dedup.find_heavy_hitters(digests, 500)) == [(b"-1", 1000, 1)]


def test_excludes_same_rows_when_keys_exceed_broadcast_limit(odd_docs, monkeypatch):
    monkeypatch.setattr(documents, "_MOST_BROADCAST_KEYS", 0)
    excluded_keys = odd_docs.filter("lang = 'en' OR text IS NULL").select(
        documents.doc_key()
    )
    assert row_counts(
        documents.exclude_by_doc_key(odd_docs, excluded_keys), "doc_id"
    ) == Counter(zip([5, 6, 7, 8, 9, 9]))


def test_empty_input_returns_no_rows(no_docs):
    assert exact_dedup.find_exact_duplicates(no_docs).isEmpty()
