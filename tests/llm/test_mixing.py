"""Tests for source mixing against a reference water-filling implementation using exact fractions."""

from collections import Counter
from fractions import Fraction

import pytest

from cellmeter.llm import mixing, queries
from tests.compare import to_records, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    row_counts,
    read_columns,
)

WEIGHT_SCHEMA = "source string, weight double"


def expected_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    targets, budget, uncapped = {}, Fraction(sum(sizes.values())), set(sizes)
    while uncapped:
        scale = budget / sum(weights[source] for source in uncapped)
        capped = {
            source
            for source in uncapped
            if weights[source] * scale > max_epochs * sizes[source]
        }
        if not capped:
            return targets | {source: weights[source] * scale for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in capped}
        budget -= sum(targets[source] for source in capped)
        uncapped -= capped
    return targets


def test_source_mix_meets_targets(spark, sample_dir):
    docs = read_columns(sample_dir, "documents", "doc_id", "text", "source")
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in docs
    }
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, _, source in docs:
        sizes[source] += word_counts[doc_id]
    targets = expected_targets(
        sizes, {source: 1 + index % 3 for index, source in enumerate(sorted(sizes))}
    )

    actual = to_records(queries.source_mix(spark, sample_dir))
    assert Counter((row["doc_id"], row["size"]) for row in actual) == Counter(
        word_counts.items()
    )
    for row in actual:
        source = row["source"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert row["copies"] - targets[source] // sizes[source] in (0, 1)
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        sampled_sizes[source] += row["taken"]
    assert sampled_sizes == pytest.approx(
        {name: float(size) for name, size in targets.items()}, rel=0.02
    )


def test_excess_is_redistributed_until_no_source_exceeds_cap(table):
    sizes = {"tiny": 10, "small": 100, None: 400, "large": 490}
    weights = {"tiny": 10, "small": 4, None: 1, "large": 2}
    docs = [(n, source, 1) for source, size in sizes.items() for n in range(size)]
    sizes_df = table("doc_id long, source string, size long", docs)
    allocated_df = mixing.allocate_copies(
        sizes_df, mixing.plan_mix(sizes_df, table(WEIGHT_SCHEMA, list(weights.items())))
    )
    expected = expected_targets(sizes, weights)
    assert (expected["tiny"], expected["small"]) == (30, 300)
    for source, target, copies in rows(
        allocated_df.groupBy("row.source", "target").sum("copies")
    ):
        assert (target, copies) == (
            pytest.approx(expected[source]),
            round(expected[source]),
        )


def test_short_documents_fill_budget_when_long_document_does_not_fit(table):
    sizes = [100_000] * 20 + [7] * 200
    docs = [
        (1000 * s + n, str(s), size) for s in range(8) for n, size in enumerate(sizes)
    ]
    sizes_df = table("doc_id long, source string, size long", docs)
    plan = mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, (1,)), share=1000 / sum(sizes)
    )
    totals_df = (
        mixing.allocate_copies(sizes_df, plan)
        .filter("copies = 1")
        .groupBy("row.source")
        .sum("row.size")
    )
    assert [word_count for _, word_count in rows(totals_df)] == [1001] * 8


def test_sampling_depends_on_seed_not_partitioning(table):
    docs = [(n, "some words", "ab"[n % 2], "ab"[n % 2]) for n in range(100)]
    weights_df = table(WEIGHT_SCHEMA, [("a", 1.0), ("b", None), ("absent", 5.0)])

    def sample_ids(files: int, seed: int) -> Counter:
        return row_counts(
            mixing.mix(table(DOCUMENT_SCHEMA, docs, files), weights_df, 0.2, seed=seed),
            "doc_id",
        )

    baseline = sample_ids(files=1, seed=0)
    assert len(baseline) == 20 and all(doc_id % 2 == 0 for (doc_id,) in baseline)
    assert baseline == sample_ids(files=3, seed=0) != sample_ids(files=1, seed=1)


def test_edge_case_rows_are_upsampled_unchanged_when_all_sources_are_capped(odd_docs):
    weights_df = mixing.assign_cyclic_weights(odd_docs, (1, 2, 3))
    assert dict(rows(weights_df)) == {"": 1, "Z": 2, "a": 3, "b": 1, "é": 2, None: 3}
    mixed_df = mixing.mix(odd_docs, weights_df, share=5, max_epochs=2)
    assert mixed_df.schema == odd_docs.schema
    eligible_rows = [row for row in EDGE_CASE_DOCUMENTS if row[3]]
    assert row_counts(mixed_df, "doc_id", "text", "lang", "source") == Counter(
        eligible_rows * 2
    )


def test_empty_input(no_docs):
    assert mixing.mix(no_docs, mixing.assign_cyclic_weights(no_docs, (1,))).isEmpty()
