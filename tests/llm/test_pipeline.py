"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from cellmeter.sources.scratch import materialize
from tests.compare import rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, generate_text


def count_ids_by_stage(spark, docs_df) -> dict[str, Counter]:
    """Count rows per doc_id in each stage's output. For the packing stage, count only first pieces."""
    id_counts, columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""))
        doc_level_df = (
            docs_df.filter("piece = 0") if "piece" in docs_df.columns else docs_df
        )
        id_counts[name] = Counter(
            doc_id for (doc_id,) in rows(doc_level_df.select("doc_id"))
        )
    return id_counts


def test_every_stage_takes_effect_and_retains_clean_documents(spark, table):
    clean_docs = [
        (n, generate_text(n, 1000), "en", "ab"[n % 2]) for n in range(100, 130)
    ]
    text = clean_docs[0][1]
    injected_docs = [
        (1, "съешь же ещё этих мягких булок", None, "a"),
        (2, text, "en", "a"),
        (3, f"{text} theanding", "en", "b"),
    ]
    id_counts = count_ids_by_stage(
        spark, table(DOCUMENT_SCHEMA, clean_docs + injected_docs)
    )
    assert id_counts["language_id"] == Counter([2, 3, *range(100, 130)])
    assert id_counts["exact_dedup"] == Counter([2, 3, *range(101, 130)])
    assert id_counts["simhash_near_dedup"] == Counter([2, *range(101, 130)])
    assert Counter(doc_id % 2 for doc_id in id_counts["source_mixing"].elements()) == {
        0: 10,
        1: 20,
    }
    assert id_counts["best_fit_packing"] == id_counts["source_mixing"]


def test_edge_case_rows(spark, odd_docs):
    id_counts = count_ids_by_stage(spark, odd_docs)
    assert id_counts["language_id"].keys() >= {1, 2, 6, 9, None}
    assert id_counts["language_id"].keys() <= {
        row[0] for row in EDGE_CASE_DOCUMENTS
    } - {3, 4, 5}
    assert id_counts["exact_dedup"] == id_counts["language_id"] - Counter([1, 2])
    assert set(id_counts["simhash_near_dedup"].values()) == {1}
    assert id_counts["best_fit_packing"] == id_counts["source_mixing"] != Counter()


def test_empty_input(spark, no_docs):
    assert not any(count_ids_by_stage(spark, no_docs).values())


def test_end_to_end_run_fills_sequences_to_near_capacity(spark, small_dir):
    packed_df = corpus_pipeline.run(spark, small_dir)
    lengths = [
        length for _, length in rows(packed_df.groupBy("sequence_id").sum("length"))
    ]
    assert max(lengths) <= 4096 and sum(lengths) / len(lengths) == pytest.approx(
        4096, rel=0.05
    )
