"""Tests for language identification: held-out accuracy and each evidence type on synthetic pages."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from cellmeter.llm import documents, language, queries
from tests.compare import rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    row_counts,
    generate_text,
    read_columns,
)

# A word that is equally frequent in all the synthetic languages.
SHARED_WORD = "taxi"


@pytest.fixture(scope="module")
def model(table) -> language.LanguageIdModel:
    examples = [
        (
            doc_id,
            f"{generate_text(doc_id, 60, lang).encode()[:300].decode(errors='ignore')} {SHARED_WORD}",
            lang,
        )
        for doc_id, lang in enumerate(["en", "de", "fr"] * 30)
    ]
    return language.train(table(DOCUMENT_SCHEMA, examples))


def test_held_out_accuracy(spark, large_dir):
    docs = queries.read_documents(spark, large_dir)
    trained_model = language.train(docs.filter("doc_id % 2 = 0"), rows_per_language=200)
    evidence = language.extract_document_evidence(
        docs.filter("doc_id % 2 = 1"), col("lang")
    )
    predictions = rows(language.detect_languages(evidence, trained_model))
    assert sum(
        label == lang and accepted for label, lang, _, accepted in predictions
    ) > 0.98 * len(predictions)


def test_returns_one_row_per_document_and_page(spark, small_dir):
    docs = [
        (doc_id, None) for (doc_id,) in read_columns(small_dir, "documents", "doc_id")
    ]
    pages = [
        (None, page_id) for (page_id,) in read_columns(small_dir, "pages", "page_id")
    ]
    assert row_counts(
        queries.languages(spark, small_dir), "doc_id", "page_id"
    ) == Counter(docs + pages)


def test_falls_back_to_metadata_only_when_text_is_ambiguous(table, model):
    host_pages = [
        (None, f"http://www.{lang}-site.com/", generate_text(seed, lang=lang))
        for seed, lang in enumerate(["en", "de", "fr"] * 10)
    ]
    cases = [
        (
            "markup de",
            "http://a.com/",
            f'<HTML class="x" LANG="de-AT"><p>{SHARED_WORD}</p>',
        ),
        ("suffix fr", "http://a.fr/", SHARED_WORD),
        ("host en", "http://www.en-site.com/", SHARED_WORD),
        ("domain de", "http://new.de-site.com/", SHARED_WORD),
        (
            "text fr",
            "http://www.en-site.com/",
            f"<html lang=en>{generate_text(0, lang='fr')}",
        ),
        (
            "script en",
            None,
            f"<script>{generate_text(0, 500, 'de')}</script>{generate_text(0)}",
        ),
        ("nothing", "http://b.com/", f'<html lang="xx">{SHARED_WORD}'),
        (
            "foreign",
            "http://www.en-site.com/",
            "<html lang=en>" + "съешь ещё этих булок " * 5,
        ),
        ("null", None, None),
    ]
    pages = table("name string, url string, html string", host_pages + cases)
    predictions = rows(
        language.detect_languages(
            language.extract_page_evidence(pages, col("name")), model
        )
    )
    accepted = {
        name: lang for name, lang, _, is_accepted in predictions if name and is_accepted
    }
    assert accepted == {name: name[-2:] for name, *_ in cases if " " in name}
    assert {lang for name, lang, *_ in predictions if name in ("foreign", "null")} == {
        "und"
    }


def test_filter_keeps_edge_case_rows_in_target_languages(odd_docs, model):
    filtered_df = language.filter_by_language(odd_docs, model, ["en", "de"])
    assert filtered_df.schema == odd_docs.schema
    assert row_counts(filtered_df, "doc_id") == Counter(zip([1, 1, 2, 6, None]))


def test_train_ignores_missing_labels_and_enforces_language_limit(odd_docs):
    assert language.train(odd_docs).languages == sorted(
        {row[2] for row in EDGE_CASE_DOCUMENTS if row[2]}
    )
    with pytest.raises(ValueError, match="more than 2"):
        language.train(odd_docs, most_languages=2)


def test_sample_per_group_caps_large_groups_and_keeps_small_ones(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 7, NULL, 'hot') AS lang"
    )
    sample = documents.sample_per_group(docs, col("lang"), 50, seed=0)
    assert row_counts(sample, "lang") == {("hot",): 50, (None,): 7}


def test_empty_input_returns_no_rows(no_docs):
    assert language.filter_by_language(no_docs, language.train(no_docs)).isEmpty()
