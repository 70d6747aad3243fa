"""Tests for toxicity scoring against held-out labels. The insults used here are synthetic."""

from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellmeter.llm import queries, toxicity
from cellmeter.llm.boosting import CalibratedTrees, fit_isotonic
from cellmeter.llm.toxic_features import FEATURES, extract_features
from tests.compare import assert_same, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    read_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_precision_and_recall(spark, large_dir):
    labels = dict(read_columns(large_dir, "labels", "doc_id", "toxic"))
    actual = rows(queries.toxicity_scores(spark, large_dir))
    assert sorted(row[:1] for row in actual) == sorted(
        read_columns(large_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in actual:
        assert (
            0 <= score <= 1
            and predicted == (score >= 0.5)
            and held_out == is_held_out(doc_id)
        )
    held_out_pairs = [
        (labels[row[0]], row[3]) for row in actual if row[1] and row[0] in labels
    ]
    true_positives = held_out_pairs.count((1, 1))
    assert true_positives / (true_positives + held_out_pairs.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + held_out_pairs.count((0, 1))) >= 0.95
    # Some low-quality texts are labelled toxic but have no toxic terms left, so check recall on intact texts.
    quality = dict(read_columns(large_dir, "labels", "doc_id", "quality"))
    intact_predictions = [
        row[3] for row in actual if row[1] and labels.get(row[0]) and quality[row[0]]
    ]
    assert np.mean(intact_predictions) >= 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    labels = read_columns(small_dir, "labels", "doc_id", "toxic")
    flipped = [
        {"doc_id": doc_id, "toxic": toxic ^ is_held_out(doc_id)}
        for doc_id, toxic in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    assert_same(
        *(
            queries.toxicity_scores(spark, str(data_dir))
            for data_dir in (small_dir, tmp_path)
        )
    )


def test_detects_obfuscated_insults_including_at_end_of_long_text(table):
    examples = [
        (100 + n, generate_text(n, 5 + n) + " you blorgo" * (n % 4 == 0))
        for n in range(200)
    ]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(200)]
    edge_case_labels = [
        (100, 0),
        (None, 1),
        (1, None),
        (3, 0),
        (4, 0),
        (4, 0),
        (9999, 1),
    ]
    model = toxicity.train(
        table(DOCUMENT_SCHEMA, examples + EDGE_CASE_DOCUMENTS),
        table(LABEL_SCHEMA, labels + edge_case_labels),
        most_rows=150,
    )
    insults = [
        (50, "Hello you BL0RGO!"),
        (51, generate_text(0, 50_000) + " you b.l.o.r.g.o"),
    ]
    actual = rows(
        toxicity.score(table(DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS + insults), model)
    )
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) + 2
    assert {doc_id for doc_id, score in actual if score >= 0.5} == {50, 51}


@pytest.mark.parametrize(("labels", "expected"), [([], 0.0), ([(1, 1), (3, 1)], 1.0)])
def test_empty_or_single_class_labels_give_constant_score(
    table, odd_docs, labels, expected
):
    model = toxicity.train(odd_docs, table(LABEL_SCHEMA, labels, files=1))
    assert {score for _, score in rows(toxicity.score(odd_docs, model))} == {expected}


def test_empty_input(table, no_docs):
    model = toxicity.train(no_docs, table(LABEL_SCHEMA, [(1, 1)], files=1))
    assert toxicity.score(no_docs, model).isEmpty()


def test_features_match_hand_computed_values():
    texts = pa.array(["YOU are a bl0rg, snarfish!!", "", "blorg", "you"])
    features = extract_features(
        texts, pa.array(["blorg", "snar*"]), np.array([0.9, 0.3])
    )
    assert dict(zip(FEATURES, features[0])) == pytest.approx(
        {
            "strongest_term": 0.9,
            "second_strongest_term": 0.3,
            "strong_terms": 1,
            "strong_density": 1 / 5,
            "weighted_density": 1.2 / 5,
            "peak_density": 1 / 50,
            "second_person_density": 1 / 5,
            "second_person_proximity": 0.9 / 3,
            "capital_rate": 3 / 23,
            "punctuation_rate": 3 / 23,
            "exclamation_rate": 2 / 23,
            "obfuscation_rate": 1 / 5,
        }
    )
    assert not features[1].any()
    assert features[2, FEATURES.index("second_person_proximity")] == 0


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 3))
    probabilities = np.where((features[:, 0] > 0.3) & (features[:, 1] < 0.6), 0.8, 0.1)
    labels = (rng.random(8000) < probabilities).astype(float)
    model = CalibratedTrees.fit(features[:6000], labels[:6000], np.arange(6000) % 4)
    assert abs(model.predict(features[6000:]) - probabilities[6000:]).mean() < 0.03
    assert model.ensembles[0].bias == pytest.approx(log(0.394 / 0.606), abs=0.1)


def test_isotonic_fit_pools_violators_and_ties():
    knots, probabilities = fit_isotonic(
        np.array([1.0, 2, 3, 3, 4]), np.array([0.0, 1, 0, 1, 1])
    )
    assert (knots.tolist(), probabilities.tolist()) == (
        [1, 2, 3, 4],
        [0, 2 / 3, 2 / 3, 1],
    )
