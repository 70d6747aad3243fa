"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon used for the features is built from the labelled texts, so it covers their languages.
To avoid target leakage, which would make the trees rely too heavily on the lexicon, the features
of each training text are computed from an out-of-fold lexicon.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    length,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from cellmeter.llm.arrays import Words
from cellmeter.llm.boosting import CalibratedTrees
from cellmeter.llm.documents import doc_id, random_sample, text
from cellmeter.llm.tasks import Batches, map_batches, slice_batches
from cellmeter.llm.toxic_features import FEATURES, extract_features, extract_terms
from cellmeter.sources.scratch import materialize

_NUM_FOLDS = 4
_SLICE_BYTES = 4 << 20
_MIN_TERM_WEIGHT = 0.2
_MAX_TERM_LENGTH = 64


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of weighted terms and the calibrated trees trained on its features."""

    terms: pa.Array
    weights: np.ndarray
    trees: CalibratedTrees


def train(
    docs: DataFrame,
    labels: DataFrame,
    most_rows: int = 50_000,
    max_terms: int = 50_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on up to ``most_rows`` documents sampled from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The lexicon is limited to ``max_terms`` terms. Null labels and labels with no matching document
    are ignored. Rows are deduplicated by id, taking the maximum text and the maximum label. If
    there is only one class, every text is scored as that label; with no labels, every score is 0.
    """
    valid_labels = labels.select(
        doc_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = random_sample(valid_labels, most_rows, seed)
    # Assign folds by text hash so that duplicate texts cannot leak across folds.
    fold = pmod(xxhash64(lit(seed), "text"), lit(_NUM_FOLDS))
    sample = materialize(
        docs.select(doc_id(), text())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", fold)
    )
    terms, weights = _build_lexicon(sample, max_terms)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast((terms, weights))

    def add_features(batches: Batches) -> Batches:
        terms, weights = broadcast_lexicon.value
        for batch in slice_batches(batches, _NUM_FOLDS * _SLICE_BYTES):
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_batch = batch.filter(folds == fold)
                features = pa.array(
                    list(extract_features(fold_batch["text"], terms, weights[fold]))
                )
                yield fold_batch.select(["doc_id", "toxic", "fold"]).append_column(
                    "features", features
                )

    schema = "doc_id long, toxic boolean, fold long, features array<double>"
    training_data = (
        map_batches(sample, add_features, schema).toArrow().sort_by("doc_id")
    )
    trees = CalibratedTrees.fit(
        _to_matrix(training_data["features"], len(FEATURES)),
        training_data["toxic"].to_numpy().astype(float),
        training_data["fold"].to_numpy(),
    )
    return ToxicityModel(terms, weights[_NUM_FOLDS], trees)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the toxicity probability) for each row, without a shuffle.

    The score depends only on the text, which is never truncated. Null and blank texts are scored
    with all-zero features. Identical texts get the same score, rows with null or duplicate ids are
    scored normally, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def add_scores(batches: Batches) -> Batches:
        model = broadcast_model.value
        for batch in slice_batches(batches, _SLICE_BYTES):
            scores = model.trees.predict(
                extract_features(batch["text"], model.terms, model.weights)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return map_batches(
        docs.select(doc_id(), text()), add_scores, "doc_id long, score double"
    )


def _build_lexicon(sample: DataFrame, max_terms: int) -> tuple[pa.Array, np.ndarray]:
    """Return the terms that indicate toxicity and their weight matrix.

    The matrix has one row per held-out fold and a final row for the full sample. A weight measures
    how far the lower confidence bound on a term's toxic rate exceeds the base rate, from 0 to 1.
    """
    count_cols = [
        f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
    ]

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES):
            words = Words.of(batch["text"])
            doc_indices = words.owners
            col_indices = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy(
                zero_copy_only=False
            )
            for terms in extract_terms(words.spellings):
                terms = terms.dictionary_encode()
                codes = terms.indices.to_numpy().astype(np.int64)[words.codes]
                term_doc_keys = np.sort(codes * len(batch) + doc_indices)
                term_idx, doc_idx = np.divmod(
                    term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0], len(batch)
                )
                num_bins = len(terms.dictionary) * len(count_cols)
                counts = np.bincount(
                    term_idx * len(count_cols) + col_indices[doc_idx],
                    minlength=num_bins,
                )
                columns = counts.reshape(-1, len(count_cols)).T.astype(
                    np.int32, order="C"
                )
                yield pa.record_batch(
                    [terms.dictionary, *columns], ["term", *count_cols]
                )

    base_rate = sample.agg((count_if("toxic") + 0.5) / (count("*") + 1)).first()[0]

    def compute_weight(held_out_fold: int) -> Column:
        toxic, clean = (
            sum(
                col(f"{label}_{fold}")
                for fold in range(_NUM_FOLDS)
                if fold != held_out_fold
            )
            for label in ("toxic", "clean")
        )
        # Lower bound of the Wilson score interval with z = 2.
        margin = 2 * sqrt(try_divide(toxic * clean, toxic + clean) + 1)
        excess_rate = ((toxic + 2 - margin) / (toxic + clean + 4) - base_rate) / (
            1 - base_rate
        )
        return when(
            (toxic > 1) & (excess_rate >= _MIN_TERM_WEIGHT), excess_rate
        ).otherwise(0.0)

    schema = ", ".join(["term string", *(f"{name} int" for name in count_cols)])
    lexicon = (
        map_batches(sample, count_doc_frequencies, schema)
        .filter(length("term").between(1, _MAX_TERM_LENGTH))
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "term", array(*map(compute_weight, range(_NUM_FOLDS + 1))).alias("weights")
        )
        .filter(array_max("weights") > 0)
        .orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    return (
        lexicon["term"].combine_chunks(),
        _to_matrix(lexicon["weights"], _NUM_FOLDS + 1).T,
    )


def _to_matrix(list_array: pa.ChunkedArray, num_cols: int) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(-1, num_cols)
