"""Language identification by Bayesian fusion of text, markup, URL suffix and host signals.

    P(language | page) ~ P(text | language) P(declared | language) P(suffix | language)
                         P(language | host)

The text likelihood dominates for long texts. For short or mixed texts, the other signals decide.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    create_map,
    element_at,
    greatest,
    lit,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cellmeter.llm import web
from cellmeter.llm.arrays import lengths_to_offsets
from cellmeter.llm.documents import (
    doc_id,
    doc_key,
    sample_per_group,
    text,
    exclude_by_doc_key,
)
from cellmeter.llm.lookup import salted_join
from cellmeter.llm.tasks import Batches, map_batches, slice_batches
from cellmeter.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"

# Country-code TLDs that have one dominant language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SLICE_BYTES = 1 << 18
# Assumed fraction of any text made up of names, codes and other out-of-language strings.
_NOISE = 0.05
# Letters are not independent, so cap a text's effective sample size at this many letters.
_MAX_LETTERS = 300
_SPACE = ord(" ")
_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)
)


@dataclass(frozen=True)
class LanguageIdModel:
    """Log-likelihood ratios against uniform noise, per language and hashed byte trigram."""

    languages: list[str]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihoods (unknown language first) and letter byte count."""
        buckets, offsets = _hash_trigrams(texts)
        letter_counts = np.add.reduceat(buckets < _NUM_BUCKETS, offsets, dtype=np.int64)
        totals = [
            np.add.reduceat(ratios.take(buckets), offsets) for ratios in self.log_ratios
        ]
        # Each letter appears in three trigrams.
        weight = 1 / 3 / (1 + letter_counts / _MAX_LETTERS)
        return (
            np.column_stack([np.zeros(len(texts)), *totals]) * weight[:, None],
            letter_counts,
        )


def train(
    docs: DataFrame,
    rows_per_language: int = 2000,
    most_languages: int = 256,
    seed: int = 0,
) -> LanguageIdModel:
    """Train a model on the ``text`` of at most ``rows_per_language`` ids for each ``lang``.

    Rows with a null id, or whose language is null, empty or ``und``, are ignored. If no rows remain,
    the model has no languages. Raises ``ValueError`` for more than ``most_languages`` languages.
    """
    labelled = docs.select(doc_id(), col("lang").cast("string"), text())
    labelled = labelled.filter(
        ~col("lang").isin("", UNKNOWN_LANGUAGE) & col("doc_id").isNotNull()
    )
    sampled_ids = materialize(
        sample_per_group(labelled.drop("text"), col("lang"), rows_per_language, seed)
    )
    language_rows = (
        sampled_ids.select("lang").distinct().limit(most_languages + 1).collect()
    )
    if len(language_rows) > most_languages:
        raise ValueError(f"the labels name more than {most_languages} languages")
    languages = sorted(row.lang for row in language_rows)

    def count_trigrams(batches: Batches) -> Batches:
        counts = np.zeros((len(languages), _NUM_BUCKETS + 1), np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES):
            for lang in batch["lang"].unique():
                buckets, _ = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                counts[languages.index(lang.as_py())] += np.bincount(
                    buckets, None, _NUM_BUCKETS + 1
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    sample = labelled.join(broadcast(sampled_ids), ["doc_id", "lang"], "left_semi")
    partial_counts = map_batches(sample, count_trigrams, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _NUM_BUCKETS + 1))
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    frequencies = counts / np.maximum(
        counts[:, :_NUM_BUCKETS].sum(axis=1, keepdims=True), 1
    )
    log_ratios = np.log((1 - _NOISE) * frequencies * _NUM_BUCKETS + _NOISE)
    log_ratios[:, _NUM_BUCKETS] = 0
    return LanguageIdModel(languages, log_ratios.astype(np.float32))


def detect_languages(
    evidence: DataFrame,
    model: LanguageIdModel,
    min_confidence: float = 0.65,
    markup_trust: float = 0.8,
    suffix_trust: float = 0.6,
    smoothing: float = 5.0,
) -> DataFrame:
    """Return ``lang``, its posterior ``confidence`` and an ``accepted`` flag for each ``key``.

    ``evidence`` has ``key``, ``text``, ``declared`` and ``host``; see ``extract_page_evidence`` and
    ``extract_document_evidence``. ``markup_trust`` and ``suffix_trust`` are the fractions of
    declared languages and country suffixes assumed to be informative rather than random.
    ``smoothing`` is the weight of the parent level's prior, as a pseudo-count of pages. A row is
    accepted if a known language reaches ``min_confidence``.

    Text that matches no language is labelled ``und``. Text that is null or has no letters is
    ``und`` with confidence 0. Long texts are not truncated. A null or unknown declared language is
    ignored, and rows with a null host are grouped as one host. Ties resolve to ``und``, then
    alphabetically. Duplicate rows are each counted and returned, other columns are ignored, and
    empty input returns no rows.
    """
    if not (0 <= markup_trust < 1 and 0 <= suffix_trust < 1 and smoothing > 0):
        raise ValueError(
            "trusts must be at least 0 and below 1, and smoothing positive"
        )
    labels = [UNKNOWN_LANGUAGE, *model.languages]
    scored = _score_texts(evidence, model)

    def signal_likelihoods(observed: Column, trust: float) -> Column:
        base_prob = (1 - trust) / len(labels)
        return transform(
            lit(labels),
            lambda label: when(label == observed, trust + base_prob).otherwise(
                base_prob
            ),
        )

    tld_pairs = [
        (s, label) for label, suffixes in SUFFIXES_BY_LANGUAGE.items() for s in suffixes
    ]
    lang_by_tld = create_map(*map(lit, chain(*tld_pairs)))
    tld_lang = try_element_at(lang_by_tld, substring_index("suffix", ".", -1))
    # Subtract the page's own contribution from its host's counts to avoid double counting.
    joint = _subtract_counts(col("host_counts"), col("belief"))
    for factor in (
        "belief",
        signal_likelihoods(col("declared"), markup_trust),
        signal_likelihoods(tld_lang, suffix_trust),
    ):
        joint = zip_with(joint, factor, lambda product, value: product * value)

    fused = salted_join(
        scored,
        _compute_host_counts(scored, len(labels), smoothing),
        "host",
        spread_by="key",
    )
    fused = fused.select("key", "has_letters", joint.alias("joint"))
    max_joint = array_max("joint")
    top_lang = element_at(lit(labels), array_position("joint", max_joint).cast("int"))
    lang = when(col("has_letters"), top_lang).otherwise(UNKNOWN_LANGUAGE)
    confidence = when(
        col("has_letters"), max_joint / _array_sum(col("joint"))
    ).otherwise(0.0)
    is_accepted = (col("lang") != UNKNOWN_LANGUAGE) & (
        col("confidence") >= min_confidence
    )
    predictions = fused.select(
        "key", lang.alias("lang"), confidence.alias("confidence")
    )
    return predictions.withColumn("accepted", is_accepted)


def extract_page_evidence(pages: DataFrame, key: Column) -> DataFrame:
    """Build the input for ``detect_languages`` from web pages with ``url`` and ``html``."""
    html = col("html").cast("string")
    return pages.select(
        key.alias("key"),
        web.extract_visible_text(html).alias("text"),
        web.extract_declared_language(html).alias("declared"),
        web.extract_host(col("url").cast("string")).alias("host"),
    )


def extract_document_evidence(docs: DataFrame, key: Column) -> DataFrame:
    """Build the input for ``detect_languages`` from plain text, using ``source`` as the host."""
    null_string = lit(None).cast("string")
    host = col("source").cast("string")
    return docs.select(
        key.alias("key"), "text", null_string.alias("declared"), host.alias("host")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Keep documents accepted as one of ``languages`` (any by default), preserving all columns."""
    predictions = detect_languages(
        extract_document_evidence(docs, doc_key()), model, min_confidence
    )
    is_target_lang = col("lang").isin(
        model.languages if languages is None else list(languages)
    )
    rejected = predictions.filter(~(col("accepted") & is_target_lang))
    return exclude_by_doc_key(docs, rejected.withColumnRenamed("key", "doc_key"))


def _score_texts(evidence: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Replace ``text`` with ``has_letters`` and ``belief``, its normalised likelihoods."""
    broadcast_model = evidence.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES):
            log_likelihoods, letter_counts = broadcast_model.value.log_likelihoods(
                batch["text"]
            )
            probs = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
            probs /= probs.sum(axis=1, keepdims=True)
            output = batch.drop_columns("text").append_column(
                "has_letters", pa.array(letter_counts > 0)
            )
            yield output.append_column("belief", pa.array(list(probs)))

    host = coalesce(col("host").cast("string"), lit("")).alias("host")
    inputs = evidence.select("key", col("declared").cast("string"), host, text())
    schema = StructType(inputs.schema.fields[:-1])
    schema = schema.add("has_letters", "boolean").add("belief", ArrayType(DoubleType()))
    return materialize(map_batches(inputs, score_batches, schema))


def _compute_host_counts(
    scored: DataFrame, num_languages: int, smoothing: float
) -> DataFrame:
    """Return each ``host`` with its ``suffix`` and smoothed pages per language (``host_counts``).

    Smoothing is hierarchical: corpus, suffix, domain, host. Each group receives a prior worth
    ``smoothing`` pages from its parent, computed without the group's own pages.
    """

    def sum_by_language(column: str) -> Column:
        return array(*(F.sum(col(column)[i]) for i in range(num_languages))).alias(
            "pages"
        )

    host = col("host")
    hosts = materialize(
        scored.groupBy("host")
        .agg(sum_by_language("belief"))
        .withColumns(
            {
                "domain": web.extract_registered_domain(host),
                "suffix": web.extract_public_suffix(host),
            }
        )
    )
    corpus_counts = [
        1.0 + (pages or 0)
        for pages in hosts.agg(sum_by_language("pages")).first().pages
    ]

    def smooth_counts(groups: DataFrame) -> DataFrame:
        with_prior = groups.withColumn(
            "others", _subtract_counts(col("counts"), col("pages"))
        )
        scale = smoothing / _array_sum(col("others"))
        counts = zip_with(
            "pages", "others", lambda observed, prior: observed + scale * prior
        )
        return with_prior.withColumn("counts", counts).drop("pages", "others")

    level_counts = smooth_counts(
        hosts.groupBy("suffix").agg(
            sum_by_language("pages"), lit(corpus_counts).alias("counts")
        )
    )
    for keys in (["suffix", "domain"], ["suffix", "domain", "host"]):
        groups = hosts.groupBy(*keys).agg(sum_by_language("pages"))
        level_counts = smooth_counts(groups.join(materialize(level_counts), keys[:-1]))
    return level_counts.select("host", "suffix", col("counts").alias("host_counts"))


def _subtract_counts(counts: Column, excluded_counts: Column) -> Column:
    """Subtract counts element-wise, clamping to stay positive despite rounding errors."""
    return zip_with(
        counts,
        excluded_counts,
        lambda total, excluded: greatest(total - excluded, lit(1e-9)),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and each text's start offset.

    Text is lowercased and ASCII non-letters become spaces. Trigrams centred on a space map to the
    sentinel bucket ``_NUM_BUCKETS``, which has zero weight.
    """
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    joined = b" ".join([b"", *lowercased.to_pylist(), b" "]).translate(
        _LETTER_TRANSLATION_TABLE
    )
    data = np.frombuffer(joined, np.uint8).astype(np.uint32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    # Multiplicative hashing by the golden ratio.
    buckets = (trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(np.intp)
    buckets[data[1:-1] == _SPACE] = _NUM_BUCKETS
    return buckets, lengths_to_offsets(pc.binary_length(lowercased).to_numpy() + 1)[:-1]
