"""Dense feature extraction for toxicity classification."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellmeter.llm.arrays import Words

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself you're u ur
    du dich dir dein deine euch
    tu toi ton vous votre
    tú tus usted ustedes vosotros
""".split()

# Digits and symbols substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

FEATURES = (
    "strongest_term",
    "second_strongest_term",
    "strong_terms",
    "strong_density",
    "weighted_density",
    "peak_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_STEM_LENGTHS = (4, 6)
_STRONG_TERM_THRESHOLD = 0.5
_PASSAGE_WORDS = 50
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„…"
_OBFUSCATION_PATTERN = rf"\pL[{''.join(LEETSPEAK_MAP)}*#!]+\pL|^(\pL[._-]){{2,}}\pL"


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return each word's lexicon terms: its normalized form, then its stems, which end in ``*``."""
    normalized = pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    deobfuscated = pc.replace_substring_regex(
        normalized.filter(is_obfuscated), "[._-]", ""
    )
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    normalized = pc.replace_with_mask(normalized, is_obfuscated, deobfuscated)
    stems = (pc.utf8_slice_codeunits(normalized, 0, length) for length in _STEM_LENGTHS)
    return [
        normalized,
        *(
            pc.utf8_rpad(stem, length + 1, "*")
            for stem, length in zip(stems, _STEM_LENGTHS)
        ),
    ]


def extract_features(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per full text, given lexicon terms weighted from 0 to 1."""
    words = Words.of(texts)
    unique_words = words.spellings
    starts = words.bounds[:-1]
    doc_indices = words.owners
    normalized, *stems = extract_terms(unique_words)
    weights = np.append(weights, 0.0)
    term_indices = (
        pc.index_in(forms, value_set=terms).fill_null(-1)
        for forms in (normalized, *stems)
    )
    word_weights = np.max(
        [weights[indices.to_numpy()] for indices in term_indices], axis=0
    )[words.codes]

    def expand_to_words(unique_word_values: pa.Array) -> np.ndarray:
        return unique_word_values.to_numpy(zero_copy_only=False)[words.codes]

    def sum_by_doc(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, starts, dtype=np.float64)

    hits = np.flatnonzero(word_weights)

    def max_by_doc(hit_values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, doc_indices[hits], hit_values)
        return maxima

    weight_order = np.lexsort((-word_weights[hits], doc_indices[hits]))
    not_first_hit = np.diff(doc_indices[hits], prepend=-1) == 0
    strong_hits = np.flatnonzero(word_weights >= _STRONG_TERM_THRESHOLD)
    window_starts = np.maximum(hits + 1 - _PASSAGE_WORDS, starts[doc_indices[hits]])
    window_counts = np.searchsorted(strong_hits, hits, "right") - np.searchsorted(
        strong_hits, window_starts
    )
    is_second_person = expand_to_words(
        pc.is_in(normalized, value_set=pa.array(SECOND_PERSON_PRONOUNS))
    )
    pronoun_distances = _distance_to_nearest(
        hits, np.flatnonzero(is_second_person), doc_indices
    )
    is_obfuscated = expand_to_words(
        pc.match_substring_regex(unique_words, _OBFUSCATION_PATTERN)
    )

    word_counts = np.diff(words.bounds)
    char_counts = np.maximum(
        sum_by_doc(expand_to_words(pc.utf8_length(unique_words))), 1
    )
    strong_term_counts = np.bincount(doc_indices[strong_hits], minlength=len(texts))

    def compute_char_rate(pattern: str) -> np.ndarray:
        return (
            sum_by_doc(expand_to_words(pc.count_substring_regex(unique_words, pattern)))
            / char_counts
        )

    features = {
        "strongest_term": max_by_doc(word_weights[hits]),
        "second_strongest_term": max_by_doc(
            word_weights[hits][weight_order] * not_first_hit
        ),
        "strong_terms": strong_term_counts,
        "strong_density": strong_term_counts / word_counts,
        "weighted_density": sum_by_doc(word_weights) / word_counts,
        "peak_density": max_by_doc(window_counts / _PASSAGE_WORDS),
        "second_person_density": sum_by_doc(is_second_person) / word_counts,
        "second_person_proximity": max_by_doc(word_weights[hits] / pronoun_distances),
        "capital_rate": compute_char_rate(r"\p{Lu}"),
        "punctuation_rate": compute_char_rate(r"[\pP\pS]"),
        "exclamation_rate": compute_char_rate("[!?]"),
        "obfuscation_rate": sum_by_doc(is_obfuscated) / word_counts,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return each position's word distance to the nearest other target in its text, or infinity."""
    distances = np.full(len(positions), np.inf)
    for neighbors in (
        np.searchsorted(targets, positions) - 1,
        np.searchsorted(targets, positions, "right"),
    ):
        valid = np.flatnonzero((neighbors >= 0) & (neighbors < len(targets)))
        valid = valid[
            doc_indices[targets[neighbors[valid]]] == doc_indices[positions[valid]]
        ]
        distances[valid] = np.minimum(
            distances[valid], abs(targets[neighbors[valid]] - positions[valid])
        )
    return distances
