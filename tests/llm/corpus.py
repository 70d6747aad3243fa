"""Synthetic documents and helpers for inspecting tables and results."""

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.compare import rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = """
    row key doc_key digest claim winner place size count copies ticket seed target fingerprint
    component_id host score fold toxic ids length offset pool block shard draw a.b
""".split()

_SYLLABLES = {
    "en": "the and ing th er with sh ly ed ou".split(),
    "de": "sch ung ein keit ß ü ver ch ge zu".split(),
    "fr": "eau é que ment oi è ç elle aux ai".split(),
}


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    """Generate pseudo-words from syllables typical of the given language."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1), "en", "a"),
    (1, generate_text(1), "en", "a"),
    (2, generate_text(1).replace(" ", "\t"), "en", "b"),
    (3, None, None, None),
    (4, "", "en", None),
    (5, " \t\n\v\f\r", "", ""),
    (6, generate_text(6, 60_000, "de"), "de", "b"),
    (7, "x" * 20_000, None, "a"),
    (8, "Ünï çödé\xa0😀 é ΣΑΣ\x00 <|endoftext|>", None, "é"),
    (9, generate_text(9, lang="fr"), "fr", "Z"),
    (9, generate_text(10, lang="fr"), "fr", "Z"),
    (None, generate_text(11), "en", "a"),
    (-(2**63), "One", "en", "a"),
    (2**63 - 1, "one  TWO", "en", "a"),
]


def read_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    return rows(
        pq.read_table(Path(data_dir, f"{table_name}.parquet"), columns=list(columns))
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns."""
    return Counter(rows(df.select(*columns)))


def ids_to_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()
