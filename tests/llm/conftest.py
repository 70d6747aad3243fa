"""Fixtures for small test corpora. All texts, addresses and labels are synthetic."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cellmeter.llm import queries
from tests.llm.corpus import CLASHING_NAMES, DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory: pytest.TempPathFactory) -> Callable[..., DataFrame]:
    """A factory that builds Parquet-backed DataFrames from tuples.

    Extra columns are added to expose column name collisions.
    """

    def create_df(schema: str, data: list[tuple], files: int = 2) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
        )
        for name in CLASHING_NAMES:
            if name not in arrow_schema.names:
                arrow_table = arrow_table.append_column(
                    name, pa.repeat(name, len(arrow_table))
                )
        table_dir = tmp_path_factory.mktemp("table")
        for file_index in range(files):
            pq.write_table(
                arrow_table[file_index::files], table_dir / f"{file_index}.parquet"
            )
        return spark.read.parquet(str(table_dir))

    return create_df


@pytest.fixture(scope="session")
def odd_docs(table) -> DataFrame:
    """Edge-case documents: nulls in every column, blank and very long texts, ties and duplicates."""
    return table(DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(table) -> DataFrame:
    return table(DOCUMENT_SCHEMA, [], files=1)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir: Path) -> Callable[[list], list[list[int]]]:
    """A reference encoder that calls the ``tokenizers`` library directly on unsplit texts."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))

    def encode(texts: list[str | None]) -> list[list[int]]:
        inputs = [text or "" for text in texts]
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch(inputs, add_special_tokens=False)
        ]

    return encode
