"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellmeter import tables

Result = DataFrame | pa.Table


def query_duckdb(data_dir: str | Path, sql: str, **views: Result) -> pa.Table:
    """Run a DuckDB query against the core tables in ``data_dir`` and any named ``views``."""
    with duckdb.connect() as connection:
        for table in tables.CORE_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'"
                )
        for name, result in views.items():
            connection.register(name, to_arrow(result))
        return connection.sql(sql).to_arrow_table()


def to_arrow(result: Result) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_records(result: Result) -> list[dict]:
    """Collect the rows of a result as dictionaries."""
    return to_arrow(result).to_pylist()


def rows(result: Result) -> list[tuple]:
    """Collect the rows of a result as tuples."""
    return list(zip(*[column.to_pylist() for column in to_arrow(result).columns]))


def assert_rows(actual: Result, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, in any order."""
    actual = to_arrow(actual)
    expected_records = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected
    ]
    assert_same(actual, pa.Table.from_pylist(expected_records, actual.schema))


def assert_same(actual: Result, expected: Result) -> None:
    """Assert that both results have the same schema and rows, ignoring row order."""
    actual = _sort_rows(to_arrow(actual))
    expected = _sort_rows(to_arrow(expected))
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    min_rows = min(len(actual), len(expected))
    column_pairs = zip(actual[:min_rows].columns, expected[:min_rows].columns)
    for i in np.flatnonzero(
        ~np.all([_values_match(*pair) for pair in column_pairs], axis=0)
    )[:1]:
        raise AssertionError(
            f"{rows(actual[i : i + 1])} != {rows(expected[i : i + 1])}"
        )
    extra_rows = rows(actual[min_rows : min_rows + 1]) + rows(
        expected[min_rows : min_rows + 1]
    )
    assert (
        not extra_rows
    ), f"{len(actual)} rows instead of {len(expected)}; see {extra_rows}"


def _values_match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    left_null = left.is_null().to_numpy()
    right_null = right.is_null().to_numpy()
    if pa.types.is_floating(left.type):
        equal = np.isclose(
            left.to_numpy(), right.to_numpy(), 1e-9, 1e-12, equal_nan=True
        )
    else:
        equal = pc.equal(left, right).fill_null(True).to_numpy()
    return equal & (left_null == right_null)


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so rounding cannot reorder rows that differ in them."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
