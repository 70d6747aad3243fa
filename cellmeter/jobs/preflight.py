"""Preflight checks that validate the database schema before jobs write to it."""

from pyspark.sql import DataFrame

from cellmeter import tables
from cellmeter.operators.messages import decode
from cellmeter.operators.widths import DEFAULT_COLUMN_WIDTHS, build_width_report
from cellmeter.sources.database import UNLIMITED
from cellmeter.sources.jdbc_store import JdbcStore
from cellmeter.sources.store import StoreError


def get_column_widths(store: JdbcStore) -> dict[tuple[str, str], int]:
    """Return text column widths for the existing reporting tables, keyed by table and column."""
    return {
        (table.name, column): width
        for table in (tables.METRICS, tables.DAILY_STATS, tables.ANOMALIES)
        for column, width in store.text_widths(table).items()
    }


def validate_column_widths(messages: DataFrame, store: JdbcStore) -> None:
    """Fail fast with a ``StoreError`` listing every column too narrow for these messages.

    The messages are only scanned if at least one column has a length limit.
    """
    declared_widths = get_column_widths(store)
    widths = {
        column: declared_widths.get(column, UNLIMITED)
        for column in DEFAULT_COLUMN_WIDTHS
    }
    if min(widths.values()) == UNLIMITED:
        return
    violations = [
        f"{row.table_name}.{row.column_name} holds {row.column_width} characters, "
        f"but {row.blocked_messages} messages need up to {row.needed_width}"
        for row in build_width_report(decode(messages), widths)
        .filter("NOT fits")
        .collect()
    ]
    if violations:
        raise StoreError("; ".join(sorted(violations)))
