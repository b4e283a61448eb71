"""Appending rows to a SQL table over JDBC.

Spark's JDBC writer commits once per partition.  ``append_rows`` coalesces
to one partition so each append is one transaction: either all its rows are
visible or none.  The serving table gets one indicator row per run, so one
writer task is no bottleneck there.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def validate_table_name(table: str) -> str:
    """Accept ``table`` or ``schema.table`` made of plain identifiers; refuse anything else."""
    if not _NAME.match(table):
        raise ValueError(f"not a plain (schema-qualified) table name: {table!r}")
    return table


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Insert ``df``'s rows into an existing table in a single commit."""
    validate_table_name(table)
    df.coalesce(1).write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def create_table_if_absent(df: DataFrame, url: str, table: str, column_types: str | None = None,
                           properties: dict[str, str] | None = None) -> None:
    """Create ``table`` with ``df``'s columns if it does not exist; an existing table is left as is.

    ``column_types`` overrides the SQL type of named columns, e.g.
    ``"name VARCHAR(255)"``.  No rows are written.
    """
    validate_table_name(table)
    writer = df.limit(0).coalesce(1).write
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode="append", properties=dict(properties or {}))
