"""Reading database tables over JDBC: column discovery and parallel full scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sinks.jdbc import validate_table_name

# Zone-free timestamps stay zone-free when read back.
READ_OPTIONS = {"preferTimestampNTZ": "true"}


def discover_columns(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """(position, column_name) of ``table`` in declared order.

    Spark asks the database for the table's result schema without reading any
    row; a missing table raises.  The column list is metadata, so it is built
    on the driver.
    """
    validate_table_name(table)
    schema = spark.read.options(**READ_OPTIONS).jdbc(url, table, properties=dict(properties or {})).schema
    rows = [(i + 1, f.name) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string")


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest value of an integer key, asked of the database itself."""
    validate_table_name(table)
    validate_table_name(key)
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return (row[0], row[1]) if row is not None else (None, None)


def full_scan(spark: SparkSession, url: str, table: str, key: str | None = None, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Every row of ``table``, read by ``partitions`` tasks in parallel over ranges of ``key``.

    Spark's first and last ranges are open-ended and the first also takes
    null keys, so every row is read exactly once whatever the bounds.  All
    columns come in declared order with the dialect's types.
    """
    validate_table_name(table)
    props = dict(properties or {})
    reader = spark.read.options(**READ_OPTIONS)
    if key is None or partitions <= 1:
        return reader.jdbc(url, table, properties=props)
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None or hi is None or lo == hi:
        return reader.jdbc(url, table, properties=props)
    columns = reader.jdbc(url, table, properties=props).columns
    scanned = reader.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                          numPartitions=partitions, properties=props)
    return scanned.select(*[F.col(c) for c in columns])
