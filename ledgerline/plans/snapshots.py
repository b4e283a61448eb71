"""Database snapshots: whole tables copied into raw datasets, and incremental merges by key.

``snapshot_table`` takes the table as a DataFrame, so the same job runs over
a partitioned JDBC scan (``sources.jdbc.full_scan``) in production or over
any other reader.  An empty table keeps the previous snapshot.

``merge_increment`` keeps a snapshot current from rows added since the last
load: it reads only rows past the stored high-water mark, and merges them by
primary key (the newest version of a key wins) with one shuffle on the key.
The snapshot is partitioned by key range and only the ranges a load touches
are rewritten; a rerun of the same load finds nothing past the mark and
changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sinks.parquet import replace_dataset, write_if_nonempty
from ledgerline.sources.parquet import read_dataset
from ledgerline.staging import Stage

log = logging.getLogger(__name__)

MOST_COPIES = 8  # tables copied at the same time


def snapshot_table(table_rows: DataFrame, location: str) -> int:
    """Copy the table whole into its snapshot dataset; returns its row count (0: previous kept)."""
    rows = write_if_nonempty(table_rows, location)
    log.info("snapshot %s: %d rows", location, rows)
    return rows


def snapshot_listed_tables(read: Callable[[str], DataFrame], tables: Iterable[str], root: str) -> None:
    """Copy every listed table whole into its own dataset, ``root/<name>``; ``read`` gives a table's rows by its name.

    Nothing is known of the tables beforehand, so a column added to one of them is in
    its next snapshot.  The tables are copied side by side, each on its own: one that
    is missing or unreadable fails the job only after all others are copied.
    """

    def copy(table: str) -> Exception | None:
        try:
            snapshot_table(read(table), f"{root.rstrip('/')}/{table}")
        except Exception as problem:  # whatever a source raises
            log.error("table %s could not be copied: %s", table, problem)
            return problem
        return None

    tables = list(tables)
    with ThreadPoolExecutor(max_workers=MOST_COPIES) as pool:
        failed = {table: problem for table, problem in zip(tables, pool.map(copy, tables)) if problem}
    if failed:
        raise RuntimeError(f"tables not copied: {', '.join(failed)}") from next(iter(failed.values()))


def describe_snapshots(spark: SparkSession, tables: Iterable[str], root: str) -> DataFrame:
    """(table_name, position, column_name, rows, filled): the columns of each table's snapshot and their non-null values.

    A table without a snapshot has no rows here.  Each snapshot is read once.
    """
    found = spark.createDataFrame([], "table_name string, position int, column_name string, rows bigint, filled bigint")
    for table in tables:
        if dataset_exists(spark, location := f"{root.rstrip('/')}/{table}"):
            rows = read_dataset(spark, location)
            counts = rows.agg(F.count(F.lit(1)).alias("rows"), *[
                F.count(rows[f"`{name}`"]).alias(f"filled{i}") for i, name in enumerate(rows.columns)])
            columns = [F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), "rows", F.col(f"filled{i}").alias("filled"))
                       for i, name in enumerate(rows.columns)]
            found = found.union(counts.select(F.lit(table), F.inline(F.array(*columns))))
    return found


def snapshot_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, change, changed_columns): the rows added, removed or changed between two snapshots of a table.

    ``key`` is the table's primary key.  Null equals null.  ``changed_columns`` lists the
    differing columns in the order of ``after``, then those that only ``before`` has;
    a column that one snapshot lacks counts as null there.
    """
    columns = [c for c in dict.fromkeys([*after.columns, *before.columns]) if c != key]
    sides = [
        df.select(F.col(f"`{key}`").alias(key), F.struct(F.lit(True).alias("there"), *[
            (F.col(f"`{c}`") if c in df.columns else F.lit(None)).alias(f"v{i}") for i, c in enumerate(columns)]).alias(side))
        for side, df in (("before", before), ("after", after))
    ]
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"before.v{i}").eqNullSafe(F.col(f"after.v{i}")), F.lit(c)) for i, c in enumerate(columns)
    ])) if columns else F.array().cast("array<string>")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return (
        sides[0].join(sides[1], key, "full").select(key, change.alias("change"), differing.alias("changed_columns"))
        .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
        .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))
    )


def dataset_exists(spark: SparkSession, location: str, reader=None) -> bool:
    try:
        (reader or read_dataset)(spark, location).schema
    except Exception as exc:  # Spark raises AnalysisException [PATH_NOT_FOUND]
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
    return True


RANGE_COLUMN = "key_range"


def key_range(key: str, width: int) -> F.Column:
    """The range partition of an integer key: keys ``[n*width, (n+1)*width)`` share partition ``n``."""
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


def read_keyed_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """A snapshot kept by ``merge_increment`` or the streaming snapshot job."""
    return spark.read.parquet(location).drop(RANGE_COLUMN)


def merge_into_snapshot(spark: SparkSession, incoming: DataFrame, snapshot_location: str, key: str,
                        order_by: str, range_width: int = 1 << 20) -> None:
    """Merge rows into a snapshot partitioned by key range, rewriting only the ranges they touch.

    Of each key the row with the largest ``order_by`` stays, whether it is stored
    or incoming; at a tie the incoming one.  A row that arrives late therefore
    never replaces a newer one.

    New keys of a growing table fall into the newest ranges, so a load
    rewrites a few partitions instead of the whole snapshot.  Only the touched
    ranges of the current snapshot are read (the semi-join on the partition
    column prunes the scan).  The merged rows are first written to a staging
    folder, then swapped in with dynamic partition overwrite, one file per range.
    """
    rows = incoming.withColumns({RANGE_COLUMN: key_range(key, range_width), "__incoming": F.lit(True)})
    if dataset_exists(spark, snapshot_location, read_keyed_snapshot):
        touched = rows.select(RANGE_COLUMN).distinct()
        stored = spark.read.parquet(snapshot_location).join(touched, RANGE_COLUMN, "left_semi")
        rows = stored.withColumn("__incoming", F.lit(False)).unionByName(rows)
    newest = Window.partitionBy(key).orderBy(F.desc_nulls_last(order_by), F.desc("__incoming"))
    merged = rows.withColumn("__rank", F.row_number().over(newest)).where("__rank = 1").drop("__rank", "__incoming")
    stage = Stage(spark, "snapshot-merge")
    (
        stage.keep(merged).repartition(RANGE_COLUMN)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(RANGE_COLUMN).parquet(snapshot_location)
    )
    stage.drop_before(0)


def merge_increment(spark: SparkSession, source: DataFrame, snapshot_location: str, mark_location: str,
                    key: str, watermark_column: str, range_width: int = 1 << 20) -> int:
    """Load rows of ``source`` newer than the stored high-water mark and merge them into the snapshot.

    Returns the number of rows loaded.  The mark advances to the largest
    ``watermark_column`` seen, and is written only after the merge committed,
    so a failed run is simply repeated.  Rows without a ``watermark_column``
    value cannot be placed after any mark, so every load takes them again;
    merging them by key is idempotent, so they still end up exactly once.
    """
    # The mark travels as text and is cast back to the column's own type, so a
    # zone-free timestamp never passes through a time-zone conversion.
    mark_type = source.schema[watermark_column].dataType
    mark = None
    if dataset_exists(spark, mark_location):
        mark = read_dataset(spark, mark_location).select(F.col("mark").cast("string")).first()[0]
    fresh = source if mark is None else source.where(
        (F.col(watermark_column) > F.lit(mark).cast(mark_type)) | F.col(watermark_column).isNull()
    )
    loaded = fresh.select(
        F.count(F.lit(1)).alias("n"), F.max(watermark_column).cast("string").alias("top")
    ).first()
    if loaded["n"] == 0:
        log.info("no rows after mark %s; snapshot unchanged", mark)
        return 0
    merge_into_snapshot(spark, fresh, snapshot_location, key, watermark_column, range_width)
    seen = spark.createDataFrame([(mark,), (loaded["top"],)], "mark string")
    new_mark = seen.select(F.max(F.col("mark").cast(mark_type)).alias("mark"))
    replace_dataset(new_mark, mark_location)
    return int(loaded["n"])
