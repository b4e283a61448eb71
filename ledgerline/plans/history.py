"""The history of a table that is only ever reloaded whole.

A full snapshot overwrites the one before, and with it what a row used to say.
``add_snapshot`` compares each new snapshot with the versions that held until then
and stores only the differences, in a new folder: the versions that begin, and the ends of
those that no longer hold.  Storage grows with what changes, not with the number
of snapshots, and stored differences are never rewritten.

A small dataset lists the snapshots taken in, with their folders.  It is replaced
last, so a run that fails leaves the history as it was, and readers never see half
a snapshot.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.snapshots import dataset_exists
from ledgerline.sinks.parquet import replace_dataset
from ledgerline.sources.parquet import read_dataset

log = logging.getLogger(__name__)


def _snapshots_taken(spark: SparkSession, location: str) -> dict[dt.date, str]:
    """The folder with each snapshot's differences, by date; one short row per snapshot."""
    taken = f"{location}/snapshots"
    return {row.date: row.folder for row in read_dataset(spark, taken).collect()} if dataset_exists(spark, taken) else {}


def _differences(spark: SparkSession, location: str, folders: list[str]) -> DataFrame:
    """(key, version, valid_from, valid_to): a version begins where valid_to is null, and ends in a row without its columns."""
    return spark.read.option("mergeSchema", True).parquet(*[f"{location}/{folder}" for folder in folders])


def add_snapshot(snapshot: DataFrame, date: dt.date, location: str, key: str) -> None:
    """Take a full snapshot of a table into its history at ``location``.

    ``key`` is the table's primary key, never null and never repeated.  Snapshots come in
    the order of their dates.  The latest one may be given again: it replaces what was
    stored for its date, so the same rows change nothing and corrected rows are
    corrected.  Null equals null, and a column that one side lacks counts as null there.
    """
    spark, location = snapshot.sparkSession, location.rstrip("/")
    taken = _snapshots_taken(spark, location)
    if taken and date < max(taken):
        raise ValueError(f"the history already holds a snapshot of {max(taken)}, later than {date}")
    earlier = [folder for day, folder in taken.items() if day < date]
    now = snapshot.select(F.col(f"`{key}`").alias("key"), F.struct(*[F.col(f"`{c}`") for c in snapshot.columns]).alias("now"))
    on = F.lit(date)
    begins = F.struct(F.col("now").alias("version"), on.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    if not earlier:
        changes = now.select("key", F.inline(F.array(begins)))
    else:
        # The last entry of a key tells whether a version of it still holds; one that begins follows one that ends that day.
        entry = F.struct("version", "valid_from", "valid_to")
        order = F.struct(F.coalesce("valid_to", "valid_from"), F.col("valid_to").isNull())
        last = _differences(spark, location, earlier).groupBy("key").agg(F.max_by(entry, order).alias("last"))
        held = last.where("last.valid_to IS NULL").select("key", F.col("last.version").alias("then"), F.col("last.valid_from").alias("since"))
        before, after = held.schema["then"].dataType.names, snapshot.columns
        same = reduce(lambda x, y: x & y, [
            (F.col("then").getField(c) if c in before else F.lit(None)).eqNullSafe(F.col("now").getField(c) if c in after else F.lit(None))
            for c in dict.fromkeys([*before, *after])])
        ends = F.struct(F.lit(None).cast(now.schema["now"].dataType).alias("version"), F.col("since").alias("valid_from"), on.alias("valid_to"))
        both = held.join(now, "key", "full").where(F.col("then").isNull() | F.col("now").isNull() | ~same)
        changes = both.select("key", F.inline(F.array_compact(F.array(
            F.when(F.col("then").isNotNull(), ends), F.when(F.col("now").isNotNull(), begins)))))
    taken[date] = f"changes/{date}-{uuid.uuid4().hex[:12]}"
    changes.write.parquet(f"{location}/{taken[date]}")
    replace_dataset(spark.createDataFrame(sorted(taken.items()), "date date, folder string").coalesce(1), f"{location}/snapshots")
    log.info("history %s: snapshot of %s taken in", location, date)


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of every row: its columns, valid_from, and valid_to (null while it holds)."""
    location = location.rstrip("/")
    changes = _differences(spark, location, list(_snapshots_taken(spark, location).values()))
    ends = changes.where("valid_to IS NOT NULL").select("key", "valid_from", "valid_to")
    begins = changes.where("valid_to IS NULL").drop("valid_to")
    return begins.join(ends, ["key", "valid_from"], "left").select("version.*", "valid_from", "valid_to")


def read_snapshot(spark: SparkSession, location: str, date: dt.date) -> DataFrame:
    """The table as it was on a date."""
    held = (F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date)))
    return read_history(spark, location).where(held).drop("valid_from", "valid_to")
