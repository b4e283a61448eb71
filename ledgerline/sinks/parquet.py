"""Parquet datasets that readers see either whole-old or whole-new.

Every write of a dataset goes to a new folder, ``<location>/version=<number>-<id>``.
Once all its files are there, one small marker file is created in it, and
readers take the newest version that has a marker.  A write that fails leaves
no marker, so the old rows stay current, and no reader ever meets a mix.

A job that replaces a dataset again and again removes its own older versions, but
keeps the last two, for readers still busy with the one before.  Versions
of other runs are never removed; how long to keep them is up to the storage's
retention rules.

Row counts come from an ``Observation`` on the write itself, so counting costs
no second pass over the data.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MARKER = "_COMPLETE"

_written: dict[str, list[str]] = {}  # complete versions per dataset, as written by this process


def _storage(spark: SparkSession, path: str):
    """The file system that holds a path, and a maker of its path objects."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), new_path


def _newest(spark: SparkSession, location: str) -> str | None:
    """The name of the newest complete version."""
    files, new_path = _storage(spark, location)
    if not files.exists(new_path(location)):
        return None
    names = sorted((entry.getPath().getName() for entry in files.listStatus(new_path(location))), reverse=True)
    return next((n for n in names if n.startswith("version=") and files.exists(new_path(f"{location}/{n}/{MARKER}"))), None)


def current_path(spark: SparkSession, location: str) -> str:
    """The folder holding a dataset's current files."""
    location = location.rstrip("/")
    newest = _newest(spark, location)
    if newest is None:
        raise FileNotFoundError(f"dataset {location} does not exist")
    return f"{location}/{newest}"


def _write_version(df: DataFrame, location: str, keep_empty: bool) -> int:
    """Write ``df`` as a new version and make it current, unless it is empty and ``keep_empty`` is false."""
    spark, location = df.sparkSession, location.rstrip("/")
    number = int((_newest(spark, location) or "version=0-").split("=")[1].split("-")[0]) + 1
    path = f"{location}/version={number:012d}-{uuid.uuid4().hex[:12]}"
    observed = Observation("written_rows")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    rows = int(observed.get.get("rows", 0))
    files, new_path = _storage(spark, location)
    if not rows and not keep_empty:
        files.delete(new_path(path), True)
        return 0
    files.create(new_path(f"{path}/{MARKER}")).close()
    own = _written.setdefault(location, [])
    own.append(path)
    while len(own) > 2:
        files.delete(new_path(own.pop(0)), True)
    return rows


def drop_older_versions(spark: SparkSession, location: str) -> list[str]:
    """Remove the replaced versions that this process wrote; returns the paths of all others that are still stored."""
    location = location.rstrip("/")
    files, new_path = _storage(spark, location)
    current, own = current_path(spark, location), _written.get(location, [])
    for path in [p for p in own if p != current]:
        files.delete(new_path(path), True)
        own.remove(path)
    names = sorted(entry.getPath().getName() for entry in files.listStatus(new_path(location)))
    return [f"{location}/{n}" for n in names if n.startswith("version=") and f"{location}/{n}" != current]


def replace_dataset(df: DataFrame, location: str) -> int:
    """Replace the dataset with ``df``'s rows; an input with no rows leaves an empty dataset.

    Returns the number of rows written.
    """
    rows = _write_version(df, location, keep_empty=True)
    log.info("replaced dataset %s with %d rows", location, rows)
    return rows


def write_if_nonempty(df: DataFrame, location: str) -> int:
    """Write ``df`` as the new snapshot only if it has rows; otherwise keep the previous one.

    The row count is logged either way and returned.
    """
    rows = _write_version(df, location, keep_empty=False)
    if rows == 0:
        log.warning("snapshot for %s has no rows; previous snapshot kept", location)
    else:
        log.info("snapshot for %s written with %d rows", location, rows)
    return rows
