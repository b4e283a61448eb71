"""Column helpers shared by the operators: words, local bindings and row numbers without a global sort."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text (runs of anything but ASCII white space); null or blank text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def numbered(df: DataFrame, group: str, key: str, name: str, block_rows: int = 50_000) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each value of ``group``, however many rows it has.

    Rows are dealt into blocks by the hash of ``key`` (unique in ``df``).  Only
    the block counts are summed up per group; the rows are numbered per block,
    so no task holds more than about ``block_rows`` rows of a group.  ``df`` is
    read twice and must give the same rows each time.
    """
    blocks = max(1, df.count() // block_rows)
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_block").agg(F.count("*").alias("_n"))
        .select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(key))
    return (
        dealt.join(starts, [group, "_block"])
        .withColumn(name, (F.col("_start") + within - 1).cast("long"))
        .drop("_block", "_start")
    )


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
