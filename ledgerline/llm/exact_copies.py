"""Exact copies: texts that are identical once every run of white space is one space.

Copies are combined in three steps, and each one groups by the text itself, so texts
are compared in full and never by their digests alone:

1. Every task first combines the copies among its own rows.
2. What is left is merged in salted groups.  The salt is taken from the task, so
   copies found all over a large table meet in ``SALTS`` places, not in one.
3. The winners of the salts are combined into one row per text.

A group of copies that holds a third of all documents therefore reaches the last step
as at most ``SALTS`` rows.  The documents then look their group up by the SHA-256 of
their text.  Adaptive execution splits that join where many rows share a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import WHITE_SPACE
from ledgerline.staging import Stage

SALTS = 64


def one_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def distinct_texts(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """(digest, text, keep_id, group_size): one row per different text of ``docs`` (doc_id, text).

    ``text`` is the one-spaced text, ``keep_id`` the smallest doc_id that has it
    (null if no row with it has an id) and ``group_size`` its number of rows.
    """
    text = one_spaced(F.col("text"))
    rows = docs.select(
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"), "doc_id",
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    winners = rows.groupBy("digest", "text", "salt").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return winners.groupBy("digest", "text").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``docs`` (doc_id, text).

    Of equal texts the row with the smallest doc_id is kept.  A row given several
    times is that many copies, of which one is kept.  Null and empty texts are
    equal, but differ from a text of white space.  An empty table gives no rows.
    The job fails if two different texts ever share a SHA-256 digest.
    """
    stage = Stage(docs.sparkSession, "exact-copies")
    rows = stage.keep(docs.select(
        "doc_id", F.unhex(F.sha2(one_spaced(F.col("text")), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row")))
    clash = F.raise_error(F.lit("two different texts share a SHA-256 digest"))
    groups = distinct_texts(docs, salts).groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.min("group_size").alias("group_size"), F.count(F.lit(1)).alias("texts")
    ).withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(clash.cast("long")))
    first = rows.groupBy(F.col("digest").alias("of"), F.col("doc_id").alias("id")).agg(F.min("row").alias("keep_row"))
    groups = stage.keep(groups.join(first, (F.col("digest") == F.col("of")) & F.col("keep_id").eqNullSafe(F.col("id")))
                        .select("digest", "keep_id", "group_size", "keep_row"))
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
