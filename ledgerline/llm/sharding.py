"""Deal documents into shards of nearly equal bytes, keeping equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, each
go to the shard with the fewest bytes so far.  The schedule itself has a fixed
number of items whatever the input size: a group of more than a 16,384th of
all bytes stands alone (there can be no more than 16,384 of those), and all
smaller groups are gathered by their hash into 16,384 bundles.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import numbered
from ledgerline.staging import Stage

BUNDLES = 16_384


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: largest first, always to the least-loaded shard (of equal ones the lowest)."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = loads[0]
        placed[item] = shard
        heapq.heapreplace(loads, (load + sizes[item], shard))
    return placed


def sharded(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_hash, shard, slot) for every document of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus one; null texts count as empty.
    Equal texts share a shard, even where one text alone outweighs a fair share.
    ``slot`` numbers the documents of a shard from 0 without gaps.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    stage = Stage(spark, "shards")
    sized = stage.keep(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.xxhash64(text).alias("text_hash")))
    groups = stage.keep(sized.groupBy("text_hash").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > total / BUNDLES
    item = F.struct(large.alias("large"), F.when(large, F.col("text_hash")).otherwise(
        F.pmod("text_hash", F.lit(BUNDLES))).alias("id"))
    items = groups.groupBy(item.alias("item")).agg(F.sum("size").alias("size")).orderBy("item").collect()
    placed = longest_first([r["size"] for r in items], shards)
    plan = spark.createDataFrame(
        [(r["item"]["large"], r["item"]["id"], shard) for r, shard in zip(items, placed)],
        "large boolean, id long, shard int",
    )
    alone = plan.where("large").select(F.col("id").alias("text_hash"), F.col("shard").alias("alone"))
    bundled = plan.where("not large").select(F.col("id").alias("bundle"), F.col("shard").alias("bundled"))
    # At most 2 * 16,384 rows of plan, whatever the input size: always small enough to broadcast.
    dealt = (
        sized.withColumn("bundle", F.pmod("text_hash", F.lit(BUNDLES)))
        .join(F.broadcast(alone), "text_hash", "left")
        .join(F.broadcast(bundled), "bundle", "left")
        .select("doc_id", "size", "text_hash", F.coalesce("alone", "bundled").alias("shard"))
    )
    return numbered(dealt, "shard", "doc_id", "slot")
