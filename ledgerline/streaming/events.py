"""Streams of user events: growing sessions, and purchases that follow a click."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.events import session_totals, user_sessions, with_session
from ledgerline.plans.snapshots import dataset_exists
from ledgerline.sinks.parquet import replace_dataset
from ledgerline.sources.parquet import read_dataset
from ledgerline.streaming.jobs import available_now, run

EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type")


def sessions(events: DataFrame, location: str, checkpoint: str, pause_hours: int = 6, late_hours: int = 72) -> None:
    """Keep the users' sessions current while events stream in; ``read_sessions`` gives them.

    The events of sessions that can still grow are kept as a dataset.  Each micro-batch
    joins them, so a late event can extend a session or make two into one.  A session
    is closed, and its events are dropped, once the newest event is later than its end by
    the pause and ``late_hours``.  Events later than that start a session of their own.

    Open events name the last batch in them, and a batch's closed sessions replace those
    that the same batch wrote before, so a batch that runs again changes nothing.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark, fresh = batch.sparkSession, batch.select(*EVENT_COLUMNS)
        if dataset_exists(spark, f"{location}/open"):
            kept = read_dataset(spark, f"{location}/open")
            last = kept.agg(F.max("batch_id")).first()[0]
            if last is not None and last >= batch_id:
                return
            fresh = kept.select(*EVENT_COLUMNS).union(fresh)
        grown = with_session(fresh.distinct(), pause_hours)
        ends = grown.groupBy("user_id", "session_start").agg(F.max("ts").alias("end"))
        newest = ends.agg(F.max("end").cast("string")).first()[0]
        over = F.col("end") < F.lit(newest).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(pause_hours) + int(late_hours)} HOURS")
        marked = grown.join(ends.select("user_id", "session_start", over.alias("over")), ["user_id", "session_start"])
        number = F.lit(batch_id).cast("bigint").alias("batch_id")
        closed = session_totals(marked.where("over")).select("*", number)
        closed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{location}/closed")
        replace_dataset(marked.where("not over").select(*EVENT_COLUMNS, number), f"{location}/open")

    run(available_now(events, checkpoint).foreachBatch(add).start())


def read_sessions(spark: SparkSession, location: str, pause_hours: int = 6) -> DataFrame:
    """All sessions as of the last micro-batch, those that can still grow included."""
    grown = user_sessions(read_dataset(spark, f"{location}/open"), pause_hours)
    closed = spark.read.schema(grown.schema).parquet(f"{location}/closed")
    return closed.select(*grown.columns).union(grown)


def click_purchases(events: DataFrame, purchases: DataFrame, location: str, checkpoint: str,
                    within: str = "24 hours", lateness: str = "3 days") -> None:
    """Match two streams of events: each click with the user's purchases up to ``within`` after it.

    Both streams may be late by ``lateness``.  A click leaves the state once no purchase in
    time for it can arrive any more, a purchase once no click before it can.  Matches
    are appended as they are found; ``read_click_purchases`` gives each one once.
    """
    # Watermarks need an instant, so the zone-free time is read as UTC.
    instant: Column = F.concat(F.col("ts").cast("string"), F.lit("Z")).cast("timestamp")
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    clicks, bought = (
        df.where(known & (F.col("event_type") == kind)).select(
            F.col("user_id").alias(f"{side}_user"), F.col("event_id").alias(f"{side}_id"), F.col("ts").alias(f"{side}_ts"),
            instant.alias(f"{side}_at")).withWatermark(f"{side}_at", lateness)
        for df, kind, side in ((events, "click", "click"), (purchases, "purchase", "purchase"))
    )
    matched = clicks.join(bought, F.expr(
        f"click_user = purchase_user AND purchase_at >= click_at AND purchase_at <= click_at + INTERVAL {within}"))
    found = matched.select(F.col("click_user").alias("user_id"), "click_id", "purchase_id", "click_ts", "purchase_ts")
    run(available_now(found, checkpoint).outputMode("append").format("parquet").start(location))


def read_click_purchases(spark: SparkSession, location: str) -> DataFrame:
    """The matches found so far; repeated events don't repeat them."""
    return spark.read.parquet(location).distinct()
