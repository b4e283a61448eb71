"""Events of users: what led to each one, and the sessions they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous_step(events: DataFrame) -> DataFrame:
    """``events`` (event_id, ts, user_id, event_type) with the user's latest earlier event of another type.

    Adds previous_id, previous_type and previous_ts.  Earlier means a smaller ``ts``; among
    events at the same time the largest id wins, then the last type.  Rows that lack a
    user, time or type have no previous event and are none.

    For every event two candidates are enough: the latest one before it, and the latest
    one of another type than that.  A user's events are cut into days, and each day is
    given the two candidates that the days before leave it.  A user with a large share of
    all events is therefore spread over as many tasks as there are days.
    """
    columns = ["event_id", "ts", "user_id", "event_type"]
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull()
    event = F.struct("ts", "event_id", "event_type").alias("event")
    rows = events.where(known).select("user_id", F.col("ts").cast("date").alias("day"), event)

    # The latest event of each type is all that later days can need of a day.
    latest = rows.groupBy("user_id", "day", "event.event_type").agg(F.max("event").alias("event")).drop("event_type")
    ends = _with_other(latest, "user_id").groupBy("user_id", "day").agg(F.max(F.struct("event", "other")).alias("end"))
    left = F.lag("end").over(Window.partitionBy("user_id").orderBy("day"))
    given = ends.withColumn("left", left).select("user_id", "day", F.explode(F.array("left.event", "left.other")).alias("event"))

    all_rows = rows.withColumn("given", F.lit(False)).union(given.where(F.col("event").isNotNull()).withColumn("given", F.lit(True)))
    before = F.expr("max(struct(event, other)) OVER (PARTITION BY user_id, day ORDER BY event.ts "
                    "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")
    found = _with_other(all_rows, "user_id", "day").withColumn("before", before).where(~F.col("given"))
    previous = F.when(F.col("before.event.event_type") != F.col("event.event_type"), F.col("before.event")).otherwise(F.col("before.other"))
    nothing = events.where(~known).select(*columns, F.lit(None), F.lit(None), F.lit(None))
    return (
        found.withColumn("previous", previous)
        .select("event.event_id", "event.ts", "user_id", "event.event_type", F.col("previous.event_id").alias("previous_id"),
                F.col("previous.event_type").alias("previous_type"), F.col("previous.ts").alias("previous_ts"))
        .union(nothing)
    )


def _with_other(rows: DataFrame, *group: str) -> DataFrame:
    """Adds ``other``: the latest event up to this one that has another type."""
    order = Window.partitionBy(*group).orderBy("event")
    last = F.lag("event").over(order)
    return rows.withColumn("last", last).withColumn("other", F.last(
        F.when(F.col("last.event_type") != F.col("event.event_type"), F.col("last")), ignorenulls=True).over(order)).drop("last")


def user_sessions(events: DataFrame, pause_hours: int = 6) -> DataFrame:
    """(user_id, session_start, session_end, events, purchases) of ``events`` (event_id, ts, user_id, event_type).

    A pause of more than ``pause_hours``, at least one, ends a user's session.  The last two
    columns count different event ids, of all events and of purchases.  Rows without a
    user or a time are left out.
    """
    return session_totals(with_session(events, pause_hours))


def session_totals(events: DataFrame) -> DataFrame:
    """The sessions of ``events`` that ``with_session`` has marked."""
    return events.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("event_id"))).alias("purchases"))


def with_session(events: DataFrame, pause_hours: int = 6) -> DataFrame:
    """``events`` that have a user and a time, with the ``session_start`` of their session.

    Events within one hour of the clock belong together, so sessions are found on one
    row per user and hour.  A user with very many events is still a short list.
    """
    hour = F.substring(F.col("ts").cast("string"), 1, 13)  # as written, so no time zone is involved
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withColumn("hour", hour)
    order = Window.partitionBy("user_id").orderBy("hour")
    before = F.lag("last").over(order)
    apart = before.isNull() | (F.col("first") - before > F.expr(f"INTERVAL {int(pause_hours)} HOURS"))
    hours = known.groupBy("user_id", "hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    starts = hours.withColumn("start", F.when(apart, F.col("first"))).select(
        "user_id", "hour", F.last("start", ignorenulls=True).over(order).alias("session_start"))
    return known.join(starts, ["user_id", "hour"]).drop("hour")
