"""Sessions and click-purchase matches over streams that stop, restart, repeat rows and deliver events late; all made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from ledgerline.streaming import events
from ledgerline.streaming.sources import parquet_stream

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"
START = dt.datetime(2024, 3, 1)


def waves(count, late_hours):
    """Events in order of arrival, which is up to ``late_hours`` after their time; a tenth arrive twice."""
    rng = random.Random(count)
    made = [(i, START + dt.timedelta(hours=rng.random() * 24 * 20), 1 if i % 3 == 0 else rng.randrange(2, 12), rng.choice(["click", "purchase", "view", None]))
            for i in range(count)]
    made += made[:: 10]
    made.sort(key=lambda e: e[1] + dt.timedelta(hours=rng.random() * late_hours))
    return made + [(-1, None, 1, "click"), (-2, START, None, "purchase")]


def arrive(spark, rows, landing, run):
    """Each of four waves lands as a file, and the job starts anew on the same checkpoint."""
    for i in range(4):
        part = rows[i * len(rows) // 4 : (i + 1) * len(rows) // 4]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run(parquet_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema))


def test_sessions_grow_join_and_close(spark):
    scratch = tempfile.mkdtemp(prefix="sessions-")
    rows = waves(500, late_hours=30)
    arrive(spark, rows, f"{scratch}/in", lambda stream: events.sessions(stream, f"{scratch}/out", f"{scratch}/ck", late_hours=30))
    want = []
    for user in {u for _, t, u, _ in rows if t and u}:
        mine = sorted({(t, i, k or "") for i, t, u, k in rows if u == user and t})
        session = [mine[0]]
        for event in [*mine[1:], (dt.datetime.max, 0, "")]:
            if event[0] - session[-1][0] > dt.timedelta(hours=6):
                want.append((user, session[0][0], session[-1][0], len({i for _, i, _ in session}), len({i for _, i, k in session if k == "purchase"})))
                session = []
            session.append(event)
    got = [tuple(r) for r in events.read_sessions(spark, f"{scratch}/out").collect()]
    assert sorted(got) == sorted(want) and len(want) > 50
    kept = events.read_dataset(spark, f"{scratch}/out/open").count()
    assert 0 < kept < len(rows) / 2  # closed sessions leave nothing behind


def test_purchases_that_follow_a_click(spark):
    scratch = tempfile.mkdtemp(prefix="clicks-")
    rows = waves(900, late_hours=20)
    edge = START + dt.timedelta(days=30)
    rows += [(900, edge, 50, "click"), (901, edge + dt.timedelta(hours=24), 50, "purchase"), (902, edge, 50, "purchase"),
             (903, edge + dt.timedelta(hours=24, seconds=1), 50, "purchase"), (904, edge - dt.timedelta(seconds=1), 50, "purchase")]
    schema = spark.createDataFrame([], SCHEMA).schema
    arrive(spark, rows, f"{scratch}/in", lambda stream: events.click_purchases(
        stream, parquet_stream(spark, f"{scratch}/in", schema), f"{scratch}/out", f"{scratch}/ck", lateness="6 days"))
    want = {(u, i, j, t, s) for i, t, u, k in rows if k == "click" and t for j, s, v, m in rows
            if m == "purchase" and u == v and s and t <= s <= t + dt.timedelta(hours=24)}
    got = [tuple(r) for r in events.read_click_purchases(spark, f"{scratch}/out").collect()]
    assert len(got) == len(want) > 100 and set(got) == want
    assert {(900, 901), (900, 902)} == {(i, j) for u, i, j, *_ in got if u == 50}
