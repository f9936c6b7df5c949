"""Late-data handling: five hand-derived scenarios and a brute-force replay of the view table."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators import lateness as L
from eventide.plans import arrival
from tests.conftest import data_root

EPOCH = dt.datetime(1970, 1, 1)

# (delay ms, lateness ms, arrivals as (event id, event time ms), id lists emitted for window [0, 5000))
SCENARIOS = [
    (0, 2000, [(11, 6998), (4, 4999), (3, 3999), (2, 2999), (1, 199)],
     [[4], [4, 3], [4, 3, 2], [4, 3, 2, 1]]),
    (0, 2000, [(12, 6999), (11, 6998), (4, 4999), (3, 3999), (2, 2999), (1, 1999)], []),
    (0, 2000, [(11, 6998), (4, 4999), (3, 3999), (12, 6999), (2, 2999), (1, 1999)], [[4], [4, 3]]),
    (2000, 0, [(1, 1999), (2, 2999), (3, 3999), (11, 6998), (4, 4999), (12, 6999)], [[1, 2, 3, 4]]),
    (2000, 2000, [(1, 1999), (2, 2999), (3, 3999), (11, 6998), (12, 6999), (4, 4999)],
     [[1, 2, 3], [1, 2, 3, 4]]),
]


@pytest.mark.parametrize("delay, lateness, arrivals, emissions", SCENARIOS)
def test_lateness_scenarios(spark, delay, lateness, arrivals, emissions):
    rows = [(0, i, EPOCH + dt.timedelta(seconds=i), EPOCH + dt.timedelta(milliseconds=ms), eid)
            for i, (eid, ms) in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "feed_id int, seq bigint, arrival_ts timestamp, start_ts timestamp, "
                                     "event_id bigint")
    labelled = L.classify_lateness(df, "feed_id", ("arrival_ts", "seq"), "start_ts", 5_000_000,
                                   delay * 1000, lateness * 1000, bucket_seconds=2)
    fired = L.window_firings(labelled, "feed_id", ("arrival_ts", "seq"), F.col("event_id"))
    got = sorted((r.emission_no, r.views, r.total_dwell_ms) for r in
                 fired.where(F.col("window_start") == EPOCH).collect())
    want = [(i + 1, len(ids), sum(ids)) for i, ids in enumerate(emissions)]
    assert got == want


def replay_firings(views: pd.DataFrame, size_us, delay_us, lateness_us):
    """Row-by-row replay: label, add, fire when progress passes a window, re-fire on late rows."""
    out = []
    for feed, rows in views.sort_values(["arrival_ts", "seq"], kind="stable").groupby("feed_id"):
        progress = None
        windows = {}
        for r in rows.itertuples(index=False):
            t = int(r.start_us)
            ws = t - t % size_us
            e = ws + size_us - 1000
            status = ("dropped" if progress is not None and progress >= e + lateness_us else
                      "late" if progress is not None and progress >= e else "on_time")
            if status != "dropped":
                w = windows.setdefault(ws, {"n": 0, "nn": 0, "s": 0, "fired": 0})
                w["n"] += 1
                if not pd.isna(r.dwell):
                    w["nn"] += 1
                    w["s"] += int(r.dwell)
                if status == "late":
                    w["fired"] += 1
                    out.append((feed, ws, w["fired"], w["n"], w["s"] if w["nn"] else None))
            top = t - delay_us
            progress = top if progress is None else max(progress, top)
            for ws2, w in windows.items():
                if not w["fired"] and progress >= ws2 + size_us - 1000:
                    w["fired"] = 1
                    out.append((feed, ws2, 1, w["n"], w["s"] if w["nn"] else None))
        for ws2, w in windows.items():
            if not w["fired"]:
                out.append((feed, ws2, 1, w["n"], w["s"] if w["nn"] else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_late_window_updates_match_replay(spark, dataset):
    root = os.path.join(data_root(), dataset)
    got = arrival.late_window_updates(spark, root).select(
        "feed_id", (F.unix_micros("window_start")).alias("ws"), "emission_no", "views", "total_dwell_ms")
    got = sorted((tuple(r) for r in got.collect()), key=repr)
    views = spark.read.parquet(f"{root}/page_views.parquet").select(
        "feed_id", "seq", "arrival_ts", F.unix_micros("start_ts").alias("start_us"),
        (F.unix_millis("end_ts") - F.unix_millis("start_ts")).alias("dwell")).toPandas()
    want = replay_firings(views, 3_600_000_000, 600_000_000, 1_800_000_000)
    assert got == want


def test_periodic_progress_numbering_from_zero(spark, small_root):
    views = spark.read.parquet(f"{small_root}/page_views.parquet").select(
        "seq", "feed_id", F.unix_micros("start_ts").alias("t"), "arrival_ts").toPandas()
    views = views.sort_values(["arrival_ts", "seq"], kind="stable")
    want = []
    for feed, rows in views.groupby("feed_id"):
        progress, top = None, None
        for number, r in enumerate(rows.itertuples(index=False)):
            end = r.t - r.t % 60_000_000 + 60_000_000 - 1000
            want.append((int(r.seq), int(feed), progress, progress is None or progress < end))
            top = r.t if top is None else max(top, r.t)
            if number % 5 == 0:
                progress = top
    got = arrival.periodic_progress(spark, small_root, first_number=0).select(
        "seq", "feed_id", F.unix_micros("progress_ts").alias("p"), "on_time").collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(want, key=repr)


def test_dropped_views_are_picked_without_a_shuffle(spark, scratch, capsys):
    """Made-up rows of two sources; some come twice, and some arrive hours late."""
    late = F.when(F.col("id") % 7 == 0, (F.col("id") * 37) % 20_000).otherwise(0)
    rows = spark.range(600).select(
        (F.col("id") % 2).cast("int").alias("feed_id"), F.col("id").alias("seq"), F.timestamp_seconds(1741300000 + F.col("id") * 60).alias("arrival_ts"),
        F.timestamp_seconds(1741300000 + F.col("id") * 60 - late).alias("start_ts"), F.lit("whole row").alias("topic"))
    rows = rows.unionByName(rows.where("seq % 14 = 0"))
    order = ["arrival_ts", "seq"]
    labelled = L.classify_lateness(rows)
    L.first_dropped(labelled, "feed_id", order).write.parquet(os.path.join(scratch, "first"))
    got = L.dropped_rows(rows, spark.read.parquet(os.path.join(scratch, "first")), "feed_id", order)
    want = labelled.where("status = 'dropped'").select(got.columns)
    assert want.count() > 20
    assert sorted(got.collect()) == sorted(want.collect())
    got.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
