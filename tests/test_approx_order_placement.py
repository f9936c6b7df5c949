"""Approximate answers within their error bounds; ordering and placement outputs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import clickstream
from tests.compare import duck
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_unique_readers_within_bounds(spark, dataset):
    root = os.path.join(data_root(), dataset)
    got = {(r.day, r.section): r.readers for r in clickstream.daily_unique_readers_approx(spark, root).collect()}
    exact = duck(root).execute("""
        SELECT CAST(start_ts AT TIME ZONE 'UTC' AS DATE) AS day, section, count(DISTINCT p."user".uuid) AS n
        FROM page_views p GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    close = 0
    for day, section, n in exact:
        est = got[(day, section)]
        if n <= 100:
            assert est == n, (day, section, est, n)
        if abs(est - n) <= 0.05 * n:
            close += 1
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_dwell_quantiles_rank_error(spark, dataset):
    root = os.path.join(data_root(), dataset)
    got = {r.section: r for r in clickstream.dwell_quantiles_approx(spark, root).collect()}
    con = duck(root)
    for section, r in got.items():
        values = sorted(v for (v,) in con.execute(
            "SELECT epoch_ms(end_ts) - epoch_ms(start_ts) FROM page_views WHERE end_ts IS NOT NULL AND section = ?",
            [section]).fetchall())
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack, (section, q, v, lo, hi, target)


def test_views_ordered_by_topic_order(spark, odd_root):
    rows = clickstream.views_ordered_by_topic(spark, odd_root).collect()
    topics = [r.topic for r in rows]
    nulls = sum(t is None for t in topics)
    assert all(t is None for t in topics[:nulls])
    rest = topics[nulls:]
    assert rest == sorted(rest, key=lambda s: [ord(c) for c in s])
    assert len(rows) == spark.read.parquet(f"{odd_root}/page_views.parquet").count()


def test_partition_by_expression_places_rows(spark, small_root, scratch):
    out = os.path.join(scratch, "placed")
    df = clickstream.partition_by_expression(spark, small_root, out=out)
    folders = sorted(p for p in os.listdir(out) if p.startswith("partition="))
    assert folders == [f"partition={i}" for i in range(4)]
    bad = df.where(F.col("partition") != F.pmod(F.floor(F.col("page_id") / 2), F.lit(4))).count()
    assert bad == 0
    from eventide.operators.relational import partition_by_expr
    views = spark.read.parquet(f"{small_root}/page_views.parquet").select("page_id")
    placed = partition_by_expr(views, 4, F.pmod(F.floor(F.col("page_id") / 2), F.lit(4)))
    assert placed.where(F.spark_partition_id() != F.col("partition")).count() == 0


def test_route_by_device_writes_each_route(spark, small_root, scratch):
    out = os.path.join(scratch, "routes")
    df = clickstream.route_by_device(spark, small_root, out=out)
    assert sorted(p for p in os.listdir(out) if p.startswith("route=")) == ["route=b", "route=m"]
    mobile = spark.read.parquet(f"{out}/route=m")
    assert mobile.where(F.lower("device_type") != "mobile").count() == 0
    assert df.count() == spark.read.parquet(f"{small_root}/page_views.parquet").count()


def test_sort_groups_clusters_and_orders(spark, small_root):
    from eventide.operators.relational import sort_groups
    views = spark.read.parquet(f"{small_root}/page_views.parquet").select("section", "start_ts", "seq")
    rows = sort_groups(views, ["section"], ["start_ts", "seq"]).select(
        F.spark_partition_id().alias("p"), "section", "start_ts", "seq").collect()
    parts = {}
    for r in rows:
        parts.setdefault(r.p, []).append((r.section, r.start_ts, r.seq))
    homes = {}
    for p, items in parts.items():
        assert items == sorted(items)
        for section, _, _ in items:
            assert homes.setdefault(section, p) == p


def test_project_user_and_split_routes(spark, small_root):
    from eventide.operators.relational import project_user, route_by_device, split_routes
    views = spark.read.parquet(f"{small_root}/page_views.parquet")
    lifted = project_user(views, "uuid", "ip_address").select("uuid", "ip_address", "user")
    assert lifted.where(F.col("uuid") != F.col("user.uuid")).count() == 0
    routes = split_routes(route_by_device(views))
    assert set(routes) == {"m", "b"}
    assert sum(df.count() for df in routes.values()) == views.count()


def test_hits_stream_matches_batch(spark, small_root, scratch):
    from eventide.plans import windows as batch_windows
    from eventide.sources.tables import PAGE_VIEWS
    from eventide.streaming import windows as SW
    from eventide.streaming.runner import run_available
    from eventide.streaming.sources import signal_end_of_input, stream_table, with_control

    control = os.path.join(scratch, "control")
    views = with_control(spark, stream_table(spark, small_root, "page_views"), control)
    signal_end_of_input(spark, control, PAGE_VIEWS, "start_ts")
    hits = SW.hits_stream(views.select(F.col("user.ip_address").alias("ip_address"), "start_ts"),
                          "ip_address", "start_ts", "5 seconds", "2 seconds", 5)
    out = os.path.join(scratch, "hits")
    run_available(hits.writeStream.format("parquet").option("path", f"{out}/rows").outputMode("append"),
                  f"{out}/checkpoint")
    got = spark.read.parquet(f"{out}/rows")
    want = batch_windows.detect_bots(spark, small_root)
    from tests.compare import spark_rows
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)
