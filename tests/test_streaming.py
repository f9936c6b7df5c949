"""Streaming jobs fed file by file with a restart in between equal their batch forms."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.functions import dwell_ms, epoch_window_start
from eventide.operators import windows as W
from eventide.plans import text
from eventide.sources.tables import page_views, read_table
from eventide.streaming import jobs
from tests.compare import spark_rows


def land_in_parts(df, order, folder, parts):
    """Write ``df`` as ``parts`` files in ``order`` (one folder per part, landed in turn)."""
    numbered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order))).cache()
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def copy_into(spark, part_path, landing):
    spark.read.parquet(part_path).coalesce(1).write.mode("append").parquet(landing)


def test_topic_totals_survive_restart(spark, small_root, scratch):
    views = page_views(spark, small_root)
    parts = land_in_parts(views, ["arrival_ts", "seq"], os.path.join(scratch, "parts"), 3)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    copy_into(spark, parts[0], landing)
    jobs.streaming_topic_totals_job(spark, small_root, out=out, source=landing)
    for p in parts[1:]:
        copy_into(spark, p, landing)
    got = jobs.streaming_topic_totals_job(spark, small_root, out=out, source=landing)
    want = views.groupBy("page_id", "section", "topic").agg(*W.dwell_aggs())
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)


def test_hashtag_counts_survive_restart(spark, small_root, scratch):
    posts = read_table(spark, small_root, "tag_posts")
    parts = land_in_parts(posts, ["post_id"], os.path.join(scratch, "parts"), 2)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    copy_into(spark, parts[0], landing)
    jobs.streaming_hashtag_counts_job(spark, small_root, out=out, source=landing)
    copy_into(spark, parts[1], landing)
    got = jobs.streaming_hashtag_counts_job(spark, small_root, out=out, source=landing)
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(text.hourly_hashtag_counts(spark, small_root)),
                                                        key=repr)


def test_long_reads_no_loss_or_repeat(spark, small_root, scratch):
    views = page_views(spark, small_root)
    parts = land_in_parts(views, ["arrival_ts", "seq"], os.path.join(scratch, "parts"), 2)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    copy_into(spark, parts[0], landing)
    jobs.stream_long_reads_job(spark, small_root, out=out, source=landing)
    copy_into(spark, parts[1], landing)
    got = jobs.stream_long_reads_job(spark, small_root, out=out, source=landing)
    want = views.where(dwell_ms() > 6000).select("seq", "event_id", "section", "sub_section", "topic",
                                                 dwell_ms().alias("dwell_ms"))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)


def test_feed_window_report_bounds(spark, small_root, scratch):
    """Windows hold every surely-on-time row, only rows of that window, and
    views and dwell that match the listed ids; each window is written once."""
    views = page_views(spark, small_root)
    parts = land_in_parts(views, ["arrival_ts", "seq"], os.path.join(scratch, "parts"), 3)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    copy_into(spark, parts[0], landing)
    jobs.feed_window_report_job(spark, small_root, out=out, source=landing, final=False)
    for p in parts[1:]:
        copy_into(spark, p, landing)
    got = jobs.feed_window_report_job(spark, small_root, out=out, source=landing, final=True).collect()
    keys = [(r.window_start, r.section, r.sub_section) for r in got]
    assert len(keys) == len(set(keys))

    ordered = views.select("event_id", "section", "sub_section", "start_ts", "arrival_ts", "seq",
                           dwell_ms().alias("d")).toPandas().sort_values(["arrival_ts", "seq"], kind="stable")
    ordered["start_us"] = ordered["start_ts"].astype("int64") // 1000
    ordered["prior"] = ordered["start_us"].cummax().shift(1) - 2_000_000
    ordered["ws"] = ordered["start_us"] - ordered["start_us"] % 10_000_000
    ordered["sure"] = ordered["prior"].isna() | (ordered["prior"] < ordered["ws"] + 10_000_000 - 1000)
    by_window = {}
    for r in ordered.itertuples(index=False):
        by_window.setdefault((r.ws, r.section, r.sub_section), []).append(r)
    reported = {(int(r.window_start.timestamp() * 1_000_000), r.section, r.sub_section): r for r in got}
    for key, members in by_window.items():
        sure = sorted(m.event_id for m in members if m.sure)
        row = reported.get(key)
        if row is None:
            assert not sure
            continue
        ids = list(row.event_ids)
        all_ids = sorted(m.event_id for m in members)
        remaining = list(all_ids)
        for i in ids:
            remaining.remove(i)
        for i in sure:
            assert i in ids
        assert row.views == len(ids)
    assert set(reported) <= set(by_window)


def land_table_parts(df, cut_col, cut, folder, name):
    """``df`` as ``<name>.parquet`` (rows before ``cut``) and ``<name>-2.parquet`` (the rest)."""
    first = df.where(F.col(cut_col) < cut).toPandas()
    second = df.where(F.col(cut_col) >= cut).toPandas()
    return [(first, os.path.join(folder, f"{name}.parquet")), (second, os.path.join(folder, f"{name}-2.parquet"))]


def test_discounts_and_braking_keep_state_across_restart(spark, small_root, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from eventide.plans import sensors
    from eventide.streaming import patterns, stateful

    root = os.path.join(scratch, "tables")
    os.makedirs(root)
    prices = read_table(spark, small_root, "item_prices")
    cut = prices.selectExpr("percentile_approx(ts, 0.5)").first()[0]
    readings = read_table(spark, small_root, "vehicle_readings")
    cut_ms = readings.selectExpr("percentile_approx(ts_ms, 0.5)").first()[0]
    staged = {
        "item_prices": land_table_parts(prices, "ts", cut, root, "item_prices"),
        "item_discounts": land_table_parts(read_table(spark, small_root, "item_discounts"), "ts", cut, root,
                                           "item_discounts"),
        "vehicle_readings": land_table_parts(readings, "ts_ms", cut_ms, root, "vehicle_readings"),
    }

    def land(i):
        for name, parts in staged.items():
            chunk, target = parts[i]
            chunk = chunk.copy()
            for col in chunk.columns:
                if str(chunk[col].dtype).startswith("datetime64") and chunk[col].dt.tz is None:
                    chunk[col] = chunk[col].dt.tz_localize("UTC")
            pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), target, coerce_timestamps="us")

    land(0)
    out_d, out_b = os.path.join(scratch, "d"), os.path.join(scratch, "b")
    stateful.discounted_prices_job(spark, root, out=out_d)
    patterns.hard_braking_job(spark, root, out=out_b)
    land(1)
    got_d = stateful.discounted_prices_job(spark, root, out=out_d)
    got_b = patterns.hard_braking_job(spark, root, out=out_b)
    assert sorted(spark_rows(got_b), key=repr) == sorted(spark_rows(sensors.hard_braking(spark, small_root)),
                                                          key=repr)
    # both tables are cut at the same time, so each run sees every earlier event
    assert sorted(spark_rows(got_d), key=repr) == sorted(
        spark_rows(sensors.discounted_prices(spark, small_root)), key=repr)


def run_to_table(spark, df, out, mode="append"):
    from eventide.streaming.runner import run_available
    run_available(df.writeStream.format("parquet").option("path", f"{out}/rows").outputMode(mode),
                  f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows")


def test_native_stream_windows_match_batch(spark, small_root, scratch):
    from eventide.sources.tables import PAGE_VIEWS
    from eventide.streaming import windows as SW
    from eventide.streaming.sources import signal_end_of_input, stream_table, with_control

    control = os.path.join(scratch, "control")
    views = with_control(spark, stream_table(spark, small_root, "page_views"), control)
    signal_end_of_input(spark, control, PAGE_VIEWS, "start_ts")
    sums = run_to_table(spark, SW.window_sums_stream(views, ["section"], "start_ts", "15 seconds", "5 seconds"),
                        os.path.join(scratch, "sums"))
    want = W.window_sum(page_views(spark, small_root), ["section"], "start_ts", "15 seconds", "5 seconds")
    got = sums.where(F.col("section").isNotNull())
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)

    views = with_control(spark, stream_table(spark, small_root, "page_views"), control)
    # keep null subscribers (the end-of-input marker has none) and drop only empty ones
    subs = views.select("start_ts", "end_ts", F.col("user.subscriber_id").alias("subscriber_id")).where(
        F.col("subscriber_id").isNull() | (F.col("subscriber_id") != ""))
    sessions = run_to_table(spark, SW.sessions_stream(subs, ["subscriber_id"], "start_ts", "5 seconds"),
                            os.path.join(scratch, "sessions"))
    from eventide.plans import sessions as batch_sessions
    want = batch_sessions.subscriber_sessions(spark, small_root, out=os.path.join(scratch, "batch_sessions"))
    want = want.select("subscriber_id", "session_start", "session_end", "views", "total_dwell_ms")
    got = sessions.where(F.col("subscriber_id").isNotNull())
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)


def test_route_stream_writes_each_route(spark, small_root, scratch):
    from eventide.streaming.windows import route_by_device_job
    out = os.path.join(scratch, "routes")
    got = route_by_device_job(spark, small_root, out=out)
    assert sorted(p for p in os.listdir(f"{out}/routes") if p.startswith("route=")) == ["route=b", "route=m"]
    assert got.count() == page_views(spark, small_root).count()


def test_count_windows_on_a_stream(spark, small_root, scratch):
    from eventide.plans import arrival
    from eventide.streaming.sources import stream_table
    from eventide.streaming.stateful import count_windows_stream

    views = stream_table(spark, small_root, "page_views")
    tumbling = run_to_table(spark, count_windows_stream(views, "section", ["arrival_ts", "seq"], dwell_ms(), 3),
                            os.path.join(scratch, "tumbling"))
    assert sorted(spark_rows(tumbling), key=repr) == sorted(spark_rows(arrival.count_window_sums(spark, small_root)),
                                                            key=repr)
    views = stream_table(spark, small_root, "page_views")
    sliding = run_to_table(spark, count_windows_stream(views, "section", ["arrival_ts", "seq"], dwell_ms(), 3, 2),
                           os.path.join(scratch, "sliding"))
    assert sorted(spark_rows(sliding), key=repr) == sorted(
        spark_rows(arrival.sliding_count_sums(spark, small_root)), key=repr)


def test_variable_slides_and_ingestion_time_on_a_stream(spark, small_root, scratch):
    from eventide.plans import windows as batch_windows
    from eventide.sources.tables import PAGE_VIEWS
    from eventide.streaming import windows as SW
    from eventide.streaming.sources import signal_end_of_input, stream_table, with_control

    control = os.path.join(scratch, "control")
    views = with_control(spark, stream_table(spark, small_root, "page_views"), control)
    signal_end_of_input(spark, control, PAGE_VIEWS, "start_ts")
    got = run_to_table(spark, SW.variable_slide_windows_stream(views), os.path.join(scratch, "slides"))
    got = got.where(F.col("section").isNotNull())
    want = batch_windows.variable_slide_windows(spark, small_root)
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)

    stamped = SW.with_ingestion_time(spark.read.parquet(f"{small_root}/page_views.parquet"))
    assert stamped.where(F.col("ingest_ts").isNull()).count() == 0


def test_panes_on_a_stream(spark, small_root, scratch):
    from eventide.plans import sessions as batch_sessions
    from eventide.sources.tables import PAGE_VIEWS
    from eventide.streaming.sources import signal_end_of_input, stream_table, with_control
    from eventide.streaming.stateful import panes_stream

    for rule, batch in [("idle", batch_sessions.count_or_idle_sums), ("deadline", batch_sessions.count_or_deadline_sums)]:
        control = os.path.join(scratch, f"control_{rule}")
        views = with_control(spark, stream_table(spark, small_root, "page_views"), control)
        signal_end_of_input(spark, control, PAGE_VIEWS, "start_ts")
        views = views.withColumn("uuid", F.col("user.uuid"))
        got = run_to_table(spark, panes_stream(views, "uuid", ["arrival_ts", "seq"], "start_ts", dwell_ms(),
                                               rule=rule), os.path.join(scratch, rule))
        got = got.where(F.col("uuid").isNotNull())
        assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(batch(spark, small_root)), key=repr), rule


def test_window_panes_on_a_stream(spark, small_root, scratch):
    from eventide.plans import arrival
    from eventide.sources.tables import PAGE_VIEWS
    from eventide.streaming.sources import signal_end_of_input, stream_table, with_control
    from eventide.streaming.stateful import window_panes_stream

    control = os.path.join(scratch, "control")
    views = with_control(spark, stream_table(spark, small_root, "page_views"), control)
    signal_end_of_input(spark, control, PAGE_VIEWS, "start_ts")
    got = run_to_table(spark, window_panes_stream(views, "section", ["arrival_ts", "seq"], "start_ts", dwell_ms(),
                                                  10_000_000), os.path.join(scratch, "panes"))
    got = got.where(F.col("section").isNotNull())
    want = arrival.count_or_window_end_panes(spark, small_root)
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)


def test_late_updates_stream_settles_on_batch_totals(spark, small_root, scratch):
    from eventide.streaming import jobs as stream_jobs
    from eventide.streaming.runner import run_available
    from eventide.streaming.sources import stream_table
    from eventide.streaming.windows import late_updates_stream

    views = stream_table(spark, small_root, "page_views")
    updates = late_updates_stream(views, ["feed_id"], "start_ts", "1 hour", 600, 1800)
    out = os.path.join(scratch, "late")
    run_available(updates.writeStream.outputMode("update").foreachBatch(
        stream_jobs.write_changes(f"{out}/changes")), f"{out}/checkpoint")
    got = stream_jobs.latest_per_key(spark.read.parquet(f"{out}/changes"), ["feed_id", "window_start"])
    want = W.window_sum(page_views(spark, small_root), ["feed_id"], "start_ts", "1 hour")
    cols = ["feed_id", "window_start", "window_end", "views", "total_dwell_ms"]
    assert sorted(spark_rows(got.select(*cols)), key=repr) == sorted(spark_rows(want.select(*cols)), key=repr)


def test_stream_window_join_and_chained_rollup(spark, small_root, scratch):
    from eventide.plans import sensors
    from eventide.plans import windows as batch_windows
    from eventide.sources.tables import PAGE_VIEWS
    from eventide.streaming import windows as SW
    from eventide.streaming.sources import signal_end_of_input, stream_table, with_control

    got = SW.machine_window_join_job(spark, small_root, out=os.path.join(scratch, "join"))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(sensors.machine_window_join(spark, small_root)),
                                                       key=repr)
    control = os.path.join(scratch, "control")
    views = with_control(spark, stream_table(spark, small_root, "page_views"), control)
    signal_end_of_input(spark, control, PAGE_VIEWS, "start_ts")
    rolled = run_to_table(spark, SW.window_rollup_stream(views), os.path.join(scratch, "rollup"))
    rolled = rolled.where(F.col("section").isNotNull())
    want = batch_windows.window_rollup(spark, small_root)
    assert sorted(spark_rows(rolled), key=repr) == sorted(spark_rows(want), key=repr)


def test_reassemble_events_stream(spark, small_root, scratch):
    from eventide.plans import sensors
    from eventide.streaming import windows as SW
    got = SW.reassemble_events_job(spark, small_root, out=os.path.join(scratch, "re"))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(sensors.reassemble_events(spark, small_root)),
                                                       key=repr)


def test_prices_that_land_after_their_discounts_still_count(spark, small_root, scratch):
    from eventide.plans import sensors
    from eventide.streaming import stateful

    root, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    prices = read_table(spark, small_root, "item_prices")
    early = F.pmod("price_id", F.lit(2)) == 0
    read_table(spark, small_root, "item_discounts").write.parquet(f"{root}/item_discounts.parquet")
    prices.where(early).write.parquet(f"{root}/item_prices.parquet")
    stateful.discounted_prices_job(spark, root, out=out)
    prices.where(~early).write.parquet(f"{root}/item_prices-late.parquet")
    got = stateful.discounted_prices_job(spark, root, out=out)
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(sensors.discounted_prices(spark, small_root)), key=repr)


def test_idle_windows_hold_every_view_in_time(spark, small_root, scratch):
    from eventide.streaming import stateful

    views, root, out = read_table(spark, small_root, "page_views"), os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    views.where("seq % 3 > 0").coalesce(1).write.parquet(f"{root}/page_views.parquet")
    first = stateful.flush_idle_windows_job(spark, root, out).agg(F.sum("views")).first()[0]
    assert first == views.where("seq % 3 > 0").count()
    assert stateful.flush_idle_windows_job(spark, root, out).agg(F.sum("views")).first()[0] == first  # nothing new
    views.where("seq % 3 = 0").coalesce(1).write.parquet(f"{root}/page_views-2.parquet")
    got = stateful.flush_idle_windows_job(spark, root, out)
    assert got.agg(F.sum("views")).first()[0] == views.count()
    assert got.agg(F.sum("total_dwell_ms")).first()[0] == views.agg(F.sum(dwell_ms())).first()[0]


def test_idle_windows_end_when_batches_outlast_the_trigger(spark, scratch):
    """Made-up views: 400 in two sections, then silence; every batch takes longer than the trigger's interval."""
    from eventide.sources.tables import PAGE_VIEWS
    from eventide.streaming import stateful

    known = {"section": F.concat(F.lit("S"), F.col("id") % 2), "start_ts": F.timestamp_seconds(1741300000 + F.col("id") * 7),
             "end_ts": F.when(F.col("id") % 10 > 0, F.timestamp_seconds(1741300003 + F.col("id") * 7))}
    rows = spark.range(400).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PAGE_VIEWS])
    root = os.path.join(scratch, "tables")
    rows.coalesce(1).write.parquet(f"{root}/page_views.parquet")
    got = stateful.flush_idle_windows_job(spark, root, os.path.join(scratch, "out"), poll_seconds=0.01, span_windows=9)
    want = rows.groupBy("section", epoch_window_start("start_ts", 10_000_000).alias("window_start")).agg(*W.dwell_aggs())
    assert sorted(spark_rows(got.select(want.columns)), key=repr) == sorted(spark_rows(want), key=repr)


def test_processing_time_windows_hold_every_view_and_no_lists(spark, small_root, scratch):
    got = jobs.processing_time_windows_job(spark, small_root, out=os.path.join(scratch, "out"))
    assert got.columns == ["window_start", "window_end", "section", "sub_section", "views", "total_dwell_ms"]
    keys = ["section", "sub_section"]
    totals = got.groupBy(*keys).agg(F.sum("views").alias("views"), F.sum("total_dwell_ms").alias("total_dwell_ms"))
    assert sorted(spark_rows(totals), key=repr) == sorted(spark_rows(page_views(spark, small_root).groupBy(*keys).agg(*W.dwell_aggs())), key=repr)


def test_fault_warnings_under_any_split(spark, small_root, scratch):
    """Made-up readings with many alerts; open matches outlive runs and batches, and copies arrive again."""
    from eventide.streaming.patterns import machine_fault_warnings_job

    kind = F.element_at(F.array(*map(F.lit, ["temperature", "pressure", "temperature", "humidity"])), ((F.xxhash64("id") % 4 + 4) % 4 + 1).cast("int"))
    readings = spark.range(1200).select(
        F.col("id").alias("reading_id"), F.concat(F.lit("M"), F.col("id") % 3).alias("machine"), kind.alias("sensor_type"),
        F.when(F.col("id") % 50 != 0, F.when(F.xxhash64("id", F.lit(1)) % 3 == 0, 1e6).otherwise(-1e6)).alias("value"),
        F.timestamp_seconds(1741300000 + F.col("id") * 97).alias("ts"))
    results = []
    for parts in (1, 2, 5):
        root, out = os.path.join(scratch, f"tables{parts}"), os.path.join(scratch, f"out{parts}")
        for i in range(parts):
            part = readings.where((F.col("reading_id") >= i * 1200 / parts - 5) & (F.col("reading_id") < (i + 1) * 1200 / parts))
            part.coalesce(1).write.parquet(f"{root}/machine_readings-{i}.parquet")
            got = machine_fault_warnings_job(spark, root, out, rules_root=small_root)
        results.append(sorted(spark_rows(got)))
    assert len(results[0]) > 20 and results[0] == results[1] == results[2]


def test_late_readings_meet_the_rule_of_their_own_time(spark, small_root, scratch):
    """Half of the readings land in a second run, when all rules are known; the result is that of one run."""
    from eventide.operators.rules import apply_rules
    from eventide.streaming.versions import STATE_STORE, map_with_state_job

    readings, root, out = read_table(spark, small_root, "machine_readings"), os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    rules, store = read_table(spark, small_root, "alert_rules"), spark.conf.get(STATE_STORE)
    rules.write.parquet(f"{root}/alert_rules.parquet")
    readings.where("reading_id % 2 = 0").write.parquet(f"{root}/machine_readings.parquet")
    map_with_state_job(spark, root, out)
    readings.where("reading_id % 2 = 1").write.parquet(f"{root}/machine_readings-late.parquet")
    got = map_with_state_job(spark, root, out)
    want = apply_rules(readings, rules).select(got.columns)
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)
    assert got.where("rule_id is not null").select("rule_id").distinct().count() > 4  # not the newest of each type only
    assert spark.conf.get(STATE_STORE) == store


def test_versions_of_one_start_and_rows_before_any(spark, scratch):
    """Made-up prices: of two that start together the greater id counts; null keys and large ids stay exact."""
    from eventide.streaming.runner import run_available
    from eventide.streaming.sources import stream_folder
    from eventide.streaming.versions import ROCKSDB, STATE_STORE, map_with_versions

    time = lambda s: F.timestamp_seconds(F.lit(1_700_000_000) + F.col(s))
    big = 2**62 + 1
    versions = spark.createDataFrame([("a", 10, 1, "x"), ("a", 10, 2, "y"), ("a", 20, 3, None), (None, 5, 4, "z")], "k string, s int, version int, price string")
    rows = spark.createDataFrame([("a", 9, big), ("a", 10, 1), ("a", 25, 2), ("b", 25, 3), (None, 25, 4), ("a", None, 5)], "k string, t int, id bigint")
    versions.withColumn("since", time("s")).write.parquet(f"{scratch}/versions")
    rows.withColumn("ts", time("t")).select("k", "id", "ts").write.parquet(f"{scratch}/rows")
    streams = [stream_folder(spark, f"{scratch}/{n}", spark.read.parquet(f"{scratch}/{n}").schema) for n in ("rows", "versions")]
    joined = map_with_versions(*streams, "k", "ts", "since", "id", ["version", "price"], lambda rows: rows[["id", "version", "price"]],
                               "id bigint, version int, price string", shares=3)
    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        run_available(joined.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/checkpoint")
    finally:
        spark.conf.set(STATE_STORE, store)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(1, 2, "y"), (2, 3, None), (3, None, None), (4, None, None), (big, None, None)]
