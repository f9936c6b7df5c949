"""Native streaming windows: keyed sums, hit counts, gap sessions and late updates.

Each function takes a streaming DataFrame and returns the streaming
aggregate; the caller picks the sink. All use ``withWatermark`` so state for
closed windows is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import dwell_ms
from eventide.operators import windows as W
from eventide.operators.relational import route_by_device
from eventide.session import work_path
from eventide.streaming.runner import run_available
from eventide.streaming.sources import stream_table


def window_sums_stream(stream: DataFrame, keys: Sequence[str], ts: str, size: str, slide: str | None = None,
                       delay: str = "0 seconds") -> DataFrame:
    """Keyed (or unkeyed) views and dwell per tumbling or sliding window, closed by the watermark."""
    return W.window_sum(stream.withWatermark(ts, delay), list(keys), ts, size, slide)


def hits_stream(stream: DataFrame, key: str, ts: str, size: str, slide: str, above: int,
                delay: str = "0 seconds") -> DataFrame:
    """Keys with more than ``above`` rows per sliding window.

    Null keys are dropped after the aggregate by one condition that also
    needs the aggregated count, so the optimizer cannot push it below the
    watermark, where it would drop the end-of-input marker (which has no key).
    """
    w = F.window(ts, size, slide)
    counts = stream.withWatermark(ts, delay).groupBy(F.col(key), w.alias("_w")).agg(
        F.count(F.lit(1)).alias("hits"))
    keep = F.when(F.col(key).isNull(), F.lit(False)).otherwise(F.col("hits") > above)
    return counts.where(keep).select(
        key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "hits")


def sessions_stream(stream: DataFrame, keys: Sequence[str], ts: str, gap: str,
                    delay: str = "0 seconds") -> DataFrame:
    """Gap sessions per key with ``session_window``: bounds, views and dwell.

    Rows exactly ``gap`` apart fall into one session.
    """
    s = F.session_window(ts, gap)
    out = stream.withWatermark(ts, delay).groupBy(*keys, s.alias("_s")).agg(
        F.count(F.lit(1)).alias("views"), F.sum(dwell_ms()).alias("total_dwell_ms"))
    return out.select(*keys, F.col("_s.start").alias("session_start"), F.col("_s.end").alias("session_end"),
                      "views", "total_dwell_ms")


def late_updates_stream(stream: DataFrame, keys: Sequence[str], ts: str, size: str, delay_seconds: int,
                        lateness_seconds: int) -> DataFrame:
    """Window totals re-emitted whenever late rows change them (update output mode).

    The watermark waits ``delay + lateness``: rows later than that are
    dropped, every other row updates its window, and update mode emits each
    changed window at the end of the micro-batch that changed it.
    """
    wait = f"{delay_seconds + lateness_seconds} seconds"
    return W.window_sum(stream.withWatermark(ts, wait), list(keys), ts, size)


def route_by_device_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the view stream into a mobile route and a route for all other
    devices, each appended to its own output folder (``route=m``, ``route=b``)."""
    out = out or work_path(spark, "route_by_device")
    routed = route_by_device(stream_table(spark, root, "page_views")).select("seq", "event_id", "device_type",
                                                                             "route")
    writer = routed.writeStream.format("parquet").option("path", f"{out}/routes").partitionBy("route") \
        .outputMode("append")
    run_available(writer, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/routes").select("seq", "event_id", "device_type", "route")


def with_ingestion_time(df: DataFrame, name: str = "ingest_ts") -> DataFrame:
    """Stamp each row of a file source (batch or stream) with the time its file
    landed, so every branch of a job agrees on a row's ingestion-time window."""
    return df.withColumn(name, F.col("_metadata.file_modification_time"))


def variable_slide_windows_stream(stream: DataFrame, keys: Sequence[str] = ("section", "sub_section"),
                                  ts: str = "start_ts", size_ms: int = 10_000, slide_col: str = "slide_ms",
                                  default_slide_ms: int = 10_000, delay: str = "2 seconds") -> DataFrame:
    """Per-row-slide window report on a stream.

    Rows are spread over their windows as in batch; the watermark is placed
    on ``window_end`` so a window is emitted once the largest window end seen
    minus ``delay`` has passed it.
    """
    framed = W.frame_variable_slides(stream, ts, size_ms, slide_col, default_slide_ms)
    framed = framed.withWatermark("window_end", delay)
    out = framed.groupBy("window_start", "window_end", *keys).agg(
        *W.dwell_aggs(), W.member_list(W.ARRIVAL_ORDER, "event_id").alias("_members"))
    return out.select("window_start", "window_end", *keys, W.ids_of(F.col("_members")).alias("event_ids"),
                      "views", "total_dwell_ms")


def window_join_stream(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
                       size: str, delay: str = "0 seconds") -> DataFrame:
    """Stream-stream join of rows with equal keys in the same tumbling window.

    Both sides carry a watermark and join on ``(keys, window)``; the window
    equality bounds how long Spark keeps each side's rows in state. The window
    becomes each side's only event-time column; the original times come back
    as ``<ts>_us`` microseconds.
    """
    lw = (left.withWatermark(left_ts, delay).withColumn("_w", F.window(left_ts, size))
          .withColumn(f"{left_ts}_us", F.unix_micros(left_ts)).drop(left_ts))
    rw = (right.withWatermark(right_ts, delay).withColumn("_w", F.window(right_ts, size))
          .withColumn(f"{right_ts}_us", F.unix_micros(right_ts)).drop(right_ts))
    joined = lw.join(rw, [*keys, "_w"])
    return joined.withColumn("window_start", F.col("_w.start")).drop("_w")


def machine_window_join_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Temperature and pressure streams of the machines joined per machine and one-second window."""
    out = out or work_path(spark, "machine_window_join")
    readings = stream_table(spark, root, "machine_readings")
    temp = readings.where(F.col("sensor_type") == "temperature").select(
        "machine", F.col("reading_id").alias("temp_reading_id"), F.col("value").alias("temperature"),
        F.col("ts").alias("_tts"))
    pres = stream_table(spark, root, "machine_readings").where(F.col("sensor_type") == "pressure").select(
        "machine", F.col("reading_id").alias("pressure_reading_id"), F.col("value").alias("pressure"),
        F.col("ts").alias("_pts"))
    pairs = window_join_stream(temp, pres, ["machine"], "_tts", "_pts", "1 second").select(
        "machine", "window_start", "temp_reading_id", "pressure_reading_id", "temperature", "pressure")
    run_available(pairs.writeStream.format("parquet").option("path", f"{out}/pairs").outputMode("append"),
                  f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/pairs")


def window_rollup_stream(views: DataFrame, size: str = "10 seconds", delay: str = "2 seconds") -> DataFrame:
    """Chained stream aggregation: sub-section window reports, then their merge
    into section reports, each stage in append mode on the window's event time."""
    first = views.withWatermark("start_ts", delay).groupBy(
        F.window("start_ts", size).alias("_w"), "section", "sub_section").agg(
        *W.dwell_aggs(), W.member_list().alias("_members"))
    second = first.groupBy(F.window(F.window_time("_w"), size).alias("_w2"), "section").agg(
        F.array_sort(F.flatten(F.collect_list("_members"))).alias("_m"),
        F.sum("views").alias("views"), F.sum("total_dwell_ms").alias("total_dwell_ms"))
    return second.select("section", F.col("_w2.start").alias("window_start"),
                         F.col("_w2.end").alias("window_end"), W.ids_of(F.col("_m")).alias("event_ids"),
                         "views", "total_dwell_ms")


def reassemble_events_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Two projections of the view stream joined back on event id within 100 ms windows."""
    out = out or work_path(spark, "reassemble_events")
    left = stream_table(spark, root, "page_views").select("event_id", "page_id", "section",
                                                          F.col("start_ts").alias("_lts"))
    right = stream_table(spark, root, "page_views").select("event_id", "sub_section", "topic", "end_ts",
                                                           F.col("start_ts").alias("_rts"))
    joined = window_join_stream(left, right, ["event_id"], "_lts", "_rts", "100 milliseconds").select(
        "event_id", "page_id", "section", "sub_section", "topic",
        F.timestamp_micros("_lts_us").alias("start_ts"), "end_ts")
    run_available(joined.writeStream.format("parquet").option("path", f"{out}/rows").outputMode("append"),
                  f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows")
