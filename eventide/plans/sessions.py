"""Session jobs: gap sessions per subscriber, machine and client session id,
and count/idle panes per reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import dwell_ms
from eventide.operators.panes import deadline_panes, idle_panes
from eventide.operators.sessions import with_gap_session
from eventide.session import pane_chunk_seconds, work_path
from eventide.sources.tables import page_views, read_table

SECOND_US = 1_000_000


def _subscriber_views(spark: SparkSession, root: str, gap_us: int) -> DataFrame:
    views = page_views(spark, root)
    views = views.select(F.col("user.subscriber_id").alias("subscriber_id"), "event_id", "seq",
                         "page_id", "start_ts", "end_ts")
    views = views.where(F.col("subscriber_id").isNotNull() & (F.col("subscriber_id") != ""))
    return with_gap_session(views, ["subscriber_id"], "start_ts", gap_us)


def subscriber_sessions(spark: SparkSession, root: str, gap_seconds: int = 5,
                        out: str | None = None) -> DataFrame:
    """Sessions per subscriber split at more than ``gap_seconds`` of inactivity;
    written to a table and returned as read back."""
    gap_us = gap_seconds * SECOND_US
    views = _subscriber_views(spark, root, gap_us)
    sessions = views.groupBy("subscriber_id", "session_start").agg(
        F.max("start_ts").alias("_last"),
        F.array_sort(F.collect_list(F.struct("start_ts", "seq", "event_id"))).alias("_m"),
        F.count(F.lit(1)).alias("views"),
        F.sum(dwell_ms()).alias("total_dwell_ms"))
    end = F.timestamp_micros(F.unix_micros("_last") + F.lit(gap_us))
    result = sessions.select(
        "subscriber_id", "session_start", end.alias("session_end"),
        (F.unix_millis(end) - F.unix_millis("session_start")).alias("length_ms"),
        F.transform("_m", lambda m: m["event_id"]).alias("event_ids"), "views", "total_dwell_ms")
    out = out or work_path(spark, "subscriber_sessions")
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def session_entry_exit_pages(spark: SparkSession, root: str, gap_seconds: int = 5) -> DataFrame:
    """First and last page of every subscriber session, and its size."""
    views = _subscriber_views(spark, root, gap_seconds * SECOND_US)
    order = F.struct("start_ts", "event_id", "seq")
    return views.groupBy("subscriber_id", "session_start").agg(
        F.min_by("page_id", order).alias("entry_page"),
        F.max_by("page_id", order).alias("exit_page"),
        F.count(F.lit(1)).alias("views"))


def session_dwell_quantiles(spark: SparkSession, root: str, gap_seconds: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of dwell per subscriber session.

    The rank error is at most one in ``accuracy``, so short sessions are exact.
    """
    views = _subscriber_views(spark, root, gap_seconds * SECOND_US).withColumn("_d", dwell_ms())
    return views.groupBy("subscriber_id", "session_start").agg(
        F.count(F.lit(1)).alias("views"), F.count("_d").alias("timed_views"),
        F.percentile_approx("_d", [0.5, 0.95], accuracy).alias("_q")).select(
        "subscriber_id", "session_start", "views", "timed_views",
        F.get("_q", F.lit(0)).alias("p50_ms"), F.get("_q", F.lit(1)).alias("p95_ms"))


def machine_gap_sessions(spark: SparkSession, root: str, gap_minutes: int = 10) -> DataFrame:
    """Readings and their sum per machine over sessions split at more than ``gap_minutes``."""
    gap_us = gap_minutes * 60 * SECOND_US
    readings = read_table(spark, root, "machine_readings").select("machine", "ts", "value")
    sessions = with_gap_session(readings, ["machine"], "ts", gap_us)
    agg = sessions.groupBy("machine", "session_start").agg(
        F.max("ts").alias("_last"), F.count(F.lit(1)).alias("readings"), F.sum("value").alias("value_sum"))
    return agg.select("machine", "session_start",
                      F.timestamp_micros(F.unix_micros("_last") + F.lit(gap_us)).alias("session_end"),
                      "readings", "value_sum")


def explicit_session_counts(spark: SparkSession, root: str, timeout_seconds: int = 10) -> DataFrame:
    """Views per reader and client session id, a group closing after ``timeout_seconds`` of silence."""
    views = page_views(spark, root).where(F.col("client_session").isNotNull()).select(
        F.col("user.uuid").alias("uuid"), "client_session", "start_ts")
    grouped = with_gap_session(views, ["uuid", "client_session"], "start_ts", timeout_seconds * SECOND_US)
    return grouped.groupBy("uuid", "client_session", F.col("session_start").alias("first_start")).agg(
        F.max("start_ts").alias("last_start"), F.count(F.lit(1)).alias("views"))


def count_or_idle_sums(spark: SparkSession, root: str, n: int = 3, idle_seconds: int = 3) -> DataFrame:
    """Per reader: a pane closes at ``n`` views or when the next view starts at
    least ``idle_seconds`` after the pane's latest one."""
    views = page_views(spark, root).select(F.col("user.uuid").alias("uuid"), "start_ts", "arrival_ts",
                                           "seq", dwell_ms().alias("dwell_ms"))
    panes = idle_panes(views, "uuid", ["start_ts", "arrival_ts", "seq"], "start_ts", n,
                       idle_seconds * SECOND_US, pane_chunk_seconds(spark))
    return _pane_totals(panes)


def _pane_totals(panes: DataFrame) -> DataFrame:
    return panes.groupBy("uuid", "pane_no").agg(
        F.min("start_ts").alias("first_start"), F.count(F.lit(1)).alias("views"),
        F.sum("dwell_ms").alias("total_dwell_ms"))


def count_or_deadline_sums(spark: SparkSession, root: str, n: int = 3, deadline_seconds: int = 3) -> DataFrame:
    """Per reader: a pane closes at ``n`` views or for the first view at or
    after its opening view's start plus ``deadline_seconds``."""
    views = page_views(spark, root).select(F.col("user.uuid").alias("uuid"), "start_ts", "arrival_ts", "seq",
                                           dwell_ms().alias("dwell_ms"))
    panes = deadline_panes(views, "uuid", ["start_ts", "arrival_ts", "seq"], "start_ts", n,
                           deadline_seconds * SECOND_US, pane_chunk_seconds(spark), keep=["start_ts", "dwell_ms"])
    return _pane_totals(panes)
