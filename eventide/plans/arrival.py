"""Jobs that follow rows in arrival order: running sums, count windows,
progress tracking and late-row handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import dwell_ms, epoch_window_start
from eventide.operators import counting as C
from eventide.operators import lateness as L
from eventide.operators import ordered as O
from eventide.session import scan_bucket_seconds, work_path
from eventide.sources.tables import page_views, read_table

ARRIVAL = ["arrival_ts", "seq"]
MINUTE_US = 60_000_000


def _arrival_bucket(spark: SparkSession):
    return O.time_bucket("arrival_ts", scan_bucket_seconds(spark))


def running_dwell_sum(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative dwell per section, one output per view in arrival order."""
    views = page_views(spark, root).select("seq", "section", "arrival_ts", dwell_ms().alias("_d"))
    out = O.running_sum(views, ["section"], ARRIVAL, F.col("_d"), _arrival_bucket(spark),
                        "running_dwell_ms")
    return out.select("seq", "section", "running_dwell_ms")


def _numbered_sections(spark: SparkSession, root: str) -> DataFrame:
    views = page_views(spark, root).select("section", "arrival_ts", "seq", dwell_ms().alias("_d"))
    return O.row_number(views, ["section"], ARRIVAL, _arrival_bucket(spark), "_rn")


def count_window_sums(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Per section, the dwell of every complete run of ``n`` views in arrival order."""
    return C.count_windows(_numbered_sections(spark, root), ["section"], "_rn", F.col("_d"), n)


def sliding_count_sums(spark: SparkSession, root: str, n: int = 3, step: int = 2) -> DataFrame:
    """Per section, at every ``step``-th view, the dwell of the last ``n`` views."""
    return C.sliding_count_windows(_numbered_sections(spark, root), ["section"], "_rn", F.col("_d"),
                                   n, step)


def discount_pair_average(spark: SparkSession, root: str) -> DataFrame:
    """Per item, the truncated mean of every two discount offers in time order."""
    offers = read_table(spark, root, "item_discounts").where(F.col("pct").isNotNull())
    numbered = O.row_number(offers, ["item_id"], ["ts", "discount_id"], O.time_bucket("ts", 3600), "_rn")
    pairs = numbered.groupBy("item_id", (F.floor((F.col("_rn") - 1) / 2) + 1).cast("long").alias("pair_no"))
    return (pairs.agg(F.count(F.lit(1)).alias("_n"), F.sum("pct").alias("_s"))
            .where(F.col("_n") == 2)
            .select("item_id", "pair_no", F.expr("_s div 2").alias("avg_pct")))


def classify_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Each view labelled on_time, late or dropped for its hour window (per-source progress,
    10 minutes delay, 30 minutes allowed lateness)."""
    labelled = L.classify_lateness(page_views(spark, root).select("seq", "event_id", "feed_id",
                                                                  "start_ts", "arrival_ts"),
                                   bucket_seconds=scan_bucket_seconds(spark))
    return labelled.select("seq", "event_id", "feed_id", "window_start", "status")


def late_row_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts of on-time, late and dropped views per source and window.

    The labels are written once as a narrow table, and the counts come from it.
    A source's progress never falls, so from the first dropped view of a window
    on, all its views are dropped. These first ones are few: with them the
    dropped views are picked out where they are read, and kept whole in
    ``dropped`` for inspection.
    """
    out = out or work_path(spark, "late_row_report")
    views = page_views(spark, root)
    labels = L.classify_lateness(views.select("seq", "feed_id", "start_ts", "arrival_ts"), bucket_seconds=scan_bucket_seconds(spark))
    labels.select("seq", "arrival_ts", "feed_id", "window_start", "status").write.mode("overwrite").parquet(f"{out}/labels")
    stored = spark.read.parquet(f"{out}/labels")
    L.first_dropped(stored, "feed_id", ARRIVAL).write.mode("overwrite").parquet(f"{out}/first_dropped")
    dropped = L.dropped_rows(views, spark.read.parquet(f"{out}/first_dropped"), "feed_id", ARRIVAL)
    dropped.write.mode("overwrite").parquet(f"{out}/dropped")
    counts = stored.groupBy("feed_id", "window_start", "status").agg(F.count(F.lit(1)).alias("rows"))
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def late_window_updates(spark: SparkSession, root: str) -> DataFrame:
    """Every firing of every (source, hour window): on-time firing, then one per late row."""
    views = page_views(spark, root).select("feed_id", "start_ts", "end_ts", "arrival_ts", "seq")
    labelled = L.classify_lateness(views, bucket_seconds=scan_bucket_seconds(spark))
    firings = L.window_firings(labelled, "feed_id", ARRIVAL, dwell_ms())
    return firings.select("feed_id", "window_start", "emission_no", "views", "total_dwell_ms")


def marker_progress(spark: SparkSession, root: str, size_us: int = MINUTE_US) -> DataFrame:
    """Progress moved only by marker views; each view on time or late against it."""
    views = page_views(spark, root).select("seq", "feed_id", "start_ts", "arrival_ts", "is_marker")
    marked = F.when(F.coalesce(F.col("is_marker"), F.lit(False)), F.col("start_ts"))
    out = L.with_progress(views, "feed_id", ARRIVAL, marked, "progress_ts", _arrival_bucket(spark))
    e = L.window_last_instant_us("start_ts", size_us)
    on_time = F.col("progress_ts").isNull() | (F.unix_micros("progress_ts") < e)
    return out.select("seq", "feed_id", "progress_ts", on_time.alias("on_time"))


def periodic_progress(spark: SparkSession, root: str, n: int = 5, size_us: int = MINUTE_US,
                      first_number: int = 1) -> DataFrame:
    """Progress moved at every ``n``-th row of a source to the maximum start so far.

    Rows are numbered from ``first_number`` in arrival order (1 as a serial
    source counts, 0 as parallel sources do); progress moves after each row
    whose number is a multiple of ``n``.
    """
    views = page_views(spark, root).select("seq", "feed_id", "start_ts", "arrival_ts")
    numbered = O.row_number(views, ["feed_id"], ARRIVAL, _arrival_bucket(spark), "_rn")
    number = F.col("_rn") - 1 + F.lit(first_number)
    numbered = numbered.withColumn("_blk", F.floor((number - 1) / n).cast("long"))
    blocks = numbered.groupBy("feed_id", "_blk").agg(F.max("start_ts").alias("_bmax"),
                                                      F.min("arrival_ts").alias("_first_arrival"))
    blocks = O.prior_max(blocks, ["feed_id"], ["_blk"], F.col("_bmax"),
                         O.time_bucket("_first_arrival", 60), "progress_ts")
    out = numbered.join(blocks.select("feed_id", "_blk", "progress_ts"), ["feed_id", "_blk"])
    e = L.window_last_instant_us("start_ts", size_us)
    on_time = F.col("progress_ts").isNull() | (F.unix_micros("progress_ts") < e)
    return out.select("seq", "feed_id", "progress_ts", on_time.alias("on_time"))


def flag_stale_rows(spark: SparkSession, root: str, lag_seconds: int = 5) -> DataFrame:
    """Views whose start is at least ``lag_seconds`` older than their arrival stamp."""
    views = page_views(spark, root)
    stale = F.col("start_ts") <= F.col("arrival_ts") - F.make_interval(secs=F.lit(lag_seconds))
    return views.select("seq", "event_id", stale.alias("stale"))


def flag_out_of_order(spark: SparkSession, root: str) -> DataFrame:
    """Views older than one the same source delivered before them."""
    views = page_views(spark, root).select("seq", "feed_id", "event_id", "start_ts", "arrival_ts")
    out = L.with_progress(views, "feed_id", ARRIVAL, F.col("start_ts"), "_pmax", _arrival_bucket(spark))
    flag = F.coalesce(F.col("start_ts") < F.col("_pmax"), F.lit(False))
    return out.select("seq", "feed_id", "event_id", flag.alias("out_of_order"))


def count_or_window_end_panes(spark: SparkSession, root: str, size_us: int = 10_000_000,
                              n: int = 3) -> DataFrame:
    """Inside each 10-second window per section: a pane every ``n`` views, the remainder at the end.

    A (section, window) group spans ten seconds, so the per-group window
    function stays bounded however large a section is.
    """
    views = page_views(spark, root).select("section", "start_ts", "arrival_ts", "seq",
                                           dwell_ms().alias("_d"))
    views = views.withColumn("window_start", epoch_window_start("start_ts", size_us))
    pos = F.row_number().over(Window.partitionBy("section", "window_start")
                              .orderBy("start_ts", "arrival_ts", "seq"))
    panes = views.withColumn("pane_no", (F.floor((pos - 1) / n) + 1).cast("long"))
    return panes.groupBy("section", "window_start", "pane_no").agg(
        F.count(F.lit(1)).alias("views"), F.sum("_d").alias("total_dwell_ms"))
