"""Streaming jobs over replayed tables.

Every job writes to an output folder and keeps its progress in a checkpoint
folder, both under one ``out`` folder; running it again with the same
``out`` resumes after the last committed micro-batch. Each ``*_job``
function runs the stream to the end of the available input and returns its
output as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import dwell_ms
from eventide.operators import ordered as O
from eventide.operators import rules as K
from eventide.operators import windows as W
from eventide.plans.text import hashtag_lines
from eventide.session import work_path
from eventide.sources.parts import add_part, last_part
from eventide.sources.sinks import NULL_TEXT, topic_records
from eventide.sources.tables import PAGE_VIEWS, SCHEMAS, read_table
from eventide.streaming.runner import run_available
from eventide.streaming.sources import (
    record_closed,
    require_open,
    signal_end_of_input,
    stored_rows,
    stream_folder,
    stream_table,
    with_control,
)

SECTION_KEYS = ("section", "sub_section")


# ---------------------------------------------------------------- window reports

def window_report_stream(views: DataFrame, keys=SECTION_KEYS, size: str = "10 seconds",
                         delay: str = "2 seconds") -> DataFrame:
    """Append-mode window report: each window is emitted once, after the
    watermark (largest start time seen minus ``delay``) passes its end."""
    return W.window_report(views.withWatermark("start_ts", delay), keys, "start_ts", size)


def _source(spark: SparkSession, root: str, name: str, source: str | None,
            files_per_trigger: int | None) -> DataFrame:
    """The table replayed from ``root``, or the files landing in ``source``."""
    if source:
        return stream_folder(spark, source, SCHEMAS[name], files_per_trigger)
    return stream_table(spark, root, name, files_per_trigger)


def feed_window_report_job(spark: SparkSession, root: str, out: str | None = None,
                           size: str = "10 seconds", delay: str = "2 seconds",
                           files_per_trigger: int | None = None, source: str | None = None,
                           final: bool = True) -> DataFrame:
    """Read page views as a stream, report 10-second windows per section and
    sub-section with 2 seconds of allowed disorder, and append each window
    to a table once the watermark has passed it.

    With ``final`` the input is complete after this run: an end-of-input
    marker then closes the remaining windows. Running again with the same
    ``out`` resumes from the checkpoint. While input still grows, pass
    ``final=False``; new input after a final run raises an error.
    """
    out = out or work_path(spark, "feed_window_report")
    require_open(spark, out, stored_rows(spark, root, "page_views", source))

    def writer():
        views = with_control(spark, _source(spark, root, "page_views", source, files_per_trigger),
                             f"{out}/control")
        return window_report_stream(views, SECTION_KEYS, size, delay).writeStream.format("parquet") \
            .option("path", f"{out}/windows").outputMode("append")

    run_available(writer(), f"{out}/checkpoint")
    if final:
        record_closed(spark, out, stored_rows(spark, root, "page_views", source))
        signal_end_of_input(spark, f"{out}/control", PAGE_VIEWS, "start_ts")
        run_available(writer(), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/windows")


def union_feed_windows_job(spark: SparkSession, root: str, out: str | None = None, feeds: int = 8,
                           size: str = "1 minute", delay: str = "2 seconds", final: bool = True) -> DataFrame:
    """Each feed read as its own stream with its own watermark; the union is
    windowed per section, and Spark's minimum-watermark policy lets the
    slowest feed set overall progress. ``final`` is as in
    :func:`feed_window_report_job`."""
    out = out or work_path(spark, "union_feed_windows")
    require_open(spark, out, stored_rows(spark, root, "page_views"))
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")

    def build():
        parts = []
        for k in range(feeds):
            feed = stream_table(spark, root, "page_views").where(F.col("feed_id") == k)
            markers = stream_folder(spark, f"{out}/control", PAGE_VIEWS).where(F.col("feed_id") == k)
            parts.append(feed.unionByName(markers).withWatermark("start_ts", delay))
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        report = W.window_report(merged, ["section"], "start_ts", size)
        return report.select("section", "window_start", "window_end", "event_ids", "views", "total_dwell_ms")

    # one control folder for all feeds, created once; each feed reads its own markers
    spark.createDataFrame([], PAGE_VIEWS).write.mode("append").parquet(f"{out}/control")
    run_available(build().writeStream.format("parquet").option("path", f"{out}/windows").outputMode("append"),
                  f"{out}/checkpoint")
    if final:
        record_closed(spark, out, stored_rows(spark, root, "page_views"))
        signal_end_of_input(spark, f"{out}/control", PAGE_VIEWS, "start_ts", [{"feed_id": k} for k in range(feeds)])
        run_available(build().writeStream.format("parquet").option("path", f"{out}/windows").outputMode("append"),
                      f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/windows")


# ---------------------------------------------------------------- updating totals

def latest_per_key(log: DataFrame, keys: list[str], with_batch: bool = False) -> DataFrame:
    """Latest row per key of a change log written batch by batch, with its batch on request."""
    cols = [c for c in log.columns if c not in keys and (with_batch or c != "batch_id")]
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return log.groupBy(*keys).agg(latest.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def current_totals(log: DataFrame, keys: list[str], table: str) -> DataFrame:
    """Latest row per key of a change log, kept as a snapshot in ``table``.

    Only changes after the newest snapshot are read and merged into the next
    one, so the cost doesn't grow with the number of batches. A snapshot counts
    once it is complete; until then the one before it and the log hold all.
    """
    spark = log.sparkSession
    before = last_part(spark, table, log.schema)
    upto = before.agg(F.max("batch_id")).first()[0]
    changes = log if upto is None else log.where(F.col("batch_id") > upto)
    merged = latest_per_key(before.unionByName(changes), keys, with_batch=True)
    return spark.read.schema(merged.schema).parquet(add_part(spark, merged, table)).drop("batch_id")


def write_changes(path: str, fmt: str = "parquet", **options: str):
    """foreachBatch writer: each batch's updated rows go to ``batch_id=<id>``;
    a replayed batch overwrites its own folder, so replays never double count."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite").format(fmt)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save(f"{path}/batch_id={batch_id}")
    return write


def streaming_topic_totals_job(spark: SparkSession, root: str, out: str | None = None,
                               files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    """Per (page, section, topic) views and dwell kept up to date by SQL on the
    view stream; every micro-batch appends its updated totals to a change log,
    and the current totals, the latest entry per key, are kept as a snapshot."""
    out = out or work_path(spark, "streaming_topic_totals")
    _source(spark, root, "page_views", source, files_per_trigger).createOrReplaceTempView("page_view_stream")
    totals = spark.sql("""
        SELECT page_id, section, topic, count(*) AS views,
               sum(unix_millis(end_ts) - unix_millis(start_ts)) AS total_dwell_ms
        FROM page_view_stream
        GROUP BY page_id, section, topic""")
    writer = totals.writeStream.outputMode("update").foreachBatch(write_changes(f"{out}/changes"))
    run_available(writer, f"{out}/checkpoint")
    return current_totals(spark.read.parquet(f"{out}/changes"), ["page_id", "section", "topic"], f"{out}/totals")


HASHTAG_SCHEMA = T.StructType([T.StructField("hour", T.StringType()), T.StructField("tag", T.StringType()),
                               T.StructField("n", T.LongType()), T.StructField("batch_id", T.IntegerType())])


def streaming_hashtag_counts_job(spark: SparkSession, root: str, out: str | None = None,
                                 files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    """Running counts per hour and tag from the tag-line stream, written as
    pipe-separated text (one folder of updated counts per micro-batch)."""
    out = out or work_path(spark, "streaming_hashtag_counts")
    counts = hashtag_lines(_source(spark, root, "tag_posts", source, files_per_trigger)).groupBy("hour", "tag") \
        .agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        write_changes(f"{out}/changes", "csv", sep="|", ignoreLeadingWhiteSpace="false",
                      ignoreTrailingWhiteSpace="false", nullValue=NULL_TEXT))
    run_available(writer, f"{out}/checkpoint")
    log = (spark.read.schema(HASHTAG_SCHEMA).option("sep", "|").option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").option("nullValue", NULL_TEXT).option("emptyValue", "")
           .csv(f"{out}/changes"))
    return current_totals(log, ["hour", "tag"], f"{out}/totals")


# ---------------------------------------------------------------- filters and routing

def stream_long_reads_job(spark: SparkSession, root: str, out: str | None = None, min_ms: int = 6000,
                          files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    """Views longer than ``min_ms`` selected by SQL on the view stream and appended to a table."""
    out = out or work_path(spark, "stream_long_reads")
    _source(spark, root, "page_views", source, files_per_trigger).createOrReplaceTempView("long_read_stream")
    selected = spark.sql(f"""
        SELECT seq, event_id, section, sub_section, topic,
               unix_millis(end_ts) - unix_millis(start_ts) AS dwell_ms
        FROM long_read_stream
        WHERE unix_millis(end_ts) - unix_millis(start_ts) > {int(min_ms)}""")
    run_available(selected.writeStream.format("parquet").option("path", f"{out}/rows").outputMode("append"),
                  f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows")


def publish_feed_job(spark: SparkSession, root: str, out: str | None = None, partitions: int = 4, servers: str | None = None,
                     topic: str = "page_views", files_per_trigger: int | None = None, source: str | None = None) -> DataFrame | None:
    """Publish the view stream to the message topic, keyed by reader address.

    Without ``servers`` the records go to one folder per topic partition and
    are returned as read back; there a restart neither loses nor repeats one.
    Kafka may receive the records of an interrupted batch twice.
    """
    out = out or work_path(spark, f"topic_stream_{topic}")
    records = topic_records(_source(spark, root, "page_views", source, files_per_trigger), partitions)
    if servers:
        run_available(records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic),
                      f"{out}/checkpoint")
        return None
    run_available(records.writeStream.format("parquet").option("path", f"{out}/rows").partitionBy("partition"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows")


def sensor_rule_alerts_job(spark: SparkSession, root: str, out: str | None = None,
                           rules_root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Check the reading stream against the rule table as it stands at each
    micro-batch; alerts and other readings go to separate outputs and the
    per-batch counts of readings and alerts are written beside them.

    The rules are re-read from storage for every batch, so a restarted job
    uses the latest rules.
    """
    out = out or work_path(spark, "sensor_rule_alerts")
    rules_root = rules_root or root

    def check(batch: DataFrame, batch_id: int) -> None:
        rules = read_table(spark, rules_root, "alert_rules")
        checked = K.apply_rules(batch, rules).select(
            "reading_id", "machine", "sensor_type", "value", "rule_id", "threshold", "status")
        routed = checked.withColumn("output", F.when(F.col("status") == "ALERT", "alerts").otherwise("normal"))
        routed = routed.observe(f"sensor_rule_counts_{batch_id}", F.count(F.lit(1)).alias("readings"),
                                F.count_if(F.col("status") == "ALERT").alias("alerts"))
        routed.write.mode("overwrite").partitionBy("output").parquet(f"{out}/readings/batch_id={batch_id}")
        counts = spark.read.parquet(f"{out}/readings/batch_id={batch_id}").agg(
            F.count(F.lit(1)).alias("readings"), F.count_if(F.col("status") == "ALERT").alias("alerts"))
        counts.write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")

    readings = stream_table(spark, root, "machine_readings", files_per_trigger)
    run_available(readings.writeStream.foreachBatch(check), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/readings").select(
        "reading_id", "machine", "sensor_type", "value", "rule_id", "threshold", "status")


# ---------------------------------------------------------------- processing time

def processing_time_windows_job(spark: SparkSession, root: str, out: str | None = None,
                                size: str = "10 seconds", files_per_trigger: int | None = None) -> DataFrame:
    """Window report by wall-clock processing time: every micro-batch stamps its
    rows with the time it runs and appends its partial report; the report is
    the merge of those parts per window and key. It lists no event ids: a batch
    has one time, so a window can hold all views of a section."""
    out = out or work_path(spark, "processing_time_windows")

    def report(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("processing_ts", F.current_timestamp())
        part = W.window_report(stamped, SECTION_KEYS, "processing_ts", size, with_ids=False)
        part.write.mode("overwrite").parquet(f"{out}/parts/batch_id={batch_id}")

    run_available(stream_table(spark, root, "page_views", files_per_trigger).writeStream.foreachBatch(report),
                  f"{out}/checkpoint")
    parts = spark.read.parquet(f"{out}/parts")
    return parts.groupBy("window_start", "window_end", *SECTION_KEYS).agg(
        F.sum("views").alias("views"), F.sum("total_dwell_ms").alias("total_dwell_ms"))




# ---------------------------------------------------------------- running sums

def running_dwell_sum_job(spark: SparkSession, root: str, out: str | None = None,
                          files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    """Cumulative dwell per section on the view stream, one output row per input view.

    Each micro-batch computes its rows' running sums in arrival order with
    the bucketed scan and adds the section totals that the batch before it left.
    It leaves the new totals in one of two folders that take turns, so a
    replayed batch finds the old ones, and totals never double.
    """
    out = out or work_path(spark, "running_dwell_sum")

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "section", "arrival_ts", dwell_ms().alias("_d"))
        running = O.running_sum(rows, ["section"], ["arrival_ts", "seq"], F.col("_d"),
                                O.time_bucket("arrival_ts", 60), "_run")
        schema = "section string, total bigint"
        before = (spark.read.schema(schema).parquet(f"{out}/sums/{(batch_id - 1) % 2}") if batch_id
                  else spark.createDataFrame([], schema))
        earlier = before.select(F.col("section").alias("_of"), F.col("total").alias("_before"))
        result = running.join(earlier, F.col("section").eqNullSafe(F.col("_of")), "left").select(
            "seq", "section", (F.col("_run") + F.coalesce("_before", F.lit(0))).alias("running_dwell_ms"))
        result.write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")
        own = rows.groupBy("section").agg(F.coalesce(F.sum("_d"), F.lit(0)).alias("total"))
        own.unionByName(before).groupBy("section").agg(F.sum("total").alias("total")) \
            .write.mode("overwrite").parquet(f"{out}/sums/{batch_id % 2}")

    stream = _source(spark, root, "page_views", source, files_per_trigger)
    run_available(stream.writeStream.foreachBatch(step), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows").select("seq", "section", "running_dwell_ms")
