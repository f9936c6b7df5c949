"""Ingestion and publishing jobs: raw feed files, the page dimension and the message topic."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import dwell_ms, epoch_window_start
from eventide.operators import ordered as O
from eventide.operators import windows as W
from eventide.operators.joins import latest_version
from eventide.operators.relational import first_row
from eventide.session import work_path
from eventide.sources import feed, sinks
from eventide.sources.parts import add_part, all_parts, last_part
from eventide.sources.tables import articles, page_views, read_table

log = logging.getLogger(__name__)

# Lines of a file whose progress is found in one task.
MARKER_LINES = 100_000
ARTICLE_TEXT = ["author", "url", "title", "content_type", "section", "sub_section", "topic"]
ARTICLE_COLUMNS = ["page_id", "author", "url", "title", "content_type", "publish_date", "section",
                   "sub_section", "topic", "revised_ts"]


def ingest_feed_lines(spark: SparkSession, lines: DataFrame, out: str) -> dict[str, int]:
    """Validate raw lines; write valid views to ``out/views`` and bad lines with
    their reason to ``out/quarantine`` (both Parquet), and return the counts."""
    valid, bad = feed.ingest_page_views(lines)
    valid.write.mode("overwrite").parquet(f"{out}/views")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    counts = {
        "valid": spark.read.parquet(f"{out}/views").count(),
        "quarantined": spark.read.parquet(f"{out}/quarantine").count(),
    }
    log.info("ingested feed lines: %s", counts)
    return counts


def ingest_feed_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the stored raw feed lines and return the typed table as written."""
    out = out or work_path(spark, "ingest_feed_files")
    ingest_feed_lines(spark, read_table(spark, root, "feed_lines"), out)
    return spark.read.parquet(f"{out}/views")


def ingest_marked_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mixed feed with flagged and bare progress markers; rejected lines are kept aside."""
    accepted, rejected = feed.ingest_marked_feed(read_table(spark, root, "feed_lines"))
    out = out or work_path(spark, "ingest_marked_feed")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return accepted


def ingest_slide_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines whose optional 14th field sets the row's window slide."""
    return feed.ingest_slide_feed(read_table(spark, root, "feed_lines"))


def _keep_aside(spark: SparkSession, read: tuple[DataFrame, DataFrame], name: str, out: str | None) -> DataFrame:
    """The valid rows; the lines that failed are written to ``out/quarantine``."""
    valid, bad = read
    bad.write.mode("overwrite").parquet(f"{out or work_path(spark, name)}/quarantine")
    return valid


def ingest_page_lines(spark: SparkSession, lines: DataFrame, out: str | None = None) -> DataFrame:
    """Typed rows of the page dimension from text lines (``line``); bad lines are kept aside."""
    return _keep_aside(spark, feed.ingest_pages(lines), "ingest_pages", out)


def ingest_reading_lines(spark: SparkSession, lines: DataFrame, out: str | None = None) -> DataFrame:
    """Typed machine readings from text lines with their ``reading_id`` and ``sensor_type``; bad lines are kept aside."""
    return _keep_aside(spark, feed.ingest_readings(lines, ["reading_id", "sensor_type"]), "ingest_readings", out)


def ingest_price_lines(spark: SparkSession, lines: DataFrame, out: str | None = None) -> DataFrame:
    """Typed prices and discounts from text lines with their ``kind`` and ``line_id``; bad lines are kept aside."""
    return _keep_aside(spark, feed.ingest_prices(lines, F.col("kind"), ["kind", "line_id"]), "ingest_prices", out)


def marked_feed_windows(spark: SparkSession, lines: DataFrame, out: str | None = None, size_us: int = 10_000_000) -> DataFrame:
    """Window report of mixed feed files (``file_name, line_no, line``) whose markers tell how far each file has come.

    A view is late if an earlier marker of its file has reached the last
    millisecond of the view's window. Late views and rejected lines are written
    to ``out/late`` and ``out/quarantine``, with their file and line number, and
    views without a section are not reported.
    """
    out = out or work_path(spark, "marked_feed_windows")
    accepted = _keep_aside(spark, feed.ingest_marked_feed(lines), "marked_feed_windows", out)
    marked = O.prior_max(accepted, ["file_name"], ["line_no"], F.when(F.col("is_marker"), F.col("start_ts")),
                         F.floor(F.col("line_no") / MARKER_LINES).cast("long"), "progress")
    end_us = F.unix_micros(epoch_window_start("start_ts", size_us)) + F.lit(size_us)
    late = F.coalesce(F.unix_micros("progress") >= end_us - 1000, F.lit(False))
    marked.where("is_data").withColumn("late", late).write.mode("overwrite").partitionBy("late").parquet(f"{out}/views")
    views = spark.read.schema(marked.schema.add("late", "boolean")).parquet(f"{out}/views")
    views.where("late").drop("late").write.mode("overwrite").parquet(f"{out}/late")
    return W.window_report(views.where("not late and section != ''"), size=size_us // 1000, order=("file_name", "line_no"))


def lower_articles(rows: DataFrame) -> DataFrame:
    """Page rows as the page reader stores them: every text column lower-cased."""
    return rows.select(*[F.lower(c).alias(c) if c in ARTICLE_TEXT else F.col(c) for c in ARTICLE_COLUMNS])


def merge_articles(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Merge article revisions into the dimension stored at ``table``.

    The current rows and the incoming ones are combined and each page keeps
    its row with the greatest ``revised_ts``, so an older revision never
    replaces a newer one and merging the same rows again changes nothing. The
    result is written beside the current rows and takes their place when complete.
    """
    rows = lower_articles(incoming)
    merged = latest_version(last_part(spark, table, rows.schema).unionByName(rows), "page_id", "revised_ts",
                            ARTICLE_COLUMNS[1:]).select(*ARTICLE_COLUMNS)
    return spark.read.parquet(add_part(spark, merged, table))


def upsert_articles(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Current page dimension: latest revision per page, lower-cased, merged into a stored table."""
    table = table or work_path(spark, "page_dimension")
    return merge_articles(spark, articles(spark, root), table)


def clean_views(views: DataFrame) -> DataFrame:
    """Page views with lower-cased section names without outer spaces, the reader's id and the dwell."""
    names = [F.btrim(F.lower(c)).alias(c) for c in ("section", "sub_section")]
    return views.select("event_id", "seq", "page_id", *names, F.col("user.uuid").alias("uuid"), "start_ts", "end_ts",
                        dwell_ms().alias("dwell_ms"), "arrival_ts")


def merge_clean_views(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Merge page views into the clean table stored at ``table``: per event the row that arrived first.

    A row that arrived later never replaces an earlier one, so batches may be
    merged in any order, and merging the same rows again changes nothing.
    """
    rows = clean_views(incoming)
    merged = first_row(last_part(spark, table, rows.schema).unionByName(rows), "event_id", ["arrival_ts", "seq"])
    return spark.read.parquet(add_part(spark, merged, table))


def clean_view_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One row per page view, free of copies and redeliveries, with comparable section names."""
    return merge_clean_views(spark, page_views(spark, root), table or work_path(spark, "clean_views"))


def load_feed_lines(spark: SparkSession, lines: DataFrame, pages: DataFrame, out: str) -> DataFrame:
    """Add the views in ``lines`` that are not stored yet to ``out/views``, and report per file.

    Of the valid lines of an event the first by file name and line number is
    loaded, unless an earlier run has loaded one. Bad lines go to
    ``out/quarantine`` with their reason. Files are taken whole: running
    again on the same files adds nothing and gives the same report.
    ``unknown_pages`` counts loaded views whose page is not in ``pages``.
    """
    valid, bad = feed.ingest_page_views(lines)
    loaded = all_parts(spark, f"{out}/views", valid.schema)
    first = first_row(valid, "event_id", ["file_name", "line_no"]).select(valid.columns)
    add_part(spark, first.join(loaded, "event_id", "left_anti").select(valid.columns), f"{out}/views")
    known_bad = all_parts(spark, f"{out}/quarantine", bad.schema)
    add_part(spark, bad.join(known_bad, ["file_name", "line_no"], "left_anti").select(bad.columns), f"{out}/quarantine")

    n = F.count(F.lit(1))
    rejected = all_parts(spark, f"{out}/quarantine", bad.schema).groupBy("file_name").agg(n.alias("rejected"))
    known = pages.select("page_id").distinct().withColumn("_known", F.lit(True))
    per_page = all_parts(spark, f"{out}/views", valid.schema).groupBy("file_name", "page_id").agg(n.alias("_n"))
    stored = per_page.join(known, "page_id", "left").groupBy("file_name").agg(
        F.sum("_n").alias("loaded"), F.sum(F.when(F.col("_known").isNull(), F.col("_n"))).alias("unknown_pages"))
    report = (lines.groupBy("file_name").agg(n.alias("lines")).join(rejected, "file_name", "left")
              .join(stored, "file_name", "left").na.fill(0, ["rejected", "loaded", "unknown_pages"]))
    return report.select("file_name", "lines", "rejected", (F.col("lines") - F.col("rejected") - F.col("loaded")).alias("repeated"),
                         "loaded", "unknown_pages")


def nightly_view_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the raw feed files into the stored view table, each view once, and report per file."""
    return load_feed_lines(spark, read_table(spark, root, "feed_lines"), articles(spark, root),
                           out or work_path(spark, "nightly_view_load"))


def publish_records(spark: SparkSession, root: str, partitions: int = 4) -> DataFrame:
    """Page views as topic records: key = reader address, value = the 13-field
    line, partition = last octet of the address modulo ``partitions``."""
    return sinks.topic_records(page_views(spark, root), partitions)


def publish_feed_by_ip(spark: SparkSession, root: str, partitions: int = 4,
                       servers: str | None = None, topic: str = "page_views",
                       out: str | None = None) -> DataFrame:
    """Publish every view to the message topic keyed by reader address.

    With ``servers`` the records go to Kafka; otherwise they are appended to
    a per-partition folder layout under ``out`` on shared storage. Returns
    the records.
    """
    records = publish_records(spark, root, partitions)
    if servers:
        sinks.write_topic(records, topic, servers)
    else:
        sinks.write_topic_files(records, out or work_path(spark, "topic_" + topic))
    return records
