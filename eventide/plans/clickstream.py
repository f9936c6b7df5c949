"""Batch clickstream jobs: projections, aggregates, joins, sets and ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import dwell_ms
from eventide.operators import aggregates as A
from eventide.operators import joins as J
from eventide.operators import ordered as O
from eventide.operators import relational as R
from eventide.operators.udf import python_partitions
from eventide.session import work_path
from eventide.sources import sinks
from eventide.sources.tables import articles, page_views

SECTION_KEYS = ("section", "sub_section")


def view_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Each view reduced to its page, classification and dwell time."""
    return R.view_dwell(page_views(spark, root))


def long_reads(spark: SparkSession, root: str, min_ms: int = 6000) -> DataFrame:
    """Views read for strictly longer than ``min_ms``."""
    out = R.long_reads(page_views(spark, root), min_ms)
    return out.select("seq", "event_id", "page_id", "section", "sub_section", "dwell_ms")


def section_prefix_filter(spark: SparkSession, root: str, prefix: str = "Po") -> DataFrame:
    """Views whose section begins with ``prefix`` exactly (case and spaces matter)."""
    out = R.section_like(page_views(spark, root), prefix)
    return out.select("seq", "event_id", "page_id", "section", "sub_section", "topic")


def section_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Views and total dwell per section and sub-section."""
    return A.dwell_by(page_views(spark, root), SECTION_KEYS)


SECTION_DWELL_SCHEMA = T.StructType([
    T.StructField("section", T.StringType()), T.StructField("sub_section", T.StringType()),
    T.StructField("views", T.LongType()), T.StructField("total_dwell_ms", T.LongType()),
])


def section_dwell_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the section dwell totals as pipe-separated text (overwriting
    ``out``) and return the text read back with its schema."""
    out = out or work_path(spark, "section_dwell_report")
    sinks.write_delimited(section_dwell(spark, root), out)
    return sinks.read_delimited(spark, out, SECTION_DWELL_SCHEMA)


def section_activity(spark: SparkSession, root: str) -> DataFrame:
    """Earliest start, latest end and total dwell per section and sub-section."""
    return A.section_activity(page_views(spark, root), SECTION_KEYS)


def section_total_last_sub(spark: SparkSession, root: str) -> DataFrame:
    """One dwell total per section, labelled with its greatest sub-section."""
    return A.section_total_last(page_views(spark, root))


def dwell_by_topic(spark: SparkSession, root: str, above: int | None = 6000) -> DataFrame:
    """Dwell per (page, section, topic), keeping totals above ``above`` (SQL HAVING)."""
    views = page_views(spark, root)
    views.createOrReplaceTempView("dwell_by_topic_views")
    having = "" if above is None else f"HAVING sum(unix_millis(end_ts) - unix_millis(start_ts)) > {int(above)}"
    return spark.sql(f"""
        SELECT page_id, section, topic,
               sum(unix_millis(end_ts) - unix_millis(start_ts)) AS total_dwell_ms
        FROM dwell_by_topic_views
        GROUP BY page_id, section, topic
        {having}""")


def merge_count(spark: SparkSession, root: str) -> DataFrame:
    """Merges a pairwise reduce makes when summing per section and sub-section."""
    return A.merge_count(page_views(spark, root), SECTION_KEYS)


COUNTERS_SCHEMA = T.StructType([T.StructField(n, T.LongType())
                                for n in ["rows", "null_end", "negative_dwell", "markers", "mobile"]])


def observe_feed_counters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the section dwell report and gather feed counters in the same pass.

    The counters ride on the report's scan as a Spark observation; the
    returned frame is the one row of counters collected with the report.
    """
    observed, obs = A.observe_counts(page_views(spark, root), "feed_counters", A.feed_counters())
    out = out or work_path(spark, "observed_section_dwell")
    sinks.write_delimited(A.dwell_by(observed, SECTION_KEYS), out)
    values = obs.get
    return spark.createDataFrame([tuple(int(values[k]) for k in COUNTERS_SCHEMA.names)], COUNTERS_SCHEMA)


def route_by_device(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write mobile views and all other views to separate outputs in one pass,
    and return every view with its route as read back from the outputs."""
    routed = R.route_by_device(page_views(spark, root)).select("seq", "event_id", "device_type", "route")
    out = out or work_path(spark, "route_by_device")
    sinks.write_routed(routed, out)
    return spark.read.parquet(out).select("seq", "event_id", "device_type", "route")


def distinct_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct non-empty keyword seen in page views."""
    return R.distinct_items(page_views(spark, root), "keywords", "keyword")


def distinct_sections(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (section, sub-section) pairs as stored."""
    return R.distinct_pairs(page_views(spark, root), SECTION_KEYS)


def view_page_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of views and article rows on page id, with fields of both."""
    views = page_views(spark, root).select("seq", "event_id", "page_id", "section", "sub_section")
    pages = articles(spark, root).select("page_id", "author", "url", "title", "revised_ts")
    return J.join_pairs(views, pages, ["page_id"]).select(
        "seq", "event_id", "page_id", "section", "sub_section", "author", "url", "title", "revised_ts")


def view_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """The view-to-article join reduced to (sub-section, topic, url)."""
    views = page_views(spark, root).select("page_id", "sub_section", "topic")
    pages = articles(spark, root).select("page_id", "url")
    return J.join_pairs(views, pages, ["page_id"]).select("sub_section", "topic", "url")


def _even_odd_feeds(spark: SparkSession, root: str, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    views = page_views(spark, root)
    a = views.where(F.col("feed_id") % 2 == 0).select(*cols)
    b = views.where(F.col("feed_id") % 2 == 1).select(*cols)
    return a, b


def same_page_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per page seen in both feeds: rows on each side and the pairs a join would give."""
    a, b = _even_odd_feeds(spark, root, ["page_id"])
    return J.pair_counts(a, b, "page_id")


def page_author_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every view with the author of its page's latest version (null if none)."""
    views = page_views(spark, root).select("seq", "event_id", "page_id")
    return J.enrich_lookup(views, articles(spark, root), "page_id", "revised_ts", ["author"]).select(
        "seq", "event_id", "page_id", "author")


def author_daily_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Views and dwell per UTC day and author of the page's latest version."""
    views = page_views(spark, root).select("page_id", "start_ts", "end_ts")
    enriched = J.enrich_lookup(views, articles(spark, root), "page_id", "revised_ts", ["author"])
    return A.dwell_by(enriched, [F.to_date("start_ts").alias("day"), "author"])


def prior_page(spark: SparkSession, root: str, bucket_seconds: int = 3600) -> DataFrame:
    """Per reader in (start, event id, seq) order: each view with the page read before it."""
    views = page_views(spark, root).select(F.col("user.uuid").alias("uuid"), "seq", "event_id",
                                           "start_ts", "page_id")
    out = O.previous_value(views, ["uuid"], ["start_ts", "event_id", "seq"], "page_id",
                           O.time_bucket("start_ts", bucket_seconds), "prior_page_id",
                           default=F.lit(0).cast("long"))
    return out.select("uuid", "seq", F.col("start_ts").alias("access_ts"), "page_id", "prior_page_id")


def next_page_suggestions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every page, the ``k`` pages that most readers open right after it."""
    views = page_views(spark, root).select(F.col("user.uuid").alias("uuid"), "seq", "event_id", "start_ts",
                                           F.col("page_id").alias("next_page_id")).where("uuid is not null")
    steps = O.previous_value(views, ["uuid"], ["start_ts", "event_id", "seq"], "next_page_id",
                             O.time_bucket("start_ts", 3600), "page_id").where("page_id != next_page_id")
    per_reader = steps.groupBy("page_id", "next_page_id", "uuid").agg(F.count(F.lit(1)).alias("_n"))
    pairs = per_reader.groupBy("page_id", "next_page_id").agg(F.count(F.lit(1)).alias("readers"),
                                                              F.sum("_n").alias("steps"))
    best = Window.partitionBy("page_id").orderBy(F.desc("readers"), F.desc("steps"), "next_page_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "page_id", "rank", "next_page_id", "readers", "steps")


def views_ordered_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """All views sorted by topic (code-point order, nulls first)."""
    return R.order_by(page_views(spark, root).select("seq", "event_id", "topic"), "topic",
                      spread=["seq", "event_id"])


def reader_view_sequences(spark: SparkSession, root: str, bucket_seconds: int = 3600) -> DataFrame:
    """Each reader's page ids as one list ordered by start, event id and seq.

    The list is built in two steps: sorted sub-lists per (reader, hour of
    start) in parallel, then one concatenation of those pre-sorted pieces in
    hour order per reader, so even a very active reader's final step only
    appends arrays instead of sorting all of its views.
    """
    views = page_views(spark, root).select(F.col("user.uuid").alias("uuid"), "start_ts", "event_id", "seq",
                                           "page_id", O.time_bucket("start_ts", bucket_seconds).alias("_b"))
    pieces = views.groupBy("uuid", "_b").agg(
        F.array_sort(F.collect_list(F.struct("start_ts", "event_id", "seq", "page_id"))).alias("_v"))
    per = pieces.groupBy("uuid").agg(F.array_sort(F.collect_list(F.struct("_b", "_v"))).alias("_pieces"))
    pages = F.flatten(F.transform("_pieces", lambda p: F.transform(p["_v"], lambda v: v["page_id"])))
    return per.select("uuid", F.size(pages).cast("long").alias("views"), pages.alias("page_ids"))


PAGE_PROJECTION = ["page_id", "section", "sub_section", "topic"]


def union_distinct_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Set union of the even and odd feeds' (page, section, sub-section, topic) rows, by position, without duplicates."""
    a, b = _even_odd_feeds(spark, root, PAGE_PROJECTION)
    return R.union_distinct(a, b)


def union_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of the even and odd feeds' (page, section, sub-section, topic) rows."""
    a, b = _even_odd_feeds(spark, root, PAGE_PROJECTION)
    return R.union_all(a, b)


def except_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Bag difference of the even minus the odd feed's page rows: max(n - m, 0) copies each."""
    a, b = _even_odd_feeds(spark, root, PAGE_PROJECTION)
    return R.except_all(a, b)


def except_distinct_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Distinct page rows of the even feed that the odd feed never has."""
    a, b = _even_odd_feeds(spark, root, PAGE_PROJECTION)
    return R.except_distinct(a, b)


def partition_by_expression(spark: SparkSession, root: str, n: int = 4,
                            out: str | None = None) -> DataFrame:
    """Place views in ``n`` partitions by ``(page_id div (8 div n)) mod n``,
    write each partition to its own output and return them read back."""
    views = page_views(spark, root).select("seq", "page_id")
    expr = F.pmod(F.floor(F.col("page_id") / F.lit(8 // n)), F.lit(n))
    placed = views.withColumn("partition", expr.cast("int"))
    out = out or work_path(spark, "partition_by_expression")
    sinks.write_routed(placed, out, "partition")
    return spark.read.parquet(out).select("seq", "page_id", F.col("partition").cast("int"))


def daily_unique_readers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct readers per UTC day and section; exact up to a few thousand readers."""
    views = page_views(spark, root).select(F.to_date("start_ts").alias("day"), "section", F.col("user.uuid").alias("uuid"))
    return A.approx_distinct_by(views, ["day", "section"], F.col("uuid"), "readers")


def dwell_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of dwell per section (rank error 0.1 %)."""
    views = page_views(spark, root).where(F.col("end_ts").isNotNull())
    return A.approx_quantiles_by(views, ["section"], dwell_ms(), {"p50_ms": 0.5, "p95_ms": 0.95},
                                 accuracy=1000)


def top_pages_by_dwell(spark: SparkSession, root: str, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` pages with the most reading time per UTC day (ties broken by page id).

    Pages are totalled per day first; the top ``k`` is then taken inside
    ``spread`` hash buckets of pages per day, and the final ranking per day
    runs over at most ``spread * k`` candidates.
    """
    views = page_views(spark, root).select(F.to_date("start_ts").alias("day"), "page_id",
                                           dwell_ms().alias("_d"))
    totals = views.groupBy("day", "page_id").agg(F.count(F.lit(1)).alias("views"),
                                                 F.sum("_d").alias("total_dwell_ms"))
    best = [F.col("total_dwell_ms").desc_nulls_last(), F.col("page_id")]
    bucket = F.pmod(F.xxhash64("page_id"), F.lit(spread))
    local = totals.withColumn("_bucket", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("day", "_bucket").orderBy(*best)))
    candidates = local.where(F.col("_r") <= k).drop("_bucket", "_r")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(*best))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "day", "rank", "page_id", "views", "total_dwell_ms")


def section_hourly_readers(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct readers and views per section and hour of start time.

    Distinct (hour, section, reader) triples are formed first (combined on
    each map task), then counted per (hour, section).
    """
    views = page_views(spark, root).select(F.date_trunc("hour", "start_ts").alias("hour"), "section",
                                           F.col("user.uuid").alias("uuid"))
    per_reader = views.groupBy("hour", "section", "uuid").agg(F.count(F.lit(1)).alias("_n"))
    return per_reader.groupBy("hour", "section").agg(F.count(F.lit(1)).alias("readers"),
                                                     F.sum("_n").alias("views"))


def referrer_host(referrer: str = "referrer") -> Column:
    """Lower-cased host of a web address, without user and port; other text as it is, empty text null."""
    text = F.btrim(F.lower(referrer))
    host = F.regexp_extract(text, r"^https?://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(host, "(?s)^.*@", ""), r":[0-9]*\z", "")
    return F.nullif(F.when(text.rlike("^https?://"), host).otherwise(text), F.lit(""))


def referrer_section_mix(spark: SparkSession, root: str) -> DataFrame:
    """Views and distinct readers per referrer host and section."""
    views = page_views(spark, root).select(referrer_host().alias("referrer_host"), "section",
                                           F.col("user.uuid").alias("uuid"))
    per_reader = views.groupBy("referrer_host", "section", "uuid").agg(F.count(F.lit(1)).alias("_n"))
    return per_reader.groupBy("referrer_host", "section").agg(F.sum("_n").alias("views"),
                                                              F.count("uuid").alias("readers"))


def reader_retention(spark: SparkSession, root: str) -> DataFrame:
    """Readers by the UTC day of their first view, and how many of them are back on each later day."""
    views = page_views(spark, root).select(F.col("user.uuid").alias("uuid"), F.to_date("start_ts").alias("day"))
    readers = views.where("uuid is not null and day is not null").groupBy("uuid").agg(
        F.min("day").alias("cohort_day"), F.collect_set("day").alias("days"))
    active = readers.select("cohort_day", F.explode("days").alias("day")).groupBy(
        "cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(F.count(F.lit(1)).alias("active_readers"))
    cohort = F.max(F.when(F.col("day_no") == 0, F.col("active_readers"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "day_no", cohort.alias("cohort_readers"), "active_readers")


def first_arrivals(views: DataFrame, *columns: str | Column) -> DataFrame:
    """``event_id`` and ``columns`` of every view as it first arrived.

    The explicit number of partitions keeps the sorts of each task small.
    """
    rows = views.select("event_id", "arrival_ts", "seq", *columns)
    return R.first_row(rows.repartition(python_partitions(rows), "event_id"), "event_id", ["arrival_ts", "seq"]).drop("arrival_ts", "seq")


def revision_readership(spark: SparkSession, root: str) -> DataFrame:
    """Views, readers and dwell of every article version from its revision to the page's next one."""
    later = F.lead("revised_ts").over(Window.partitionBy("page_id").orderBy("revised_ts"))
    versions = articles(spark, root).dropDuplicates(["page_id", "revised_ts"]).select(
        "page_id", "revised_ts", later.alias("replaced_ts"), "title", "author")
    views = first_arrivals(page_views(spark, root), "page_id", "start_ts", F.col("user.uuid").alias("uuid"), dwell_ms().alias("_d"))
    current = (F.col("start_ts") >= F.col("revised_ts")) & F.coalesce(F.col("start_ts") < F.col("replaced_ts"), F.lit(True))
    hits = views.join(versions.select("page_id", "revised_ts", "replaced_ts"), "page_id").where(current)
    per_reader = hits.groupBy("page_id", "revised_ts", "uuid").agg(F.count(F.lit(1)).alias("_n"), F.sum("_d").alias("_d"))
    totals = per_reader.groupBy("page_id", "revised_ts").agg(
        F.sum("_n").alias("views"), F.count("uuid").alias("readers"), F.sum("_d").alias("total_dwell_ms"))
    return versions.join(totals, ["page_id", "revised_ts"], "left").na.fill(0, ["views", "readers"])


def front_page_to_long_read(spark: SparkSession, root: str, front_page: int = 1, min_ms: int = 6000,
                            within_minutes: int = 30) -> DataFrame:
    """Front page, directly followed by another page, and the first long read after that, per reader.

    Both later steps are looked up by scans over each reader's views from the
    last to the first, so a reader with many views costs no pairs of views.
    """
    views = first_arrivals(page_views(spark, root), "page_id", F.col("user.uuid").alias("uuid"), dwell_ms().alias("_d"),
                           F.unix_millis("start_ts").alias("_ms")).where("uuid is not null")
    # Negated, the order runs backwards: the greatest of the rows before is the nearest one after.
    back = views.select("uuid", "page_id", "_d", (-F.col("_ms")).alias("_t"), (-F.col("event_id")).alias("_e"))
    hour = F.floor(F.col("_t") / F.lit(3_600_000)).cast("long")
    long_read = F.when(F.col("_d") > min_ms, F.struct("_t", "_e"))
    reads = O.prior_max(back, ["uuid"], ["_t", "_e"], long_read, hour, "_read", keep_buckets=True)
    steps = O.previous_value(reads.withColumn("_view", F.struct("_e", "page_id", "_read")), ["uuid"], ["_t", "_e"],
                             "_view", hour, "_next")
    found = steps.where((F.col("page_id") == front_page) & (F.col("_next.page_id") != front_page)).select(
        (-F.col("_e")).alias("front_event_id"), "uuid", (-F.col("_next._e")).alias("next_event_id"),
        (-F.col("_next._read._e")).alias("read_event_id"), (F.col("_t") - F.col("_next._read._t")).alias("elapsed_ms"))
    return found.where(F.col("elapsed_ms") < within_minutes * 60_000)
