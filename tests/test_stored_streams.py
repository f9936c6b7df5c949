"""Streams over tables stored as one file or as a folder of part files, and runs after the input was closed."""

import os

import pytest

from eventide.plans import ingest
from eventide.sources.sinks import topic_records
from eventide.sources.tables import SCHEMAS
from eventide.streaming import jobs
from eventide.streaming.runner import run_available
from eventide.streaming.sources import stream_table
from tests.compare import spark_rows

STREAMED = ["page_views", "machine_readings", "alert_rules", "item_prices", "item_discounts", "vehicle_readings", "tag_posts"]


@pytest.fixture()
def folders(spark, small_root, scratch):
    """The same tables, each stored as a folder of three part files."""
    for name in STREAMED:
        spark.read.parquet(os.path.join(small_root, f"{name}.parquet")).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_folders_are_read_whole(spark, small_root, folders):
    for name in STREAMED:
        for k, root in enumerate((small_root, folders)):
            out = f"{folders}/out/{name}{k}"
            run_available(stream_table(spark, root, name).writeStream.format("parquet").option("path", out), f"{out}-checkpoint")
            assert spark.read.schema(SCHEMAS[name]).parquet(out).count() == spark.read.parquet(f"{small_root}/{name}.parquet").count()


def test_new_input_after_a_closed_run_is_an_error(spark, small_root, folders):
    out = f"{folders}/report"
    want = spark_rows(jobs.feed_window_report_job(spark, small_root))
    assert spark_rows(jobs.feed_window_report_job(spark, folders, out=out)) == want
    spark.read.parquet(f"{small_root}/page_views.parquet").limit(5).write.parquet(f"{folders}/page_views-more.parquet")
    with pytest.raises(ValueError, match="closed"):
        jobs.feed_window_report_job(spark, folders, out=out)


def test_published_stream_continues_after_a_restart(spark, small_root, folders):
    out = f"{folders}/topic"
    jobs.publish_feed_job(spark, folders, out=out, files_per_trigger=1)
    more = spark.read.parquet(f"{small_root}/page_views.parquet").where("seq % 7 = 0")
    more.write.parquet(f"{folders}/page_views-more.parquet")
    records = jobs.publish_feed_job(spark, folders, out=out)
    both = ingest.publish_records(spark, small_root).unionAll(topic_records(more))
    assert sorted(spark_rows(records), key=repr) == sorted(spark_rows(both), key=repr)
