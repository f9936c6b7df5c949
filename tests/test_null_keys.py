"""Readers without an id, or with an empty one, are counted like any other."""

import os

import pytest
from pyspark.sql import functions as F

from eventide import plans
from eventide.plans import catalog
from eventide.sources.tables import page_views
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def folder(spark, small_root, tmp_path_factory):
    """The views with a tenth of the ids made null and another tenth empty, made up for the test."""
    path = str(tmp_path_factory.mktemp("nulls"))
    part = F.col("event_id") % 10
    uuid = F.when(part == 1, F.lit(None)).when(part == 2, F.lit("")).otherwise(F.col("user.uuid"))
    views = page_views(spark, small_root).withColumn("user", F.col("user").withField("uuid", uuid))
    views.coalesce(1).write.parquet(f"{path}/parts")
    part_file = next(f for f in os.listdir(f"{path}/parts") if f.endswith(".parquet"))
    os.link(f"{path}/parts/{part_file}", f"{path}/page_views.parquet")
    return path


@pytest.mark.parametrize("name", ["prior_page", "count_or_idle_sums", "count_or_deadline_sums", "explicit_session_counts"])
def test_no_view_is_lost(spark, folder, name):
    assert_same(catalog.JOBS[name](spark, folder), duck(folder), plans.job_sql(name))


def test_small_groups_are_counted_exactly(spark, folder):
    got = {(r.day, r.section): r.readers for r in catalog.JOBS["daily_unique_readers_approx"](spark, folder).collect()}
    exact = page_views(spark, folder).groupBy(F.to_date("start_ts").alias("day"), "section").agg(F.countDistinct("user.uuid").alias("n")).collect()
    assert {(r.day, r.section): r.n for r in exact if r.n <= 100}.items() <= got.items()
