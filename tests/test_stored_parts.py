"""Tables stored in parts: loads and merges in several batches, again, and after a write that failed."""

import os

import pytest

from eventide.plans import ingest
from eventide.sources.parts import add_part, all_parts, complete_parts
from eventide.sources.tables import articles, page_views, read_table
from tests.compare import spark_rows


def rows(df):
    return sorted(spark_rows(df), key=repr)


def test_unfinished_parts_do_not_count(spark, scratch):
    some = spark.range(3)
    first = add_part(spark, some, f"{scratch}/t")
    spark.range(5).write.parquet(f"{scratch}/t/part-00000001-broken")
    os.remove(f"{scratch}/t/part-00000001-broken/_SUCCESS")
    assert [os.path.basename(p) for p in complete_parts(spark, f"{scratch}/t")] == [os.path.basename(first)]
    add_part(spark, some, f"{scratch}/t")
    assert all_parts(spark, f"{scratch}/t", some.schema).count() == 6
    assert all_parts(spark, f"{scratch}/none", some.schema).count() == 0


@pytest.mark.parametrize("dataset", ["small_root", "odd_root"])
def test_views_load_once_whatever_the_runs(spark, request, dataset, scratch):
    root = request.getfixturevalue(dataset)
    lines, pages = read_table(spark, root, "feed_lines"), articles(spark, root)
    whole = rows(ingest.load_feed_lines(spark, lines, pages, f"{scratch}/one"))
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    reports = []
    for part in (files[:2], files[2:], files):
        reports.append(rows(ingest.load_feed_lines(spark, lines.where(lines.file_name.isin(part)), pages, f"{scratch}/many")))
    assert reports[0] + reports[1] == whole and reports[2] == whole
    for kind in ("views", "quarantine"):
        schema = spark.read.parquet(*complete_parts(spark, f"{scratch}/one/{kind}")).schema
        assert rows(all_parts(spark, f"{scratch}/many/{kind}", schema)) == rows(all_parts(spark, f"{scratch}/one/{kind}", schema))


def test_clean_views_merge_in_any_order(spark, odd_root, scratch):
    views = page_views(spark, odd_root)
    whole = rows(ingest.merge_clean_views(spark, views, f"{scratch}/one"))
    late, early = views.where("seq % 2 = 0"), views.where("seq % 2 = 1")
    for batch in (late, early, views):
        merged = ingest.merge_clean_views(spark, batch, f"{scratch}/many")
    assert rows(merged) == whole


def test_articles_merge_in_any_order(spark, odd_root, scratch):
    pages = articles(spark, odd_root)
    whole = rows(ingest.merge_articles(spark, pages, f"{scratch}/one"))
    newest = pages.orderBy("revised_ts", ascending=False).limit(20)
    for batch in (newest, pages, newest):
        merged = ingest.merge_articles(spark, batch, f"{scratch}/many")
    assert rows(merged) == whole
