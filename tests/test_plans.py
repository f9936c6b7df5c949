"""Physical plans: pushed filters, pruned columns, broadcasts where promised, no Python in native jobs."""

import contextlib
import io

from eventide.plans import clickstream, sensors, windows


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_prefix_filter_reaches_scan(spark, small_root):
    plan = plan_of(clickstream.section_prefix_filter(spark, small_root))
    assert "StringStartsWith(section,Po)" in plan


def test_projection_prunes_scan(spark, small_root):
    plan = plan_of(clickstream.view_dwell(spark, small_root))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("keywords" not in line and "referrer" not in line for line in read_schema)


def test_window_report_is_native_and_partially_aggregated(spark, small_root):
    plan = plan_of(windows.window_report(spark, small_root))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "partial_" in plan


def test_rule_lookup_broadcasts_small_rule_table(spark, small_root):
    plan = plan_of(sensors.rule_checked_readings(spark, small_root))
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    assert "CartesianProduct" not in plan


def test_dimension_lookup_never_multiplies(spark, small_root):
    df = clickstream.page_author_enrichment(spark, small_root)
    plan = plan_of(df)
    assert "LeftOuter" in plan and "CartesianProduct" not in plan
    assert df.count() == spark.read.parquet(f"{small_root}/page_views.parquet").count()


def test_pair_counts_do_not_materialise_pairs(spark, small_root):
    plan = plan_of(clickstream.same_page_pair_counts(spark, small_root))
    # both sides are aggregated per page before the join
    assert plan.count("HashAggregate") >= 4


def test_first_arrivals_keep_their_partitions(spark, small_root):
    """Merged partitions would give each core one sort that grows with the input."""
    from eventide.plans.clickstream import first_arrivals
    from eventide.sources.tables import page_views

    first = first_arrivals(page_views(spark, small_root), "page_id")
    assert first.rdd.getNumPartitions() >= int(spark.conf.get("spark.sql.shuffle.partitions"))
