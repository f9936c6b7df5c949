"""Line parsers, in-memory rows, views, checked broadcasts and rebalancing on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.operators.joins import join_broadcast
from eventide.operators.relational import rebalance
from eventide.sources.feed import ingest_pages, ingest_prices, ingest_readings
from eventide.sources.tables import from_rows, register_view


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_ingest_pages_lower_cases_whole_line(spark):
    # made-up page lines, one with a bad date and one with too few fields
    df, bad = ingest_pages(lines(spark, [
        "101|Ann Writer|HTTP://News.Example/A|Big Title|Article|20250301|Politics|Local|Votes",
        "102|x|u|t|blog|2025-03-01|a|b|c",
        "103|too|few",
    ]))
    rows = df.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.page_id, r.author, r.url, r.section) == (101, "ann writer", "http://news.example/a", "politics")
    assert r.publish_date == dt.date(2025, 3, 1)
    assert {(b.line, b.reason) for b in bad.collect()} == {("102|x|u|t|blog|2025-03-01|a|b|c", "bad date"), ("103|too|few", "too few fields")}


def test_ingest_readings_and_prices(spark):
    # made-up lines, some of them corrupted
    got, bad = ingest_readings(lines(spark, ["MX-1|41.5|20250303000001", "MX-2|abc|20250303000001", "MX-3|1|2025030300000", "bad"]))
    assert [(r.machine, r.value) for r in got.collect()] == [("MX-1", 41.5)]
    assert [r.reason for r in bad.collect()] == ["bad value", "bad time", "too few fields"]
    prices, _ = ingest_prices(lines(spark, ["i1|97", "i2|x", "i3|98.5"]))
    assert [(r.item, r.price) for r in prices.collect()] == [("i1", 97.0), ("i3", 98.5)]
    pct, bad = ingest_prices(lines(spark, ["i1|25", "i2|-3", "i3|1.5", "i4|"]), "discount")
    assert [(r.item, r.pct) for r in pct.collect()] == [("i1", 25), ("i2", -3)]
    assert [r.reason for r in bad.collect()] == ["bad amount", "bad amount"]


def test_from_rows_and_views(spark):
    rules = from_rows(spark, [("temperature", 45), ("pressure", 450)], "type string, threshold int")
    register_view(rules, "rule_view", ["sensor_type", "limit_value"])
    assert spark.sql("SELECT sum(limit_value) FROM rule_view").first()[0] == 495


def test_join_broadcast_checks_size(spark):
    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k").withColumn("name", F.col("k").cast("string"))
    joined = join_broadcast(big, small, ["k"], "right", max_rows=100)
    assert joined.count() == 1000
    fallback = join_broadcast(big, small, ["k"], "right", max_rows=5)
    assert fallback.count() == 1000


def test_rebalance(spark):
    df = spark.range(1000)
    assert rebalance(df, 7).rdd.getNumPartitions() == 7
    sizes = rebalance(df, 4, ["id"]).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 4 and sum(r[1] for r in sizes) == 1000


def test_threshold_table_and_direction(spark):
    from eventide.operators.rules import threshold_alerts
    df = spark.createDataFrame([("humidity", 30.0), ("temperature", 50.0), ("vibration", None)],
                               "sensor_type string, value double")
    got = [(r.threshold, r.status) for r in threshold_alerts(df, {"humidity": 40}, 100, below=False).collect()]
    assert got == [(40, "NORMAL"), (100, "NORMAL"), (100, None)]
    got = [(r.threshold, r.status) for r in threshold_alerts(df).collect()]
    assert got == [(450, "ALERT"), (45, "NORMAL"), (450, None)]


def test_rule_buckets_do_not_matter(spark, odd_root):
    from eventide.operators.rules import apply_rules
    from eventide.sources.tables import read_table
    from tests.compare import spark_rows

    readings = read_table(spark, odd_root, "machine_readings")
    readings = readings.unionByName(readings.limit(1).withColumn("sensor_type", F.lit(None).cast("string")))
    rules = read_table(spark, odd_root, "alert_rules")
    cols = ["reading_id", "machine", "sensor_type", "value", "rule_id", "threshold", "status"]
    days = apply_rules(readings, rules).select(*cols)
    minutes = apply_rules(readings, rules, bucket_seconds=60).select(*cols)
    assert days.count() == readings.count()
    assert sorted(spark_rows(minutes), key=repr) == sorted(spark_rows(days), key=repr)
    assert apply_rules(readings.limit(0), rules).count() == 0
