"""File sinks read back exactly; every raw line is either ingested or quarantined with a reason."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import composite_key
from eventide.plans import ingest
from eventide.sources import feed, sinks
from eventide.sources.tables import read_table
from eventide.streaming.runner import run_available

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType())])


def test_delimited_round_trip_keeps_spaces_empties_and_nulls(spark, scratch):
    rows = [(" padded ", 1), ("", 2), (None, 3), ("has|pipe", None), ('quote "q"', 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(scratch, "out")
    sinks.write_delimited(df, path)
    back = sinks.read_delimited(spark, path, SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_text_sink_one_line_per_row(spark, scratch):
    df = spark.createDataFrame([("x", 1), (None, 2)], SCHEMA)
    path = os.path.join(scratch, "text")
    sinks.write_text(df, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["x|1", "|2"]


def test_composite_key(spark):
    df = spark.createDataFrame([("Politics", "Local"), ("Sport", None)], "s string, t string")
    assert [r[0] for r in df.select(composite_key(["s", "t"])).collect()] == ["Politics|Local", "Sport|"]


def test_every_line_is_ingested_or_quarantined(spark, odd_root, scratch):
    lines = read_table(spark, odd_root, "feed_lines")
    out = os.path.join(scratch, "ingest")
    counts = ingest.ingest_feed_lines(spark, lines, out)
    assert counts["valid"] + counts["quarantined"] == lines.count()
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {
        "too few fields", "bad event id", "bad page id", "bad start time", "bad end time"}


def test_marked_feed_rejects_are_kept(spark, odd_root):
    accepted, rejected = feed.ingest_marked_feed(read_table(spark, odd_root, "feed_lines"))
    assert accepted.count() + rejected.count() == read_table(spark, odd_root, "feed_lines").count()


def test_read_feed_lines_numbers_each_file(spark, scratch):
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    # made-up feed files: one ends with a newline and holds an empty line, one does not
    with open(os.path.join(folder, "a.psv"), "w") as f:
        f.write("1|x\n\n3|z\n")
    with open(os.path.join(folder, "b.psv"), "w") as f:
        f.write("7|q\n8|r")
    rows = feed.read_feed_lines(spark, folder).collect()
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in rows)
    assert got == [("a.psv", 1, "1|x"), ("a.psv", 2, ""), ("a.psv", 3, "3|z"), ("b.psv", 1, "7|q"),
                   ("b.psv", 2, "8|r")]


def test_line_numbers_survive_splits(spark, scratch):
    """Made-up files that are read in many splits; a lone carriage return ends no line."""
    folder = os.path.join(scratch, "split")
    os.makedirs(folder)
    texts = {"a.txt": "".join(f"line {i}\r" + "x" * (i % 90) + ("\n" if i % 7 else "\n\n") for i in range(3000)), "b.txt": "one\n", "c.txt": "é\n" * 999 + "end"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    want = [(n, i, line) for n, t in texts.items() for i, line in enumerate(t.removesuffix("\n").split("\n"), 1)]
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = feed.read_feed_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 20
        assert sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in rows.collect()) == want
        streamed = []
        number = lambda batch, _: streamed.extend(feed.number_lines(batch).collect())
        run_available(feed.read_feed_lines(spark, folder, streaming=True, files_per_batch=2).writeStream.foreachBatch(number), os.path.join(scratch, "checkpoint"))
        assert sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in streamed) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
