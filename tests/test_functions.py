"""Scalar functions on small hand-made rows, odd ones included."""

import datetime as dt

from eventide.functions import (
    device_class,
    discounted,
    dwell_ms,
    format_compact_ts,
    hour_and_tag,
    ip_bucket,
    parse_compact_ts,
    split_keywords,
    tokens,
)


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_split_keywords_edges(spark):
    df = one_col(spark, ["a:b:", "a::b", "", ":::", None, "solo"])
    got = [r[0] for r in df.select(split_keywords("s")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], [""], [], None, ["solo"]]


def test_parse_compact_ts_is_strict(spark):
    df = one_col(spark, ["20250303101502", "20250230120000", "2025030310150", "20250303101502 ",
                         "2025-03-03T10", None])
    got = [r[0] for r in df.select(parse_compact_ts("s")).collect()]
    assert got[0] == dt.datetime(2025, 3, 3, 10, 15, 2)
    assert got[1:] == [None, None, None, None, None]


def test_format_round_trip(spark):
    df = one_col(spark, ["20250303101502"])
    assert df.select(format_compact_ts(parse_compact_ts("s"))).first()[0] == "20250303101502"


def test_dwell_keeps_negative_and_null(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0, 5), dt.datetime(2025, 1, 1, 0, 0, 2)),
                                (dt.datetime(2025, 1, 1), None)], "start_ts timestamp, end_ts timestamp")
    assert [r[0] for r in df.select(dwell_ms()).collect()] == [-3000, None]


def test_ip_bucket(spark):
    df = one_col(spark, ["10.0.0.7", "10.0.0.255", ".5", "localhost", "10.0.0.x", None, "10.0.0.", "1.2"])
    got = [r[0] for r in df.select(ip_bucket("s", 4)).collect()]
    assert got == [3, 3, 0, 0, 0, 0, 0, 2]


def test_tokens_split_on_single_spaces(spark):
    df = one_col(spark, ["Hello  World", " x", "", None])
    got = [r[0] for r in df.select(tokens("s", "w")).collect()]
    assert got == [["w_hello", "w_", "w_world"], ["w_", "w_x"], ["w_"], None]


def test_device_class_no_trimming(spark):
    df = one_col(spark, ["Mobile", "MOBILE", " Mobile", "Browser", None])
    assert [r[0] for r in df.select(device_class("s")).collect()] == ["m", "m", "b", "b", "b"]


def test_hour_and_tag(spark):
    df = one_col(spark, ["202503031015,#Tag", "20250303101502,#ÄBC,extra", "20250303 #x", "x,"])
    ok, hour, tag = hour_and_tag("s")
    got = [tuple(r) for r in df.select(ok, hour, tag).collect()]
    assert got == [(True, "2025030310", "#tag"), (True, "2025030310", "#äbc"),
                   (False, "20250303 #", None), (True, "x", "")]


def test_discounted_order_of_operations(spark):
    df = spark.createDataFrame([(97.0, 25), (98.0, 10)], "p double, pct bigint")
    got = [round(r[0], 6) for r in df.select(discounted("p", "pct")).collect()]
    assert got == [72.75, 88.2]


def test_window_start_alignment(spark):
    from eventide.functions import epoch_window_start
    df = spark.createDataFrame([(dt.datetime(2025, 3, 3, 0, 0, 4, 999000),)], "t timestamp")
    assert df.select(epoch_window_start("t", 5_000_000)).first()[0] == dt.datetime(2025, 3, 3, 0, 0, 0)
