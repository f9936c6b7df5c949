"""Bucketed per-key scans and pane cutting against brute-force Python versions.

Rows are small generated cases with repeated keys, equal times, exact copies
and gaps longer than a bucket, so every cross-bucket path is used.
"""

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import ordered as O
from eventide.operators.panes import deadline_panes, idle_panes
from eventide.operators.sessions import with_gap_session

BASE = dt.datetime(2025, 3, 3)
SCHEMA = "k string, t timestamp, seq bigint, v bigint"

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.integers(-5, 9)),
    min_size=1, max_size=30)


def make_rows(raw, copies):
    rows = []
    for i, (k, sec, v) in enumerate(raw):
        row = (k, BASE + dt.timedelta(seconds=sec), i, None if v < -3 else v)
        rows.append(row)
        if i in copies:
            rows.append(row)
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def ordered_by_key(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        out.setdefault(r[0], []).append(r)
    return out


settings_ = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@settings_
@given(rows_strategy, st.sets(st.integers(0, 29), max_size=4))
def test_running_sum(spark, raw, copies):
    rows = make_rows(raw, copies)
    got = sorted(tuple(r) for r in O.running_sum(
        frame(spark, rows), ["k"], ["t", "seq"], F.col("v"), O.time_bucket("t", 2), "run")
        .select("k", "seq", "run").collect())
    want = []
    for k, rs in ordered_by_key(rows).items():
        total = 0
        for r in rs:
            total += r[3] or 0
            want.append((k, r[2], total))
    assert got == sorted(want)


@settings_
@given(rows_strategy, st.sets(st.integers(0, 29), max_size=4))
def test_prior_max_excludes_peers(spark, raw, copies):
    rows = make_rows(raw, copies)
    got = sorted(tuple(r) for r in O.prior_max(
        frame(spark, rows), ["k"], ["t", "seq"], F.col("v"), O.time_bucket("t", 2), "pm")
        .select("k", "seq", "pm").collect())
    want = []
    for k, rs in ordered_by_key(rows).items():
        for r in rs:
            earlier = [x[3] for x in rs if (x[1], x[2]) < (r[1], r[2]) and x[3] is not None]
            want.append((k, r[2], max(earlier) if earlier else None))
    assert sorted(got, key=repr) == sorted(want, key=repr)


@settings_
@given(rows_strategy)
def test_previous_value(spark, raw):
    rows = make_rows(raw, set())
    got = sorted(tuple(r) for r in O.previous_value(
        frame(spark, rows), ["k"], ["t", "seq"], "seq", O.time_bucket("t", 2), "prev", default=F.lit(-1))
        .select("k", "seq", "prev").collect())
    want = []
    for k, rs in ordered_by_key(rows).items():
        for i, r in enumerate(rs):
            want.append((k, r[2], rs[i - 1][2] if i else -1))
    assert got == sorted(want)


@pytest.mark.parametrize("scan", ["running_sum", "prior_max", "previous_value"])
def test_scans_hold_rows_in_one_sort(spark, scan, capsys):
    """A join would sort the rows of a task a second time, or hold them in memory."""
    df, bucket = frame(spark, make_rows([("a", 0, 1), ("b", 5, 2)], {1})), O.time_bucket("t", 2)
    getattr(O, scan)(df, ["k"], ["t", "seq"], "v" if scan == "previous_value" else F.col("v"), bucket, "out").explain()
    assert "Join" not in capsys.readouterr().out


def two_scans(df):
    """The greatest value before each row's previous row, both scans in the same buckets."""
    order, bucket = ["t", "seq"], O.time_bucket("t", 2)
    first = O.prior_max(df, ["k"], order, F.col("v"), bucket, "pm", keep_buckets=True)
    return O.previous_value(first.withColumn("both", F.struct("seq", "pm")), ["k"], order, "both", bucket, "prev").drop("both")


@settings_
@given(rows_strategy)
def test_second_scan_in_the_same_buckets(spark, raw):
    """Rows without a key are a key of their own, and rows without a time come first."""
    rows = [(None if k == "b" else k, None if t.second == 40 else t, seq, v) for k, t, seq, v in make_rows(raw, set())]
    want = []
    for r in rows:
        place = lambda x: (x[1] or dt.datetime.min, x[2])
        before = sorted((x for x in rows if x[0] == r[0] and place(x) < place(r)), key=place)
        known = [x[3] for x in before[:-1] if x[3] is not None]
        want.append((*r, (before[-1][2], max(known, default=None)) if before else None))
    out = two_scans(frame(spark, rows)).select("k", "t", "seq", "v", "prev").collect()
    assert sorted(((*r[:4], r.prev and tuple(r.prev)) for r in out), key=repr) == sorted(want, key=repr)


def test_second_scan_neither_shuffles_nor_sorts_rows_again(spark):
    plan = two_scans(frame(spark, make_rows([("a", 0, 1), ("b", 5, 2)], {1})))._jdf.queryExecution().executedPlan().toString()
    main = plan[:plan.index("Union")]  # the nodes above the first scan's rows, down its side of the join
    assert len(re.findall(r"\bSort \[", main)) == 1 and len(re.findall(r"\bExchange ", main)) == 1


@settings_
@given(rows_strategy, st.sets(st.integers(0, 29), max_size=4), st.booleans())
def test_gap_sessions(spark, raw, copies, split_on_equal):
    rows = make_rows(raw, copies)
    out = with_gap_session(frame(spark, rows), ["k"], "t", 3_000_000, split_on_equal, bucket_seconds=2)
    got = sorted((r[0], r[1], r[2]) for r in out.select("k", "seq", "session_start").collect())
    want = []
    for k, rs in ordered_by_key(rows).items():
        start, prev = None, None
        for r in rs:
            gap = None if prev is None else (r[1] - prev).total_seconds()
            if prev is None or (gap >= 3 if split_on_equal else gap > 3):
                start = r[1]
            prev = r[1]
            want.append((k, r[2], start))
    assert got == sorted(want)


def test_idle_panes_of_null_keys_and_times(spark):
    """Rows without a key are a key of their own; rows without a time have no pane."""
    rows = [(k, None if sec is None else BASE + dt.timedelta(seconds=sec), i, 0)
            for k in (None, "", "a") for i, sec in enumerate([None, 0, 1, 1, 2, 9, 9, None, 70])]
    out = idle_panes(frame(spark, rows + rows[:1] + rows[8:9]), "k", ["t", "seq"], "t", chunk_seconds=5)
    assert out.columns == ["k", "t", "seq", "v", "pane_no"]
    got = sorted((r.k or repr(r.k), r.seq, r.pane_no) for r in out.collect())
    panes = [(1, 1), (2, 1), (3, 1), (4, 2), (5, 3), (6, 3), (8, 4)]
    assert got == sorted([(k, *p) for k in ("None", "''", "a") for p in panes] + [("None", 8, 4)])


def test_idle_panes_shuffle_whole_rows_once(spark, capsys):
    df = frame(spark, make_rows([("a", 0, 1), ("b", 5, 2)], {1}))
    idle_panes(df, "k", ["t", "seq"], "t").explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert len([columns for columns in shuffles if re.search(r"\bv#", columns)]) == 1
    assert len([columns for columns in shuffles if re.search(r"\bseq#", columns)]) == 1


@settings_
@given(rows_strategy, st.sets(st.integers(0, 29), max_size=4))
def test_deadline_panes(spark, raw, copies):
    rows = make_rows(raw, copies)
    df = frame(spark, rows).select("k", "t", "seq")
    out = deadline_panes(df, "k", ["t", "seq"], "t", n=3, deadline_us=3_000_000, chunk_seconds=1)
    got = sorted(tuple(r) for r in out.select("k", "seq", "pane_no").collect())
    want = []
    for k, rs in ordered_by_key(rows).items():
        pane, count, opened = 0, 0, None
        for r in rs:
            if 0 < count < 3 and r[1] < opened + dt.timedelta(seconds=3):
                count += 1
            else:
                pane, count, opened = pane + 1, 1, r[1]
            want.append((k, r[2], pane))
    assert got == sorted(want)


@settings_
@given(rows_strategy, st.sets(st.integers(0, 29), max_size=4), st.integers(1, 5))
def test_idle_panes(spark, raw, copies, chunk_seconds):
    rows = make_rows(raw, copies)
    df = frame(spark, rows).select("k", "t", "seq")
    out = idle_panes(df, "k", ["t", "seq"], "t", n=3, idle_us=3_000_000, chunk_seconds=chunk_seconds)
    got = sorted(tuple(r) for r in out.select("k", "seq", "pane_no").collect())
    want = []
    for k, rs in ordered_by_key(rows).items():
        pane, count, latest = 0, 0, None
        for r in rs:
            if 0 < count < 3 and r[1] < latest + dt.timedelta(seconds=3):
                count += 1
            else:
                pane, count = pane + 1, 1
            latest = r[1]
            want.append((k, r[2], pane))
    assert got == sorted(want)


@settings_
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30), st.integers(0, 9)), min_size=1,
                max_size=25))
def test_match_sequence(spark, raw):
    from eventide.operators.patterns import FOLLOWED_BY, NEXT, match_sequence
    rows = [(k, t, i, v) for i, (k, t, v) in enumerate(raw)]
    df = spark.createDataFrame(rows, "k string, t bigint, id bigint, v bigint")
    steps = [(F.col("v") > 5, NEXT), (F.col("v") < 3, FOLLOWED_BY), (F.col("v") > 6, NEXT)]
    out = match_sequence(df, "k", ["t", "id"], "t", steps, 8, "id", bucket_width=4)
    got = sorted((r.step0.id, r.step1.id, r.step2.id) for r in out.collect())
    want = []
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for rs in by_key.values():
        for a in range(len(rs)):
            if rs[a][3] <= 5:
                continue
            for b in range(a + 1, len(rs)):
                if rs[b][3] >= 3 or rs[b][1] - rs[a][1] >= 8:
                    continue
                c = b + 1
                if c < len(rs) and rs[c][3] > 6 and rs[c][1] - rs[a][1] < 8:
                    want.append((rs[a][2], rs[b][2], rs[c][2]))
    assert got == sorted(want)


def test_whole_groups_joins_split_groups():
    import pandas as pd

    from eventide.operators.udf import whole_groups

    frame = pd.DataFrame({"a": [None, None, None, "x", "x", "y", "y", "y", "y", "z"], "b": [1, 1, 2, 2, 2, 2, 2, 2, 2, 2], "n": range(10)})
    for size in range(1, 11):
        pieces = [frame.iloc[i:i + size] for i in range(0, 10, size)]
        got = list(whole_groups(iter([*pieces, frame.iloc[:0]]), ["a", "b"]))
        assert [n for f in got for n in f["n"]] == list(range(10))
        groups = [key for f in got for key in f.fillna("none").groupby(["a", "b"]).groups]
        assert len(groups) == len(set(groups)) == 5


@settings_
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30), st.integers(0, 9)), min_size=1, max_size=25))
def test_next_of_a_kind(spark, raw):
    from eventide.operators.patterns import NEXT, NEXT_OF, match_sequence
    rows = [(k, t, i, v) for i, (k, t, v) in enumerate(raw)]
    df = spark.createDataFrame(rows, "k string, t bigint, id bigint, v bigint")
    steps = [("v > 5", NEXT), ("v in (0, 1)", NEXT_OF, F.col("v") < 4)]
    got = sorted((r.step0.id, r.step1.id) for r in match_sequence(df, "k", ["t", "id"], "t", steps, 8, "id", bucket_width=4).collect())
    want = []
    for a in rows:
        later = sorted((r for r in rows if r[0] == a[0] and r[1:3] > a[1:3] and r[3] < 4), key=lambda r: r[1:3])
        if a[3] > 5 and later and later[0][3] < 2 and later[0][1] - a[1] < 8:
            want.append((a[2], later[0][2]))
    assert got == sorted(want)


FOLLOWING = [["next", "next_of"], ["next_of", "next", "next"], ["next_of", "next_of"]]


@settings_
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 30)), st.one_of(st.none(), st.integers(0, 9))),
                min_size=1, max_size=25), st.sampled_from(FOLLOWING))
def test_match_sequence_finds_the_same_without_joins(spark, raw, kinds):
    from eventide.operators.patterns import match_sequence
    df = spark.createDataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(raw)], "k string, t bigint, id bigint, v bigint")
    steps = [("v > 3", "next"), *[("v < 7", kind, F.col("v") % 2 == 0) for kind in kinds]]
    joined, single = (match_sequence(df, "k", ["t", "id"], "t", steps, 8, "id", bucket_width=4, copies=copies) for copies in (True, False))
    assert single.columns == joined.columns
    assert sorted(map(repr, single.collect())) == sorted(map(repr, joined.collect()))


def test_match_sequence_of_distinct_rows_joins_none(spark):
    from eventide.operators.patterns import match_sequence
    df = spark.createDataFrame([("a", 1, 1, 6)], "k string, t bigint, id bigint, v bigint")
    steps = [("v > 5", "next"), ("v < 5", "next"), ("v < 5", "next_of", F.col("v") < 7)]
    plan = match_sequence(df, "k", ["t", "id"], "t", steps, 8, "id", copies=False)._jdf.queryExecution().executedPlan().toString()
    rows = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert plan.count("Join") == 1 and len(rows) == 2  # with each bucket's last row; both sides read the same shuffle
