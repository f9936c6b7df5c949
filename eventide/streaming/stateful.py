"""Keyed state on streams: caller functions with state, panes and idle flushing.

State lives in Spark's state store and is saved with every checkpoint, so a
restarted query continues with the state it had. A key's rows of one
micro-batch arrive as several pandas chunks in no particular order; the
functions here gather and sort them before use.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions import dwell_ms, epoch_window_start
from eventide.operators.rules import apply_discounts
from eventide.session import work_path
from eventide.sources.tables import SCHEMAS
from eventide.streaming.runner import run_available
from eventide.streaming.sources import stream_table

StateFn = Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]


def map_with_state(stream: DataFrame, keys: Sequence[str], fn: StateFn, output_schema: T.StructType | str,
                   state_schema: T.StructType | str, mode: str = "append",
                   timeout: str = GroupStateTimeout.NoTimeout) -> DataFrame:
    """Apply ``fn(key, chunks, state)`` per key and micro-batch with keyed state."""
    return stream.groupBy(*keys).applyInPandasWithState(fn, output_schema, state_schema, mode, timeout)


IDLE_OUTPUT = "section string, window_us bigint, views bigint, total_dwell_ms bigint, closed_by string"
IDLE_STATE = "windows array<bigint>, views array<bigint>, known array<bigint>, total array<bigint>, due array<bigint>, seen array<bigint>"


def idle_flusher(size_us: int, idle_ms: int):
    """State function per section and span of time: holds all open windows of the span.

    Every window has its own time for a look, ``idle_ms`` of processing time
    after its latest view or look. The look asks whether the watermark has
    passed the window's end, or has stood still since then, which means that
    the whole input is quiet. Either closes the window. The timeout is set for
    the earliest look.
    """
    def fn(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        mark, now = state.getCurrentWatermarkMs(), state.getCurrentProcessingTimeMs()
        held = {start: values for start, *values in zip(*state.get)} if state.exists else {}
        if not state.hasTimedOut:
            for chunk in chunks:
                sums = chunk.groupby("window_us")["dwell_ms"].agg(["size", "count", "sum"])
                for start, *new in zip(sums.index.tolist(), *(sums[c].tolist() for c in sums)):
                    views, known, total = held.get(start, (0, 0, 0))[:3]
                    held[start] = (views + new[0], known + new[1], total + int(new[2]), now + idle_ms, mark)
        closed = []
        for start, (views, known, total, due, seen) in list(held.items()):
            if due > now:
                continue
            passed = (start + size_us) // 1000 <= mark
            if passed or mark == seen:
                closed.append((key[0], start, views, total if known else None, "watermark" if passed else "idle"))
                del held[start]
            else:
                held[start] = (views, known, total, now + idle_ms, mark)
        if held:
            state.update(tuple(map(list, zip(*((start, *values) for start, values in held.items())))))
            state.setTimeoutDuration(max(1, min(values[3] for values in held.values()) - now))
        elif state.exists:
            state.remove()
        if closed:
            rows = pd.DataFrame.from_records(closed, columns=["section", "window_us", "views", "total_dwell_ms", "closed_by"])
            yield rows.astype({"total_dwell_ms": "Int64"})
    return fn


def flush_idle_windows_job(spark: SparkSession, root: str, out: str | None = None,
                           size_us: int = 10_000_000, delay: str = "2 seconds", idle_ms: int = 2000,
                           poll_seconds: float = 1.0, span_windows: int = 360) -> DataFrame:
    """Window the view stream per section by start time; windows close when the watermark passes
    them, or when the whole input has been quiet for ``idle_ms`` of processing time.

    Runs on a processing-time trigger so that timeouts fire in batches
    without data, and stops when all input is read and no window is open.
    Running again with the same ``out`` takes in new files only, if any. Views
    that come after their window was closed are reported as one more row of it.
    Up to ``span_windows`` neighbouring windows of a section share one state.
    """
    out = out or work_path(spark, "flush_idle_windows")
    views = stream_table(spark, root, "page_views").withWatermark("start_ts", delay).select(
        "section", "start_ts", F.unix_micros(epoch_window_start("start_ts", size_us)).alias("window_us"), dwell_ms().alias("dwell_ms"),
        F.unix_micros(epoch_window_start("start_ts", size_us * span_windows)).alias("span_us"))
    flushed = map_with_state(views, ["section", "span_us"], idle_flusher(size_us, idle_ms), IDLE_OUTPUT, IDLE_STATE,
                             "append", GroupStateTimeout.ProcessingTimeTimeout)
    flushed = flushed.select("section", F.timestamp_micros("window_us").alias("window_start"),
                             F.timestamp_micros(F.col("window_us") + size_us).alias("window_end"), "views", "total_dwell_ms", "closed_by")
    query = (flushed.writeStream.format("parquet").option("path", f"{out}/windows")
             .option("checkpointLocation", f"{out}/checkpoint").outputMode("append")
             .trigger(processingTime=f"{int(poll_seconds * 1000)} milliseconds").start())
    try:
        wait_until_flushed(query, poll_seconds)
    finally:
        query.stop()
    return spark.read.parquet(f"{out}/windows")


def wait_until_flushed(query, poll_seconds: float) -> None:
    """Block until a batch found no new input and left no keyed state.

    Timeouts keep scheduling batches, so ``processAllAvailable`` would not
    return. Where a batch takes longer than the trigger's interval, the next one
    starts at once, so the query is never seen at rest either.
    """
    while True:
        if query.exception():
            raise query.exception()
        if not query.isActive:
            raise RuntimeError("the stream was stopped before its windows were closed")
        last = query.lastProgress
        if last and not last["numInputRows"] and not any(s["numRowsTotal"] for s in last["stateOperators"]) and not query.status["isDataAvailable"]:
            return
        time.sleep(poll_seconds / 4)


# ---------------------------------------------------------------- prices and discounts

def discounted_prices_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Price and discount streams merged per item in the order of their events.

    Each run keeps the rows that are new; the merge reads all that were kept,
    so a price that lands after discounts of its own period still counts for
    them, and a restart knows every earlier price.
    """
    out = out or work_path(spark, "discounted_prices")
    kept = {}
    for name in ("item_prices", "item_discounts"):
        run_available(stream_table(spark, root, name).writeStream.format("parquet").option("path", f"{out}/{name}")
                      .outputMode("append"), f"{out}/checkpoint/{name}")
        kept[name] = spark.read.schema(SCHEMAS[name]).parquet(f"{out}/{name}")
    return apply_discounts(kept["item_prices"], kept["item_discounts"])


# ---------------------------------------------------------------- count windows

COUNT_STATE = "rows bigint, values array<bigint>"


def count_window_state(n: int, step: int, key_name: str, value_name: str = "total_dwell_ms",
                       position_name: str = "window_no"):
    """State function for count windows per key in ``order`` (``_o1``, ``_o2``).

    With ``step == n`` it emits the sum of every complete run of ``n`` rows
    and keeps only the unfinished run; otherwise it emits, at every row whose
    number is a multiple of ``step``, the sum of the last ``n`` rows (nulls
    skipped; null when none). The state holds the row count and the last
    ``n - 1`` values.
    """
    def fn(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(["_o1", "_o2"], kind="stable")
        count, recent = (int(state.get[0]), list(state.get[1])) if state.exists else (0, [])
        out = []
        for v in rows["_v"].tolist():
            count += 1
            recent.append(None if pd.isna(v) else int(v))
            if step == n:
                if count % n == 0:
                    vals = [x for x in recent[-n:] if x is not None]
                    out.append((key[0], count // n, sum(vals) if vals else None))
                    recent = []
            else:
                recent = recent[-n:]
                if count % step == 0:
                    vals = [x for x in recent if x is not None]
                    out.append((key[0], count, sum(vals) if vals else None))
        keep = recent[-(n - 1):] if n > 1 and step != n else recent
        state.update((count, keep))
        yield pd.DataFrame.from_records(out, columns=[key_name, position_name, value_name])
    return fn


def count_windows_stream(stream: DataFrame, key: str, order: Sequence[str], value, n: int, step: int | None = None,
                         position_name: str | None = None) -> DataFrame:
    """Count windows on a stream with keyed state (``step`` defaults to ``n``, tumbling)."""
    step = step or n
    position_name = position_name or ("window_no" if step == n else "row_no")
    rows = stream.select(F.col(key), F.col(order[0]).alias("_o1"), F.col(order[1]).alias("_o2"),
                         value.alias("_v"))
    key_type = stream.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, {position_name} bigint, total_dwell_ms bigint"
    return map_with_state(rows, [key], count_window_state(n, step, key, "total_dwell_ms", position_name),
                          schema, COUNT_STATE, "append")


# ---------------------------------------------------------------- count-or-time panes

PANE_STATE = "k int, anchor_us bigint, first_us bigint, views bigint, known bigint, total bigint, pane_no bigint"


def pane_state(n: int, limit_us: int, rule: str, key_name: str):
    """State function for count-or-time panes per key, rows in (``_t``, ``_o1``, ``_o2``) order.

    A pane closes when it holds ``n`` rows, when a row comes at or after its
    anchor plus ``limit_us`` (``rule="idle"``: the latest row; ``"deadline"``:
    the opening row), or when the watermark passes that instant (an
    event-time timeout), which also closes the last pane at end of input.
    """
    columns = [key_name, "pane_no", "first_start", "views", "total_dwell_ms"]

    def pane_row(key, st):
        return (key, st["pane_no"], pd.Timestamp(st["first_us"], unit="us", tz="UTC"), st["views"],
                st["total"] if st["known"] else None)

    def fn(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        names = ["k", "anchor_us", "first_us", "views", "known", "total", "pane_no"]
        st = dict(zip(names, state.get)) if state.exists else {"k": 0, "anchor_us": 0, "first_us": 0, "views": 0,
                                                               "known": 0, "total": 0, "pane_no": 0}
        out = []
        if state.hasTimedOut:
            if st["k"]:
                out.append(pane_row(key[0], st))
                st["k"] = 0
        else:
            rows = pd.concat(list(chunks), ignore_index=True).sort_values(["_t", "_o1", "_o2"], kind="stable")
            for t, d in zip(rows["_t"].tolist(), rows["_d"].tolist()):
                t = int(t)
                if 0 < st["k"] < n and t < st["anchor_us"] + limit_us:
                    st["k"] += 1
                    st["views"] += 1
                    if rule == "idle":
                        st["anchor_us"] = t
                else:
                    if st["k"]:
                        out.append(pane_row(key[0], st))
                    st.update(k=1, anchor_us=t, first_us=t, views=1, known=0, total=0, pane_no=st["pane_no"] + 1)
                if not pd.isna(d):
                    st["known"] += 1
                    st["total"] += int(d)
                if st["k"] == n:
                    out.append(pane_row(key[0], st))
                    st["k"] = 0
        state.update(tuple(st[c] for c in names))
        if st["k"]:
            state.setTimeoutTimestamp(st["anchor_us"] // 1000 + limit_us // 1000)
        yield pd.DataFrame.from_records(out, columns=columns)
    return fn


def panes_stream(stream: DataFrame, key: str, order: Sequence[str], ts: str, value, n: int = 3,
                 limit_us: int = 3_000_000, rule: str = "idle", delay: str = "0 seconds") -> DataFrame:
    """Count-or-time panes per key on a stream (keyed state with event-time timeouts)."""
    rows = stream.withWatermark(ts, delay).select(
        F.col(key), F.col(ts), F.unix_micros(ts).alias("_t"), F.col(order[0]).alias("_o1"), F.col(order[1]).alias("_o2"),
        value.alias("_d"))
    key_type = stream.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, pane_no bigint, first_start timestamp, views bigint, total_dwell_ms bigint"
    return map_with_state(rows, [key], pane_state(n, limit_us, rule, key), schema, PANE_STATE, "append",
                          GroupStateTimeout.EventTimeTimeout)


WINDOW_PANE_STATE = "pending bigint, known bigint, total bigint, pane_no bigint, end_us bigint"


def window_pane_state(n: int, key_name: str):
    """State function per (key, window): a pane every ``n`` rows, and the
    remainder when the watermark passes the window's end (event-time timeout)."""
    def fn(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending, known, total, pane_no, end_us = state.get if state.exists else (0, 0, 0, 0, None)
        out = []
        if state.hasTimedOut:
            if pending:
                out.append((key[0], key[1], pane_no + 1, pending, total if known else None))
            state.remove()
        else:
            rows = pd.concat(list(chunks), ignore_index=True).sort_values(["_t", "_o1", "_o2"], kind="stable")
            end_us = int(rows["_end"].iloc[0])
            for d in rows["_d"].tolist():
                pending += 1
                if not pd.isna(d):
                    known += 1
                    total += int(d)
                if pending == n:
                    pane_no += 1
                    out.append((key[0], key[1], pane_no, pending, total if known else None))
                    pending, known, total = 0, 0, 0
            state.update((pending, known, total, pane_no, end_us))
            state.setTimeoutTimestamp(end_us // 1000)
        yield pd.DataFrame.from_records(out, columns=[key_name, "window_start", "pane_no", "views",
                                                      "total_dwell_ms"])
    return fn


def window_panes_stream(stream: DataFrame, key: str, order: Sequence[str], ts: str, value, size_us: int,
                        n: int = 3, delay: str = "0 seconds") -> DataFrame:
    """Panes of ``n`` rows inside each tumbling event-time window per key, the rest at window end."""
    start = epoch_window_start(ts, size_us)
    rows = stream.withWatermark(ts, delay).select(
        F.col(key), start.alias("window_start"), F.col(ts), F.unix_micros(ts).alias("_t"),
        (F.unix_micros(start) + F.lit(size_us)).alias("_end"),
        F.col(order[0]).alias("_o1"), F.col(order[1]).alias("_o2"), value.alias("_d"))
    key_type = stream.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, window_start timestamp, pane_no bigint, views bigint, total_dwell_ms bigint"
    return map_with_state(rows, [key, "window_start"], window_pane_state(n, key), schema, WINDOW_PANE_STATE,
                          "append", GroupStateTimeout.EventTimeTimeout)
