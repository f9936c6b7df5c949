"""Count-limited panes cut by a deadline or an idle gap.

Rows of a key are taken in order. A pane holds at most ``n`` rows; a row
joins the open pane unless it is full or the row's time has reached the
pane's latest row time (idle) or opening time (deadline) plus a limit.

Idle panes are gap sessions cut into runs of ``n`` rows. Sessions are found from
keys and times alone and summed up, one row each; a row's pane then follows
from its place in its key and the rows and panes before its session, so whole
rows are shuffled once. Where a deadline pane ends depends on where the previous one
began, so this is a sequential scan per key. To spread a very active key
over many tasks, its rows are cut into time chunks and scanned in three
passes:

1. each chunk is summarised once: its first and last ``n - 1`` times, and
   for every row ``j`` where a fresh scan could start (the rows before ``j``
   having joined a pane carried in from earlier chunks) the panes it opens
   and the state it leaves;
2. per key, the small chunk summaries are folded in order, carrying the
   exact open-pane state from chunk to chunk, which gives each chunk its
   start row ``j`` and the number of panes before it;
3. each chunk is scanned again from ``j`` to number its rows' panes.

Passes 1 and 3 walk numpy arrays of sorted, clustered partitions, so the
per-chunk cost is a few array slices rather than a pandas group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ordered import as_key, row_number, running_sums, time_bucket
from eventide.operators.sessions import with_gap_session
from eventide.operators.udf import whole_groups


def _fresh_scan(ts: np.ndarray, n: int, limit: int) -> tuple[int, int, int, np.ndarray]:
    """Scan ``ts`` from an empty state: (open-pane rows, panes opened, anchor time, pane index per row)."""
    k, anchor, opened = 0, 0, 0
    assign = np.empty(len(ts), dtype=np.int64)
    for i in range(len(ts)):
        t = int(ts[i])
        if 0 < k < n and t < anchor + limit:
            k += 1
        else:
            k, anchor = 1, t
            opened += 1
        assign[i] = opened
    return (k if k < n else 0), opened, anchor, assign


def _groups(keys: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of equal keys in sorted arrays."""
    size = len(keys[0])
    if not size:
        return
    change = np.zeros(size, dtype=bool)
    change[0] = True
    for k in keys:
        change[1:] |= k[1:] != k[:-1]
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], size)
    yield from zip(starts.tolist(), ends.tolist())


def _by_sorted_groups(keys: list[str], fn: Callable[[pd.DataFrame, int, int], list],
                      names: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """mapInPandas body: call ``fn(frame, start, end)`` per run of equal ``keys``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, keys):
            rows: list = []
            for a, b in _groups([frame[k].to_numpy() for k in keys]):
                rows.extend(fn(frame, a, b))
            if rows:
                yield pd.DataFrame.from_records(rows, columns=names)
    return run


def deadline_panes(df: DataFrame, key: str, order: Sequence[str], ts: str, n: int = 3, deadline_us: int = 3_000_000,
                   chunk_seconds: int = 60, keep: Sequence[str] | None = None) -> DataFrame:
    """Every row's ``pane_no`` (from 1 per key, in order), with ``key`` and the ``keep``
    columns (default: all columns; ``_t`` is the time in microseconds).

    Panes close at ``n`` rows or at the opening row's time plus ``deadline_us``.
    Rows with a null key are a key of their own.
    """
    out_cols = [key, *(keep if keep is not None else [c for c in df.columns if c != key])]
    df = df.withColumn("_key", F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")))
    key, key_type, limit_us = "_key", "string", deadline_us
    order = list(order)
    rows = df.withColumn("_chunk", time_bucket(ts, chunk_seconds)).withColumn("_t", F.unix_micros(ts))
    clustered = rows.repartition(key, "_chunk").sortWithinPartitions(key, "_chunk", *order)
    m = n - 1

    def summarise(frame: pd.DataFrame, a: int, b: int) -> list:
        t = frame["_t"].to_numpy()[a:b]
        table = [_fresh_scan(t[j:], n, limit_us)[:3] for j in range(min(n, len(t)))]
        return [(frame[key].iat[a], int(frame["_chunk"].iat[a]), len(t), t[:m].tolist(), t[-m:].tolist(),
                 [x[0] for x in table], [x[1] for x in table], [x[2] for x in table])]

    summary_names = [key, "_chunk", "_count", "_head", "_tail", "_k_out", "_opened", "_anchor"]
    summaries = clustered.select(key, "_chunk", "_t").mapInPandas(
        _by_sorted_groups([key, "_chunk"], summarise, summary_names),
        f"{key} {key_type}, _chunk bigint, _count bigint, _head array<bigint>, _tail array<bigint>, "
        "_k_out array<bigint>, _opened array<bigint>, _anchor array<bigint>")

    def fold(frame: pd.DataFrame, a: int, b: int) -> list:
        k, anchor, offset, out = 0, 0, 0, []
        for i in range(a, b):
            count, head = int(frame["_count"].iat[i]), frame["_head"].iat[i]
            j = 0
            while k and j < count and j < len(head) and k < n and int(head[j]) < anchor + limit_us:
                k += 1
                j += 1
            out.append((frame[key].iat[a], int(frame["_chunk"].iat[i]), j, offset))
            if j < count:
                k, anchor = int(frame["_k_out"].iat[i][j]), int(frame["_anchor"].iat[i][j])
                offset += int(frame["_opened"].iat[i][j])
            # else: every row joined the carried pane; k and anchor already moved on
            if k >= n:
                k = 0
        return out

    states = summaries.repartition(key).sortWithinPartitions(key, "_chunk").mapInPandas(
        _by_sorted_groups([key], fold, [key, "_chunk", "_start", "_offset"]),
        f"{key} {key_type}, _chunk bigint, _start bigint, _offset bigint")

    def number(frame: pd.DataFrame, a: int, b: int) -> np.ndarray:
        t = frame["_t"].to_numpy()[a:b]
        j, offset = int(frame["_start"].iat[a]), int(frame["_offset"].iat[a])
        panes = np.full(len(t), offset, dtype=np.int64)
        if j < len(t):
            panes[j:] = offset + _fresh_scan(t[j:], n, limit_us)[3]
        return panes

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, [key, "_chunk"]):
            panes = [number(frame, a, b) for a, b in _groups([frame[key].to_numpy(), frame["_chunk"].to_numpy()])]
            yield frame[out_cols].assign(pane_no=np.concatenate(panes))

    joined = rows.join(states, [key, "_chunk"]).repartition(key, "_chunk").sortWithinPartitions(
        key, "_chunk", *order)
    fields = {f.name: f for f in rows.schema.fields}
    schema = T.StructType([fields[c] for c in out_cols] + [T.StructField("pane_no", T.LongType())])
    needed = list(dict.fromkeys([*out_cols, key, "_chunk", "_t", "_start", "_offset"]))
    return joined.select(*needed, *[c for c in order if c not in needed]).mapInPandas(run, schema)


def idle_panes(df: DataFrame, key: str, order: Sequence[str], ts: str, n: int = 3, idle_us: int = 3_000_000,
               chunk_seconds: int = 60) -> DataFrame:
    """``df`` with every row's ``pane_no`` (from 1 per key, in order).

    Panes close at ``n`` rows or when the next row comes ``idle_us`` or more
    after the latest. Rows with a null key are a key of their own; rows without
    a time are left out.
    """
    df = df.where(F.col(ts).isNotNull())
    # A chunk is no shorter than a pause, so a session has rows in every chunk that it spans.
    width = max(chunk_seconds, -(-idle_us // 1_000_000))
    sessions = with_gap_session(df.select(key, ts), [key], ts, idle_us, split_on_equal=True, out="_from")
    sessions = sessions.groupBy(key, "_from").agg(F.max(ts).alias("_to"), F.count(F.lit(1)).alias("_size"))
    sessions = sessions.withColumn("_panes", F.ceil(F.col("_size") / n))
    sessions = running_sums(sessions, [key], ["_from"], {"_rows_to": F.col("_size"), "_panes_to": F.col("_panes")}, time_bucket("_to", 3600))
    chunks = as_key(sessions, [key]).select(
        "_key", F.explode(F.sequence(time_bucket("_from", width), time_bucket("_to", width))).alias("_b"), "_from", "_to",
        (F.col("_rows_to") - F.col("_size")).alias("_rows_before"), (F.col("_panes_to") - F.col("_panes")).alias("_panes_before"))
    rows = row_number(df, [key], order, time_bucket(ts, width), "_place", keep_buckets=True)
    found = rows.join(chunks, ["_key", "_b"]).where(F.col(ts).between(F.col("_from"), F.col("_to")))
    pane = F.col("_panes_before") + F.ceil((F.col("_place") - F.col("_rows_before")) / n)
    return found.select(*df.columns, pane.alias("pane_no"))
