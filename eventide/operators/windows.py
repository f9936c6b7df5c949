"""Event-time window reports and sums (tumbling, sliding, per-row slide).

Windows are ``[start, start + size)`` with starts at multiples of the slide
from the epoch, as ``F.window`` builds them. Aggregates are plain Catalyst
aggregates, so each is planned as a partial aggregate before the shuffle and a
final one after it: a hot key is pre-combined on every map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import dwell_ms

ARRIVAL_ORDER = ("arrival_ts", "seq")


def _dur(v: str | int) -> str:
    """Accept '10 seconds' or a number of milliseconds."""
    return f"{int(v)} milliseconds" if isinstance(v, int) else v


def dwell_aggs(value: Column | None = None) -> list[Column]:
    """``views`` (member rows) and ``total_dwell_ms`` (null when no member has an end)."""
    v = dwell_ms() if value is None else value
    return [F.count(F.lit(1)).alias("views"), F.sum(v).alias("total_dwell_ms")]


def member_list(order: Sequence[str] = ARRIVAL_ORDER, id_col: str = "event_id") -> Column:
    """Members as a list of (order..., id) structs sorted by ``order``."""
    return F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(id_col).alias("_id"))))


def ids_of(members: Column) -> Column:
    return F.transform(members, lambda m: m["_id"])


def window_report(views: DataFrame, keys: Sequence[str] = ("section", "sub_section"),
                  ts: str = "start_ts", size: str | int = "1 day", slide: str | int | None = None,
                  order: Sequence[str] = ARRIVAL_ORDER, id_col: str = "event_id",
                  with_ids: bool = True, keep_members: bool = False,
                  presort_seconds: int | None = None) -> DataFrame:
    """Per window and key: bounds, member ids in ``order``, views and total dwell.

    ``with_ids=False`` drops the id list, leaving only fixed-size aggregates;
    ``keep_members=True`` keeps the sortable member structs for a later rollup.
    With ``presort_seconds`` (for long windows) the id lists are first built
    and sorted per slice of ``order[0]`` in parallel and then concatenated in
    slice order, so a large group's final step only appends sorted pieces.
    """
    w = F.window(ts, _dur(size), _dur(slide) if slide is not None else None)
    need_list = with_ids or keep_members
    if need_list and presort_seconds:
        piece = F.floor(F.unix_seconds(F.col(order[0])) / F.lit(presort_seconds)).cast("long")
        pieces = views.groupBy(w.alias("_w"), *keys, piece.alias("_p")).agg(
            *dwell_aggs(), member_list(order, id_col).alias("_m"))
        out = pieces.groupBy("_w", *keys).agg(
            F.sum("views").alias("views"), F.sum("total_dwell_ms").alias("total_dwell_ms"),
            F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_p", "_m"))), lambda x: x["_m"]))
            .alias("_members"))
    else:
        aggs = dwell_aggs()
        if need_list:
            aggs.append(member_list(order, id_col).alias("_members"))
        out = views.groupBy(w.alias("_w"), *keys).agg(*aggs)
    cols = [F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys]
    if with_ids:
        cols.append(ids_of(F.col("_members")).alias("event_ids"))
    cols += ["views", "total_dwell_ms"]
    if keep_members:
        cols.append("_members")
    return out.select(*cols)


def window_rollup(report: DataFrame, keys: Sequence[str] = ("section",)) -> DataFrame:
    """Merge finer window reports into coarser keys: concatenate member lists
    (re-sorted by their order fields) and add up views and totals.

    ``report`` must come from :func:`window_report` with ``keep_members=True``.
    """
    merged = report.groupBy(*keys, "window_start", "window_end").agg(
        F.array_sort(F.flatten(F.collect_list("_members"))).alias("_members"),
        F.sum("views").alias("views"),
        F.sum("total_dwell_ms").alias("total_dwell_ms"),
    )
    return merged.select(*keys, "window_start", "window_end",
                         ids_of(F.col("_members")).alias("event_ids"), "views", "total_dwell_ms")


def window_sum(df: DataFrame, keys: Sequence[str], ts: str, size: str | int,
               slide: str | int | None = None, value: Column | None = None) -> DataFrame:
    """Keyed (or, with no keys, global) dwell sum per tumbling or sliding window."""
    w = F.window(ts, _dur(size), _dur(slide) if slide is not None else None)
    out = df.groupBy(w.alias("_w"), *keys).agg(*dwell_aggs(value))
    return out.select(*keys, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), "views", "total_dwell_ms")


def multi_report(views: DataFrame, key_sets: dict[str, Sequence[str]], ts: str = "start_ts",
                 size: str | int = "1 minute") -> DataFrame:
    """Several keyed window reports from one scan, as SQL grouping sets.

    Each named key set becomes one report; key columns outside a report's set
    are null. A null key value inside its own set stays a group of its own,
    told apart from the grouping null by ``grouping_id``.
    """
    all_keys: list[str] = []
    for ks in key_sets.values():
        all_keys += [k for k in ks if k not in all_keys]
    base = views.select(F.window(ts, _dur(size)).start.alias("window_start"), *all_keys,
                        dwell_ms().alias("_dwell"))
    sets = [[F.col("window_start"), *[F.col(k) for k in ks]] for ks in key_sets.values()]
    grouped = base.groupingSets(sets, "window_start", *all_keys).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("views"),
        F.sum("_dwell").alias("total_dwell_ms"),
    )
    label = None
    for name, ks in key_sets.items():
        gid = sum(1 << (len(all_keys) - 1 - i) for i, k in enumerate(all_keys) if k not in ks)
        cond = F.col("_gid") == gid
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return grouped.select(label.alias("report"), "window_start", *all_keys, "views", "total_dwell_ms")


def count_hits(df: DataFrame, key: str, ts: str, size: str | int, slide: str | int,
               above: int) -> DataFrame:
    """Keys with more than ``above`` rows in a sliding window (hits per window)."""
    w = F.window(ts, _dur(size), _dur(slide))
    return (df.where(F.col(key).isNotNull())
            .groupBy(F.col(key), w.alias("_w")).agg(F.count(F.lit(1)).alias("hits"))
            .where(F.col("hits") > above)
            .select(key, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), "hits"))


def frame_variable_slides(views: DataFrame, ts: str = "start_ts", size_ms: int = 10_000,
                          slide_col: str = "slide_ms", default_slide_ms: int = 10_000) -> DataFrame:
    """Every row once per window its own slide puts it in, with ``window_start``/``window_end``.

    A row with slide ``d`` joins the windows ``[s, s + size)`` for every
    multiple ``s`` of ``d`` with ``ts - size < s <= ts`` (about ``size / d``
    windows, generated with ``sequence``; none when the slide exceeds the size
    and no multiple fits).
    """
    size_us = size_ms * 1000
    d = F.coalesce(F.col(slide_col), F.lit(default_slide_ms)) * F.lit(1000)
    t = F.unix_micros(F.col(ts))
    last = t - F.pmod(t, d)
    # offsets k = 0..kmax with last - k*d > t - size
    kmax = F.floor((last - t + F.lit(size_us - 1)) / d).cast("long")
    ks = F.when(kmax >= 0, F.sequence(F.lit(0).cast("long"), kmax)).otherwise(
        F.array().cast("array<bigint>"))
    exploded = views.select("*", F.explode(ks).alias("_k"), last.alias("_last"), d.alias("_d"))
    starts = F.col("_last") - F.col("_k") * F.col("_d")
    return exploded.select(
        "*", F.timestamp_micros(starts).alias("window_start"),
        F.timestamp_micros(starts + F.lit(size_us)).alias("window_end")).drop("_k", "_last", "_d")


def variable_slide_windows(views: DataFrame, keys: Sequence[str] = ("section", "sub_section"),
                           ts: str = "start_ts", size_ms: int = 10_000,
                           slide_col: str = "slide_ms", default_slide_ms: int = 10_000,
                           order: Sequence[str] = ARRIVAL_ORDER, id_col: str = "event_id") -> DataFrame:
    """Window report where every row picks its own slide; windows of different
    slides with equal bounds are one window."""
    framed = frame_variable_slides(views, ts, size_ms, slide_col, default_slide_ms)
    out = framed.groupBy("window_start", "window_end", *keys).agg(
        *dwell_aggs(), member_list(order, id_col).alias("_members"))
    return out.select("window_start", "window_end", *keys, ids_of(F.col("_members")).alias("event_ids"),
                      "views", "total_dwell_ms")
