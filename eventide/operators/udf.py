"""Caller-supplied functions applied at scale through Arrow batches.

Functions receive and return pandas DataFrames, so Spark moves data to
Python in Arrow batches, never row by row. Grouped forms avoid holding a
whole hot group in one task: ``reduce_groups`` can reduce contiguous slices
of a group first and then the slices' results, and ``combine_reduce`` merges
per-partition partials, whose count per key is bounded by the number of
partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Frame = pd.DataFrame


def map_rows(df: DataFrame, fn: Callable[[Frame], Frame], schema: T.StructType | str) -> DataFrame:
    """Apply a vectorised row function (it may also drop rows) to every Arrow batch."""
    def run(batches: Iterator[Frame]) -> Iterator[Frame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[Frame], Frame], schema: T.StructType | str) -> DataFrame:
    """Apply a function that returns any number of rows per input row
    (a batch in, the concatenated outputs of its rows out)."""
    return map_rows(df, fn, schema)


def map_partitions(df: DataFrame, setup: Callable[[], object],
                   fn: Callable[[object, Frame], Frame], schema: T.StructType | str) -> DataFrame:
    """Run ``setup`` once per partition (task), then ``fn(resource, batch)`` for each batch."""
    def run(batches: Iterator[Frame]) -> Iterator[Frame]:
        resource = setup()
        for batch in batches:
            yield fn(resource, batch)
    return df.mapInPandas(run, schema)


def python_partitions(df: DataFrame) -> int:
    """Partitions for a Python stage: at least the shuffle-partition setting and
    the cluster's cores. An explicit count is not merged by adaptive
    execution, which would otherwise pack small inputs into a few Python tasks."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
               spark.sparkContext.defaultParallelism)


def _key_mask(frame: Frame, keys: Sequence[str], values: tuple) -> pd.Series:
    """Rows of ``frame`` whose ``keys`` equal ``values``, nulls matching nulls."""
    mask = pd.Series(True, index=frame.index)
    for k, v in zip(keys, values):
        col = frame[k]
        mask &= col.isna() if pd.isna(v) else (col == v).fillna(False)
    return mask


def whole_groups(batches: Iterator[Frame], keys: Sequence[str]) -> Iterator[Frame]:
    """Cut batches sorted by ``keys`` anew, so that no group is spread over two frames.

    The pieces of a long group are kept as they come and joined once.
    """
    held: list[Frame] = []
    for batch in batches:
        if not len(batch):
            continue
        key = tuple(batch[k].iloc[-1] for k in keys)
        last = _key_mask(batch, keys, key)
        if not (held and last.all() and _key_mask(held[0].iloc[:1], keys, key).all()):
            ready = [f for f in (*held, batch[~last]) if len(f)]
            if ready:
                yield pd.concat(ready, ignore_index=True)
            held = []
        held.append(batch[last])
    if held:
        yield pd.concat(held, ignore_index=True)


def apply_sorted_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[tuple, Frame], Frame],
                        schema: T.StructType | str, order: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn(key, rows)`` to every group of ``keys``, rows sorted by ``order``.

    ``fn`` returns a pandas DataFrame or a list of row tuples in ``schema`` order.

    Rows are hash-clustered by ``keys`` and sorted inside each partition, then
    streamed to Python in Arrow batches; a batch is cut into its groups with
    pandas, and only the group that may continue into the next batch is held
    back. One Python call thus serves many small groups, which costs far less
    than a round trip per group.
    """
    keys = list(keys)
    order = list(order)
    clustered = df.repartition(python_partitions(df), *keys).sortWithinPartitions(*keys, *order)
    names = (schema if isinstance(schema, T.StructType)
             else df.sparkSession.createDataFrame([], schema).schema).names

    def groups(frame: Frame) -> Iterator[Frame]:
        frames, rows_out = [], []
        for key, rows in frame.groupby(keys, sort=False, dropna=False):
            key = key if isinstance(key, tuple) else (key,)
            out = fn(tuple(None if pd.isna(k) else k for k in key), rows.reset_index(drop=True))
            if isinstance(out, pd.DataFrame):
                if len(out):
                    frames.append(out)
            elif out:
                rows_out.extend(out)
        if rows_out:
            frames.append(pd.DataFrame.from_records(rows_out, columns=names))
        if frames:
            yield pd.concat(frames, ignore_index=True)

    def run(batches: Iterator[Frame]) -> Iterator[Frame]:
        for frame in whole_groups(batches, keys):
            yield from groups(frame)

    return clustered.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[Frame], Frame],
                  schema: T.StructType | str, order: Sequence[str] = (),
                  split_by: Column | None = None) -> DataFrame:
    """Apply ``fn`` to each group of ``keys``, its rows sorted by ``order``.

    ``fn`` returns a pandas DataFrame or a list of row tuples in ``schema``
    order. With ``split_by`` (a column that does not decrease along ``order``, such
    as a time bucket) each group is first reduced slice by slice, and the
    slices' outputs, in slice order, are reduced again per group. That needs
    ``fn`` to be a reduction whose output rows have the input's columns (sums,
    subtotals, extremes); it keeps a hot group from being held by one task.
    """
    keys = list(keys)
    order = list(order)

    if split_by is None:
        return apply_sorted_groups(df, keys, lambda _k, rows: fn(rows), schema, order)
    sliced = df.withColumn("_slice", split_by)
    if isinstance(schema, T.StructType):
        slice_schema: T.StructType | str = T.StructType(
            list(schema.fields) + [T.StructField("_slice", T.LongType())])
    else:
        slice_schema = f"{schema}, _slice bigint"

    def first(key: tuple, rows: Frame):
        part = fn(rows.drop(columns=["_slice"]))
        if isinstance(part, pd.DataFrame):
            return part.assign(_slice=int(key[-1]))
        return [(*row, int(key[-1])) for row in part]

    def second(_key: tuple, rows: Frame):
        return fn(rows.drop(columns=["_slice"]))

    partial = apply_sorted_groups(sliced, [*keys, "_slice"], first, slice_schema, order)
    return apply_sorted_groups(partial, keys, second, schema, ["_slice"])


def combine_reduce(df: DataFrame, keys: Sequence[str], combine: Callable[[Frame], Frame],
                   merge: Callable[[Frame], Frame], schema: T.StructType | str) -> DataFrame:
    """A caller-defined partial aggregate per partition, then a final merge per key.

    ``combine`` turns a batch of input rows into partial rows (``schema``);
    ``merge`` turns partial rows into one partial row per key. Each partition
    combines its batches and merges their partials locally, so after the
    shuffle a key has at most one partial per partition to merge.
    """
    keys = list(keys)

    def partials(batches: Iterator[Frame]) -> Iterator[Frame]:
        parts = [combine(b) for b in batches]
        parts = [p for p in parts if len(p)]
        if parts:
            local = pd.concat(parts, ignore_index=True)
            yield pd.concat([merge(g) for _, g in local.groupby(keys, dropna=False, sort=False)],
                            ignore_index=True)

    return df.mapInPandas(partials, schema).groupBy(*keys).applyInPandas(merge, schema)


def apply_window(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                 fn: Callable[[tuple, Frame], Frame], schema: T.StructType | str,
                 slide: str | None = None) -> DataFrame:
    """Apply ``fn(key, rows)`` to every (event-time window, key) group; the key
    tuple starts with the window's start and end. ``fn`` may return no rows."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    framed = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
    return apply_sorted_groups(framed, ["window_start", "window_end", *keys], fn, schema)
