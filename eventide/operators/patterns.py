"""Keyed event sequences: a predicate per step, strict or relaxed contiguity, a time bound.

A pattern is a list of steps. Step 0 picks the rows that can start a match;
each later step either must be the very next row of the key (``"next"``) or
may be any later row (``"followed_by"``) or must be the first later row of a
kind (``"next_of"``, with a second condition that tells the kind). Every row of
a match must lie strictly less than ``within`` after the first. All matches are
reported.

Strict steps follow a row's successor link (found with the bucketed
previous-row scan, then joined on row identity), and so do steps of a kind,
whose link is found by the same kind of scan backwards; relaxed steps join on
the key and a time bucket ``within`` wide, keeping only later rows inside the
bound. No step compares rows outside a few buckets of each other.

Where no step is relaxed and no row comes twice, a row begins at most one match.
Then each row carries the rest of its match back to the rows before it, in the
buckets of one scan, and nothing is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered as O

NEXT = "next"
FOLLOWED_BY = "followed_by"
NEXT_OF = "next_of"


def match_sequence(df: DataFrame, key: str, order: Sequence[str], ts: str, steps: Sequence[tuple],
                   within: int, id_col: str, bucket_width: int = 60_000, keep: Sequence[str] = (), copies: bool = True) -> DataFrame:
    """Every match of ``steps`` per ``key``: one struct column ``step<i>`` per step
    holding the row's order columns, ``ts``, ``id_col`` and the ``keep`` columns.

    ``ts`` is a numeric time (for example epoch milliseconds) and ``within``
    and ``bucket_width`` are in its unit. Conditions are columns or SQL. Rows are ordered by ``order``, which
    must end with a unique column and, for ``"next_of"`` steps, be all integers.
    Rows with a null key match nothing. ``copies=False`` says that no row comes
    twice.
    """
    order = list(order)
    fields = list(dict.fromkeys([*order, ts, id_col, *keep]))
    kinds = {kind for _, kind, *_ in steps[1:]}
    if not copies and NEXT_OF in kinds and kinds <= {NEXT, NEXT_OF}:
        return _single_matches(df, key, order, ts, steps, within, fields, bucket_width)
    # Per "next_of" step, each row's first later row of the kind, as its negated order columns.
    onward = {i: f"_to{i}" for i, (_, kind, *_) in enumerate(steps) if i and kind == NEXT_OF}
    for i, name in onward.items():
        place = F.when(steps[i][2], F.struct(*[(-F.col(c)).alias(c) for c in order]))
        df = O.prior_max(df, [key], [-F.col(c) for c in order], place, -F.floor(F.col(ts) / F.lit(bucket_width)).cast("long"), name)
    rows = df.withColumn("_row", F.struct(*[F.col(c) for c in fields]))
    flags = [_holds(step).alias(f"_s{i}") for i, step in enumerate(steps)]
    rows = rows.select(key, "_row", *flags, *onward.values())
    if any(kind == NEXT for _, kind, *_ in steps[1:]):
        linked = O.previous_value(rows.select(key, "_row", *[f"_s{i}" for i in range(len(steps))], *onward.values(),
                                              *[F.col(f"_row.{c}").alias(f"_o_{c}") for c in order]),
                                  [key], [f"_o_{c}" for c in order], "_row",
                                  F.floor(F.col(f"_row.{ts}") / F.lit(bucket_width)).cast("long"), "_prev")
        rows = linked.drop(*[f"_o_{c}" for c in order])
    else:
        rows = rows.withColumn("_prev", F.lit(None))
    link = lambda i: [F.col(onward[i]).alias("_onward")] if i in onward else []
    matches = rows.where(F.col("_s0")).select(key, F.col("_row").alias("step0"), *link(1))
    for i, (_, kind, *_) in enumerate(steps[1:], start=1):
        cand = rows.where(F.col(f"_s{i}")).select(key, F.col("_row").alias(f"step{i}"), "_prev", *link(i + 1))
        start_ts = F.col(f"step0.{ts}")
        if kind == NEXT:
            matches = matches.withColumn("_link", F.col(f"step{i - 1}"))
            cand = cand.withColumnRenamed("_prev", "_link")
            joined = matches.join(cand, [key, "_link"]).drop("_link")
        elif kind == NEXT_OF:
            place = F.struct(*[(-F.col(f"step{i}.{c}")).alias(c) for c in order])
            joined = matches.withColumnRenamed("_onward", "_link").join(cand.drop("_prev").withColumn("_link", place), [key, "_link"]).drop("_link")
        elif kind == FOLLOWED_BY:
            first_bucket = F.floor(start_ts / F.lit(within)).cast("long")
            spread = matches.withColumn("_tb", F.explode(F.array(first_bucket, first_bucket + 1)))
            cand = cand.drop("_prev").withColumn("_tb", F.floor(F.col(f"step{i}.{ts}") / F.lit(within))
                                                 .cast("long"))
            joined = spread.join(cand, [key, "_tb"]).drop("_tb")
            prev_pos = F.struct(*[F.col(f"step{i - 1}.{c}") for c in order])
            this_pos = F.struct(*[F.col(f"step{i}.{c}") for c in order])
            joined = joined.where(this_pos > prev_pos)
        else:
            raise ValueError(f"unknown contiguity {kind!r}")
        matches = joined.where(F.col(f"step{i}.{ts}") - start_ts < F.lit(within))
    return matches


def _holds(step: tuple) -> Column:
    """Whether a row meets the step's condition; null is no."""
    return F.coalesce(F.expr(step[0]) if isinstance(step[0], str) else step[0], F.lit(False))


def _single_matches(df: DataFrame, key: str, order: Sequence[str], ts: str, steps: Sequence[tuple], within: int,
                    fields: Sequence[str], bucket_width: int) -> DataFrame:
    """Matches of ``"next"`` and ``"next_of"`` steps. From the last step to the first, every row
    looks up the row that could be the step after it, with the steps found from there on."""
    back = [f"_back{i}" for i in range(len(order))]
    rows = df.where(F.col(key).isNotNull()).withColumns({n: -F.col(c) for n, c in zip(back, order)})
    bucket = -F.floor(F.col(ts) / F.lit(bucket_width)).cast("long")
    row, matches, later = F.struct(*fields), F.lit(True), []
    for i in range(len(steps) - 1, 0, -1):
        step = F.when(_holds(steps[i]) & matches, F.struct(row.alias(f"step{i}"), *later))
        if steps[i][1] == NEXT_OF:
            place = F.when(steps[i][2], F.struct(*back, step.alias("step")))
            rows = O.prior_max(rows.drop(*O.PLACE), [key], back, place, bucket, f"_then{i}", keep_buckets=True)
            found = F.col(f"_then{i}.step")
        else:
            rows = O.previous_value(rows.withColumn("_step", step), [key], back, "_step", bucket, f"_then{i}")
            found = F.col(f"_then{i}")
        matches, later = found.isNotNull(), [found[f"step{j}"].alias(f"step{j}") for j in range(i, len(steps))]
    found = rows.where(_holds(steps[0]) & matches).select(key, row.alias("step0"), *later)
    for i in range(1, len(steps)):
        found = found.where(F.col(f"step{i}.{ts}") - F.col(f"step0.{ts}") < F.lit(within))
    return found
