"""Event patterns on a stream: rows that may still be part of a match are kept from batch to batch.

Any list of steps that :func:`eventide.operators.patterns.match_sequence` takes
can be watched. Each micro-batch is matched together with the kept rows and
reports the matches that end in it. A key's rows are kept until they are older
than the pattern's time bound, measured from the key's latest row. They are
written by batch, in two folders that take turns: a replayed batch finds the
rows as they were before it and overwrites its own results, so every match is
stored once. Rows are matched in time buckets, so a key with very many rows is
spread over many tasks.

Rows may arrive in any order inside a batch. A batch should hold later rows
than the one before; a row that comes later still can complete a match, but
takes back none.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.patterns import match_sequence
from eventide.operators.rules import BRAKING, apply_rules, braking_columns, braking_rows
from eventide.session import work_path
from eventide.sources.tables import read_table
from eventide.streaming.runner import run_available
from eventide.streaming.sources import stream_table

#: One step: the condition on its row, how it follows the step before, and what else that takes.
Step = tuple


def watch_sequence(stream: DataFrame, out: str, key: str, order: Sequence[str], ts: str, steps: Sequence[Step], within: int, id_col: str,
                   prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows, copies: bool = True, bucket_width: int = 60_000) -> DataFrame:
    """Match ``steps`` on ``stream`` as far as it goes now and return all matches so far, read from ``out``.

    ``prepare`` makes the columns that the steps read, batch by batch. With
    ``copies=False`` equal rows count once. Running again with the same ``out``
    continues with the matches that were open.
    """
    spark = stream.sparkSession

    def match(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).withColumn("_new", F.lit(True))
        if batch_id:
            kept = spark.read.schema(rows.schema).parquet(f"{out}/open/{(batch_id - 1) % 2}")
            rows = rows.unionByName(kept.withColumn("_new", F.lit(False)))
        columns = [c for c in rows.columns if c != "_new"]
        once = lambda some: some if copies else some.groupBy(*columns).agg(F.min("_new").alias("_new"))
        found = match_sequence(once(rows), key, order, ts, steps, within, id_col, bucket_width, keep=["_new"], copies=copies)
        fresh = [F.col(f"step{i}._new") for i in range(len(steps))]
        found = found.where(F.greatest(*fresh)).select(key, *[F.col(f"step{i}").dropFields("_new").alias(f"step{i}") for i in range(len(steps))])
        found.write.mode("overwrite").parquet(f"{out}/matches/batch_id={batch_id}")
        latest = rows.groupBy(F.col(key).alias("_of")).agg(F.max(ts).alias("_latest"))
        still_open = rows.join(latest, F.col(key) == F.col("_of")).where(F.col(ts) > F.col("_latest") - within)
        once(still_open.drop("_of", "_latest")).write.mode("overwrite").parquet(f"{out}/open/{batch_id % 2}")

    run_available(stream.writeStream.foreachBatch(match), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/matches").drop("batch_id")


def hard_braking_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The braking pattern on the vehicle stream: readings that a match can still use
    are held between batches and restarts, and matches are appended."""
    matches = watch_sequence(stream_table(spark, root, "vehicle_readings"), out or work_path(spark, "hard_braking"), prepare=braking_rows, **BRAKING)
    return braking_columns(matches)


FAULT_MINUTES = 30


def fault_steps() -> list[Step]:
    """A temperature alert, directly followed by a pressure alert, and the next temperature alerts too."""
    alert = lambda kind: (F.col("sensor_type") == kind) & (F.col("status") == "ALERT")
    return [(alert("temperature"), "next"), (alert("pressure"), "next"), (alert("temperature"), "next_of", F.col("sensor_type") == "temperature")]


def machine_fault_warnings_job(spark: SparkSession, root: str, out: str | None = None, rules_root: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Warn of a lasting machine fault: a temperature alert, at once a pressure alert, and the
    temperature still alerting at its next reading, less than 30 minutes after the first.

    Rules are read again for every batch and each reading is judged by the rule
    of its own time. Readings without a value are skipped and copies count once.
    """
    def judged(batch: DataFrame) -> DataFrame:
        rows = apply_rules(batch.where("value is not null"), read_table(spark, rules_root or root, "alert_rules"))
        return rows.select("machine", "reading_id", "sensor_type", "status", F.unix_micros("ts").alias("ts_us"))

    matches = watch_sequence(
        stream_table(spark, root, "machine_readings", files_per_trigger), out or work_path(spark, "machine_fault_warnings"),
        "machine", ["ts_us", "reading_id"], "ts_us", fault_steps(), FAULT_MINUTES * 60_000_000, "reading_id", judged, copies=False, bucket_width=3_600_000_000)
    time = lambda step: F.timestamp_micros(f"{step}.ts_us")
    return matches.select(F.col("step0.reading_id").alias("first_reading_id"), "machine", F.col("step1.reading_id").alias("pressure_reading_id"),
                          F.col("step2.reading_id").alias("last_reading_id"), time("step0").alias("start_ts"), time("step2").alias("warned_ts"))
