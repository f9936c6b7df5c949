"""Two connected streams: rows of one meet the version of the other that was in force at their own time.

Versions (rules, prices, settings) are kept in keyed state by the time they
start, and none is forgotten. So a row that arrives in a later run is still
joined to the version of its own time, not to the newest. A version that
arrives after rows of its time doesn't change what was already stored.

Each key is divided into shares: every share holds all versions of the key,
which are few, and a part of its rows, which may be very many. A task thus
reads a small part of a busy key. One share's rows of one micro-batch are held
in memory; with a long backlog, bound the batch by ``files_per_trigger``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.session import work_path
from eventide.streaming.runner import run_available
from eventide.streaming.sources import stream_table

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class VersionsInForce(StatefulProcessor):
    """Keeps a key's versions by start time and gives ``fn`` its rows with the version of their time."""

    def __init__(self, fn: Callable[[pd.DataFrame], pd.DataFrame], versions: T.StructType):
        self.fn, self.schema = fn, versions

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.versions = handle.getMapState("versions", "since bigint", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        names = self.schema.names
        known = {since: tuple(version) for (since,), version in self.versions.iterator()}
        waiting = []
        for chunk in rows:
            for since, *version in chunk.loc[chunk["is_version"], ["event_us", *names]].itertuples(index=False, name=None):
                version = tuple(None if pd.isna(v) else v for v in version)
                if since not in known or version[0] > known[since][0]:
                    known[since] = version
                    self.versions.updateValue((since,), version)
            waiting.append(chunk[~chunk["is_version"]].drop(columns=names))
        starts = sorted(known)
        table = pd.DataFrame.from_records([known[s] for s in starts], columns=names).convert_dtypes()
        for chunk in waiting:
            if len(chunk):
                at = np.searchsorted(np.array(starts, "int64"), chunk["event_us"].to_numpy("int64"), side="right") - 1
                found = table.reindex(at)  # -1, before the first version, gives nulls
                yield self.fn(pd.concat([chunk.reset_index(drop=True), found.reset_index(drop=True)], axis=1))

    def close(self) -> None:
        pass


def map_with_versions(rows: DataFrame, versions: DataFrame, key: str, ts: str, since: str, row_id: str, version_columns: Sequence[str],
                      fn: Callable[[pd.DataFrame], pd.DataFrame], output_schema: T.StructType | str, shares: int = 32) -> DataFrame:
    """Apply ``fn`` to chunks of the stream ``rows``, each row with the version of its ``key`` in force at ``ts``.

    A version is in force from ``since`` until the next one starts; of two that
    start together, the one with the greater first column of
    ``version_columns`` counts. Rows before the first version have nulls in
    these columns, whose names must differ from those of ``rows``. ``fn`` also
    sees the columns ``key_share``, ``is_version`` and ``event_us``; none may
    start with an underscore, which Spark's pandas chunks don't keep. Versions
    without a key or start are ignored; rows without a time are dropped.
    Needs the RocksDB state store (``STATE_STORE``) when the query starts.
    """
    values = T.StructType([versions.schema[c] for c in version_columns])
    share = F.pmod(F.xxhash64(row_id), F.lit(shares))
    tagged_rows = rows.where(F.col(ts).isNotNull()).select(
        "*", share.alias("key_share"), F.lit(False).alias("is_version"), F.unix_micros(ts).alias("event_us"), *[_blank(f) for f in values])
    copies = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).withColumn("key_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    tagged_versions = copies.select(
        *[F.col(key) if f.name == key else _blank(f) for f in rows.schema], F.col("key_share").cast("long"), F.lit(True).alias("is_version"),
        F.unix_micros(since).alias("event_us"), *version_columns)
    return tagged_rows.unionByName(tagged_versions).groupBy(key, "key_share").transformWithStateInPandas(
        VersionsInForce(fn, values), output_schema, "append", "None")


def _blank(field: T.StructField):
    """Zero for whole numbers, since pandas turns a column of them with nulls into inexact floats; null for all others."""
    return F.lit(0 if isinstance(field.dataType, T.IntegralType) else None).cast(field.dataType).alias(field.name)


def check_readings(rows: pd.DataFrame) -> pd.DataFrame:
    """ALERT below the threshold of the rule in force, NORMAL otherwise, null without a value, NORULE before the first rule."""
    below = (rows["value"] < rows["threshold"].astype("Float64")).fillna(False).astype(bool)
    status = pd.Series(np.where(below, "ALERT", "NORMAL"), dtype=object)
    status[rows["value"].isna()] = None
    status[rows["rule_id"].isna()] = "NORULE"
    return rows[["reading_id", "machine", "sensor_type", "value", "rule_id", "threshold"]].assign(status=status)


def map_with_state_job(spark: SparkSession, root: str, out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Readings and rules read as two streams: keyed state holds every rule by its start, and each
    reading is checked by the rule of its own time, in whichever run it arrives.

    Results are appended to a table and read back.
    """
    out = out or work_path(spark, "map_with_state")
    readings = stream_table(spark, root, "machine_readings", files_per_trigger).select("reading_id", "machine", "sensor_type", "value", "ts")
    checked = map_with_versions(
        readings, stream_table(spark, root, "alert_rules"), "sensor_type", "ts", "valid_from", "reading_id", ["rule_id", "threshold"], check_readings,
        "reading_id bigint, machine string, sensor_type string, value double, rule_id int, threshold int, status string")
    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        run_available(checked.writeStream.format("parquet").option("path", f"{out}/rows").outputMode("append"), f"{out}/checkpoint")
    finally:
        spark.conf.set(STATE_STORE, store)
    return spark.read.parquet(f"{out}/rows")
