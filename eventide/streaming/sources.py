"""Streams over stored tables, and the end-of-input marker that closes them.

A stored table is replayed as a file stream with its fixed schema. A bounded
replay ends with an end-of-input marker: a row whose event time lies far in
the future (the batch counterpart of a final, maximal watermark). It moves
the watermark past every open window so they close; the marker itself falls
in a window that ends after the watermark it creates, so append mode never
emits it. It is deliberately not filtered out before the aggregate: the
optimizer would push such a filter into the scan, below the watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.sources.tables import SCHEMAS, use_utc

# Far beyond any real event, yet inside the range of pandas nanosecond timestamps.
END_OF_INPUT_TIME = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Replay table ``name`` stored under ``root`` as a stream with its fixed schema.

    The stream takes ``<name>.parquet``, a file or a folder of part files, and
    any later ``<name>-<part>.parquet`` that lands beside it.
    """
    use_utc(spark)
    return stream_folder(spark, _stored(root, name), SCHEMAS[name], files_per_trigger)


def _stored(root: str, name: str) -> str:
    return f"{root}/{name}{{,-*}}.parquet"


def require_open(spark: SparkSession, out: str, rows: DataFrame) -> None:
    """Fail if the run in ``out`` was closed and ``rows``, its input, has changed since.

    The end-of-input marker has moved the watermark past every event, so new
    rows would be dropped without a word.
    """
    try:
        closed = spark.read.parquet(f"{out}/closed").first()[0]
    except AnalysisException:  # never closed
        return
    if closed != rows.count():
        raise ValueError(f"the input of {out} was closed by an earlier run; use a new folder, or final=False while input still grows")


def record_closed(spark: SparkSession, out: str, rows: DataFrame) -> None:
    """Note how many rows the closed input of the run in ``out`` has."""
    spark.createDataFrame([(rows.count(),)], "rows bigint").coalesce(1).write.mode("overwrite").parquet(f"{out}/closed")


def stored_rows(spark: SparkSession, root: str, name: str, source: str | None = None) -> DataFrame:
    """What :func:`stream_table`, or a stream of the files in ``source``, reads, as a batch."""
    return spark.read.schema(SCHEMAS[name]).parquet(source or _stored(root, name))


def stream_folder(spark: SparkSession, path: str, schema: T.StructType,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file that lands in ``path`` as a stream with ``schema``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def with_control(spark: SparkSession, data: DataFrame, control_path: str, create: bool = True) -> DataFrame:
    """``data`` plus the end-of-input markers that later land in ``control_path``.

    Several streams may share one control folder (create it once, then pass
    ``create=False``) and pick their own markers with a filter.
    """
    if create:
        # An empty write creates the folder (with a schema-only file) so the stream can watch it.
        spark.createDataFrame([], data.schema).write.mode("append").parquet(control_path)
    return data.unionByName(stream_folder(spark, control_path, data.schema))


def signal_end_of_input(spark: SparkSession, control_path: str, schema: T.StructType, ts: str,
                        values: list[dict[str, object]] | None = None) -> None:
    """Write end-of-input marker rows (one per entry of ``values``, default one)
    with event time far in the future into ``control_path``."""
    rows = []
    for extra in values or [{}]:
        row = {f.name: None for f in schema.fields}
        row.update(extra)
        row[ts] = END_OF_INPUT_TIME
        rows.append(tuple(row[f.name] for f in schema.fields))
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(control_path)
