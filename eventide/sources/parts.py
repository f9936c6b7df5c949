"""Stored tables that grow or change in whole parts.

Every write adds one numbered folder to the table's path. A part counts once
Spark has left its ``_SUCCESS`` file there, so a write that fails half-way
leaves the table as it was, and a job may read the table it adds to. Tables
that grow are read as all parts, tables that are replaced as the last one.
One job at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def complete_parts(spark: SparkSession, table: str) -> list[str]:
    """Paths of the finished parts of ``table``, oldest first."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/part-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(str(f.getPath().getParent()) for f in found or [])


def add_part(spark: SparkSession, rows: DataFrame, table: str) -> str:
    """Write ``rows`` as the next part of ``table`` and return the part's path."""
    parts = complete_parts(spark, table)
    number = int(parts[-1].rsplit("/part-", 1)[1].split("-")[0]) + 1 if parts else 0
    path = f"{table}/part-{number:08d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(path)
    return path


def all_parts(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Every row of a table that grows; no rows before its first part."""
    parts = complete_parts(spark, table)
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def last_part(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table that is replaced; no rows before its first part."""
    parts = complete_parts(spark, table)
    return spark.read.schema(schema).parquet(parts[-1]) if parts else spark.createDataFrame([], schema)
