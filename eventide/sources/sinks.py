"""Writers: delimited text, one-line-per-row text, routed outputs and message topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import format_compact_ts, ip_bucket


NULL_TEXT = "\\N"


def write_delimited(df: DataFrame, path: str, sep: str = "|", header: bool = False) -> None:
    """Delimited text, overwriting ``path``. Values are written as they are:
    surrounding spaces are kept, nulls are written as ``\\N`` and empty
    strings as an empty quoted field, so the two stay apart when read back."""
    (df.write.mode("overwrite")
     .option("sep", sep).option("header", str(header).lower()).option("nullValue", NULL_TEXT)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|",
                   header: bool = False) -> DataFrame:
    """Read back what :func:`write_delimited` wrote, with a fixed schema."""
    return (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
            .option("nullValue", NULL_TEXT).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST").csv(path))


def write_text(df: DataFrame, path: str, sep: str = "|") -> None:
    """One line per row: the columns cast to text and joined by ``sep``."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_routed(df: DataFrame, path: str, route: str = "route", fmt: str = "parquet") -> None:
    """Every route to its own folder ``route=<value>`` in a single pass over ``df``."""
    df.write.mode("overwrite").partitionBy(route).format(fmt).save(path)


def feed_line(views: DataFrame, sep: str = "|") -> DataFrame:
    """Page views back to their 13-field pipe-separated text form."""
    fields = [
        F.col("event_id").cast("string"), F.col("page_id").cast("string"), F.col("referrer"),
        F.col("section"), F.col("sub_section"), F.col("topic"),
        F.array_join(F.col("keywords"), ":"),
        format_compact_ts("start_ts"), format_compact_ts("end_ts"), F.col("device_type"),
        F.col("user.uuid"), F.col("user.subscriber_id"), F.col("user.ip_address"),
    ]
    return F.concat_ws(sep, *[F.coalesce(f, F.lit("")) for f in fields])


def topic_records(views: DataFrame, partitions: int = 4) -> DataFrame:
    """Message records keyed by reader address: (key, value line, partition)."""
    return views.select(
        F.col("user.ip_address").alias("key"),
        feed_line(views).alias("value"),
        ip_bucket(F.col("user.ip_address"), partitions).alias("partition"),
    )


def write_topic(records: DataFrame, topic: str, servers: str,
                options: dict[str, str] | None = None) -> None:
    """Publish records to a Kafka topic with their key and partition.

    Needs the Spark Kafka connector on the class path.
    """
    writer = (records.selectExpr("key", "value", "partition")
              .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def write_topic_files(records: DataFrame, path: str, partitions: Sequence[int] | None = None) -> None:
    """Topic stand-in on shared storage: one folder per topic partition, appended to."""
    records.write.mode("append").partitionBy("partition").parquet(path)
