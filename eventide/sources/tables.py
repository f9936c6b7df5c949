"""Stored tables of the clickstream, sensor, price and tag-post domains.

Each table is read with a fixed schema (never inferred), so a job plans the
same way whatever files are present, and projections and filters reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("subscriber_id", T.StringType()),
    T.StructField("ip_address", T.StringType()),
])

PAGE_VIEWS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("sub_section", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("user", USER),
    T.StructField("feed_id", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("is_marker", T.BooleanType()),
    T.StructField("slide_ms", T.LongType()),
    T.StructField("client_session", T.LongType()),
])

FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ARTICLES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("publish_date", T.DateType()),
    T.StructField("section", T.StringType()),
    T.StructField("sub_section", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("revised_ts", T.TimestampType()),
])

MACHINE_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("machine", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

ALERT_RULES = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("threshold", T.IntegerType()),
    T.StructField("valid_from", T.TimestampType()),
])

VEHICLE_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("reading", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
])

ITEM_PRICES = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

ITEM_DISCOUNTS = T.StructType([
    T.StructField("discount_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("pct", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

TAG_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "page_views": PAGE_VIEWS,
    "feed_lines": FEED_LINES,
    "articles": ARTICLES,
    "machine_readings": MACHINE_READINGS,
    "alert_rules": ALERT_RULES,
    "vehicle_readings": VEHICLE_READINGS,
    "item_prices": ITEM_PRICES,
    "item_discounts": ITEM_DISCOUNTS,
    "tag_posts": TAG_POSTS,
}


def use_utc(spark: SparkSession) -> None:
    """Make the session evaluate dates, hours and time texts in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root`` with its fixed schema.

    All stored times are UTC instants and the jobs' days, hours and
    ``yyyyMMddHHmmss`` texts are UTC too, so the session time zone is set to
    UTC here.
    """
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def page_views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_views")


def articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "articles")


def from_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A small in-memory table, such as a rule set, with an explicit schema."""
    return spark.createDataFrame(rows, schema)


def register_view(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Expose ``df`` (batch or stream) to SQL as ``name``, optionally renaming its columns by position."""
    named = df.toDF(*columns) if columns else df
    named.createOrReplaceTempView(name)
    return named


def read_topic(spark: SparkSession, topic: str, servers: str, streaming: bool = False,
               options: dict[str, str] | None = None) -> DataFrame:
    """Kafka topic values as text lines (``line``), with the record key and timestamp.

    Needs the Spark Kafka connector on the class path.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS line",
                                    "timestamp AS ingest_ts")
