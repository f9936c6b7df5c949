"""Sensor, vehicle and price jobs, and the windowed stream-style joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import epoch_window_start
from eventide.operators import joins as J
from eventide.operators import ordered as O
from eventide.operators import rules as K
from eventide.sources.tables import page_views, read_table

SECOND_US = 1_000_000


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each machine reading marked ALERT below its type's fixed threshold."""
    readings = read_table(spark, root, "machine_readings")
    return K.threshold_alerts(readings).select("reading_id", "machine", "sensor_type", "threshold", "status")


def rule_checked_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the latest rule of its exact type at its time, and its status."""
    readings = read_table(spark, root, "machine_readings")
    rules = read_table(spark, root, "alert_rules")
    out = K.apply_rules(readings, rules)
    return out.select("reading_id", "machine", "sensor_type", "value", "rule_id", "threshold", "status")


def machine_alert_rates(spark: SparkSession, root: str, size_us: int = 3600 * SECOND_US) -> DataFrame:
    """Readings, alerts and rule-less readings per machine and hour."""
    checked = K.apply_rules(read_table(spark, root, "machine_readings"), read_table(spark, root, "alert_rules"))
    return checked.groupBy("machine", epoch_window_start("ts", size_us).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("status") == "ALERT").alias("alerts"),
        F.count_if(F.col("status") == "NORULE").alias("norule"))


def machine_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of neighbouring alerts of a machine's sensor, one row per run.

    Alerts with the same number of other readings before them form a run.
    """
    readings = read_table(spark, root, "machine_readings").where("value is not null").distinct()
    checked = K.apply_rules(readings, read_table(spark, root, "alert_rules"))
    keys = ["machine", "sensor_type"]
    calm = F.when(F.col("status") == "ALERT", 0).otherwise(1)
    runs = O.running_sums(checked, keys, ["ts", "reading_id"], {"_calm": calm}, O.time_bucket("ts", 3600))
    first = F.min(F.struct("ts", "reading_id"))
    return runs.where("status = 'ALERT'").groupBy(*keys, "_calm").agg(
        first.alias("_f"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("lowest_value")).select(
        F.col("_f.reading_id").alias("first_reading_id"), *keys, F.col("_f.ts").alias("start_ts"), "end_ts",
        "readings", "lowest_value")


def machine_window_join(spark: SparkSession, root: str, size_us: int = SECOND_US) -> DataFrame:
    """Temperature and pressure readings of a machine paired within each one-second window."""
    readings = read_table(spark, root, "machine_readings")
    temp = readings.where(F.col("sensor_type") == "temperature").select(
        "machine", F.col("reading_id").alias("temp_reading_id"), F.col("value").alias("temperature"),
        F.col("ts").alias("_tts"))
    pres = readings.where(F.col("sensor_type") == "pressure").select(
        "machine", F.col("reading_id").alias("pressure_reading_id"), F.col("value").alias("pressure"),
        F.col("ts").alias("_pts"))
    return J.window_join(temp, pres, ["machine"], "_tts", "_pts", size_us).select(
        "machine", "window_start", "temp_reading_id", "pressure_reading_id", "temperature", "pressure")


def reassemble_events(spark: SparkSession, root: str, size_us: int = 100_000) -> DataFrame:
    """Two projections of the feed joined back on event id within 100 ms windows."""
    views = page_views(spark, root)
    left = views.select("event_id", "page_id", "section", F.col("start_ts").alias("_lts"))
    right = views.select("event_id", "sub_section", "topic", "end_ts", F.col("start_ts").alias("_rts"))
    joined = J.window_join(left, right, ["event_id"], "_lts", "_rts", size_us)
    return joined.select("event_id", "page_id", "section", "sub_section", "topic",
                         F.col("_lts").alias("start_ts"), "end_ts")


def section_window_join_total(spark: SparkSession, root: str, size_us: int = 30 * SECOND_US) -> DataFrame:
    """Feed 0 joined to feed 1 on section, sub-section and 30-second window of end time;
    pairs and the right side's dwell summed over all pairs."""
    views = page_views(spark, root).where(F.col("end_ts").isNotNull())
    left = views.where(F.col("feed_id") == 0)
    right = views.where(F.col("feed_id") == 1)
    return J.window_join_total(left, right, ["section", "sub_section"], "end_ts", size_us)


def discounted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices pass through; each discount gives the latest price less its percentage."""
    return K.apply_discounts(read_table(spark, root, "item_prices"), read_table(spark, root, "item_discounts"))


def hard_braking(spark: SparkSession, root: str) -> DataFrame:
    """Speed above 65, then at once brake above 5, then speed below 60, within 10 ms."""
    return K.hard_braking(read_table(spark, root, "vehicle_readings"))
