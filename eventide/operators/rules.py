"""Threshold checks, as-of rule lookups, price merging and event sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import discounted
from eventide.operators import ordered as O
from eventide.operators.patterns import FOLLOWED_BY, NEXT, match_sequence

# Fixed alert thresholds of the plain threshold check: temperature, then every other type.
TEMPERATURE_THRESHOLD = 45
OTHER_THRESHOLD = 450


def alert_status(value: Column, threshold: Column, below: bool = True) -> Column:
    """ALERT when ``value`` is below (or above) ``threshold``, NORMAL otherwise, null for null values."""
    hit = value < threshold if below else value > threshold
    return F.when(value.isNull(), F.lit(None).cast("string")).when(hit, F.lit("ALERT")).otherwise(F.lit("NORMAL"))


def threshold_alerts(readings: DataFrame, thresholds: dict[str, int] | None = None,
                     default: int = OTHER_THRESHOLD, below: bool = True) -> DataFrame:
    """Each reading against the fixed threshold of its type (exact type match).

    ``thresholds`` maps sensor types to thresholds (default: temperature 45);
    every other type gets ``default``.
    """
    table = {"temperature": TEMPERATURE_THRESHOLD} if thresholds is None else thresholds
    threshold = F.lit(default)
    for kind, value in table.items():
        threshold = F.when(F.col("sensor_type") == kind, F.lit(value)).otherwise(threshold)
    return readings.select("*", threshold.cast("int").alias("threshold")).withColumn(
        "status", alert_status(F.col("value"), F.col("threshold"), below))


def rule_ranges(rules: DataFrame, key: str = "sensor_type", start: str = "valid_from") -> DataFrame:
    """Each rule with the time the next rule of its type replaces it (null for the last)."""
    w = Window.partitionBy(key).orderBy(start, "rule_id")
    return rules.withColumn("_valid_to", F.lead(start).over(w))


def apply_rules(readings: DataFrame, rules: DataFrame, key: str = "sensor_type", ts: str = "ts",
                bucket_seconds: int = 86_400, below: bool = True) -> DataFrame:
    """Attach the rule in force at each reading (same type, latest ``valid_from <= ts``, on a tie
    the greatest id) and its status: NORULE before the first rule, else ALERT below the threshold.

    The time that each rule is in force is cut into buckets, as far as there are
    readings, and readings join on type and bucket. So a reading meets only the
    rules of its own bucket, however many there are, and a busy type is spread
    over many tasks. Readings without a type or time have no rule.
    """
    status = F.when(F.col("rule_id").isNull(), F.lit("NORULE")).otherwise(
        alert_status(F.col("value"), F.col("threshold"), below))
    bucket = lambda t: O.time_bucket(t, bucket_seconds)
    first, last = readings.agg(F.min(bucket(ts)), F.max(bucket(ts))).first()
    ranges = rule_ranges(rules.select(key, "rule_id", "threshold", "valid_from"), key)
    start = F.greatest(bucket("valid_from"), F.lit(first).cast("long"))
    end = F.least(bucket("_valid_to"), F.lit(last).cast("long"))
    index = ranges.where(start <= end).select(
        F.col(key).alias("_rk"), "rule_id", "threshold", F.col("valid_from").alias("_from"), "_valid_to",
        F.explode(F.sequence(start, end)).alias("_rb"))
    in_range = (F.col(ts) >= F.col("_from")) & (F.col("_valid_to").isNull() | (F.col(ts) < F.col("_valid_to")))
    joined = readings.join(index, (readings[key] == F.col("_rk")) & (bucket(ts) == F.col("_rb")) & in_range, "left")
    return joined.withColumn("status", status).drop("_rk", "_from", "_valid_to", "_rb")


def apply_discounts(prices: DataFrame, discounts: DataFrame, key: str = "item_id",
                    bucket_seconds: int = 3600) -> DataFrame:
    """Merge price and discount events per item in time order (prices first on a tie).

    A price passes through. A discount gives the latest earlier non-null
    price less its percentage; 0 when no price came yet; the price unchanged
    when it is 0 or less; null when the percentage is null. The latest price
    is found with a bucketed prior-maximum over (ts, rank, id, price)
    structs, so a busy item does not sit in one task.
    """
    p = prices.select(F.lit("price").alias("kind"), F.lit(0).alias("_rank"),
                      F.col("price_id").alias("event_id"), key, "ts",
                      F.col("price").alias("_price"), F.lit(None).cast("long").alias("_pct"))
    d = discounts.select(F.lit("discount").alias("kind"), F.lit(1).alias("_rank"),
                         F.col("discount_id").alias("event_id"), key, "ts",
                         F.lit(None).cast("double").alias("_price"), F.col("pct").alias("_pct"))
    events = p.unionByName(d)
    stamp = F.when((F.col("kind") == "price") & F.col("_price").isNotNull(),
                   F.struct("ts", "_rank", "event_id", "_price"))
    events = O.prior_max(events, [key], ["ts", "_rank", "event_id"], stamp,
                         O.time_bucket("ts", bucket_seconds), "_latest")
    last_price = F.col("_latest._price")
    amount = (F.when(F.col("kind") == "price", F.col("_price"))
              .when(F.col("_pct").isNull(), F.lit(None).cast("double"))
              .when(last_price.isNull(), F.lit(0.0))
              .when(last_price <= 0, last_price)
              .otherwise(discounted(last_price, F.col("_pct"))))
    return events.select("kind", "event_id", key, "ts", amount.alias("amount"))


#: A speed above 65, at once (the very next row) a brake above 5, then any later speed below 60, all within 10 ms.
BRAKING = {
    "key": "device_id", "order": ["ts_ms", "_rank", "reading_id"], "ts": "ts_ms", "within": 10, "id_col": "reading_id",
    "steps": [("kind = 'speed' and reading > 65", NEXT), ("kind = 'brake' and reading > 5", NEXT), ("kind = 'speed' and reading < 60", FOLLOWED_BY)],
}


def braking_rows(readings: DataFrame) -> DataFrame:
    """Vehicle readings as the braking pattern reads them: at one time, speeds come before brakes."""
    rank = F.when(F.col("kind") == "speed", F.lit(0)).otherwise(F.lit(1))
    return readings.select("device_id", "reading_id", "kind", "reading", "ts_ms", rank.alias("_rank"))


def braking_columns(matches: DataFrame) -> DataFrame:
    """Ids and times of the three readings of each match."""
    steps = list(enumerate(("speed", "brake", "slow")))
    return matches.select("device_id", *[F.col(f"step{i}.reading_id").alias(f"{name}_id") for i, name in steps],
                          *[F.col(f"step{i}.ts_ms").alias(f"{name}_ts_ms") for i, name in steps])


def hard_braking(readings: DataFrame) -> DataFrame:
    """Every match of the braking pattern per device; null readings match no step."""
    return braking_columns(match_sequence(braking_rows(readings), **BRAKING))
