"""Tag-post jobs: hashtag counts per hour and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import hour_and_tag, tokens
from eventide.sources.tables import read_table


def hashtag_lines(posts: DataFrame) -> DataFrame:
    """(hour, tag) of every tag line with at least two comma-separated fields."""
    ok, hour, tag = hour_and_tag("line")
    return posts.where(ok).select(hour.alias("hour"), tag.alias("tag"))


def hourly_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per hour and lower-cased tag."""
    return hashtag_lines(read_table(spark, root, "tag_posts")).groupBy("hour", "tag").agg(
        F.count(F.lit(1)).alias("n"))


def frequent_hashtags(spark: SparkSession, root: str, above: int = 1) -> DataFrame:
    """Hourly tag counts strictly above ``above``."""
    return hourly_hashtag_counts(spark, root).where(F.col("n") > above)


def trending_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` tags of each hour that gained most lines over the clock hour before."""
    counts = hashtag_lines(read_table(spark, root, "tag_posts")).where(
        F.col("hour").rlike("^[0-9]{10}$") & (F.col("tag") != "")).groupBy("hour", "tag").agg(F.count(F.lit(1)).alias("n"))
    timed = counts.withColumn("_t", F.try_to_timestamp("hour", F.lit("yyyyMMddHH"))).where("_t is not null")
    by_tag = Window.partitionBy("tag").orderBy("_t")
    follows = F.lag("_t").over(by_tag) == F.col("_t") - F.expr("interval 1 hour")
    gained = timed.withColumn("previous_n", F.when(follows, F.lag("n").over(by_tag)).otherwise(0)).withColumn(
        "gain", F.col("n") - F.col("previous_n")).where("gain > 0")
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("gain"), F.desc("n"), "tag"))
    return gained.withColumn("rank", rank).where(F.col("rank") <= k).select("hour", "rank", "tag", "n", "previous_n", "gain")


def word_count(spark: SparkSession, root: str, prefix: str = "w") -> DataFrame:
    """Occurrences of every ``prefix_word`` token of the post bodies (single-space split)."""
    posts = read_table(spark, root, "tag_posts")
    words = posts.select(F.explode(tokens("body", prefix)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
