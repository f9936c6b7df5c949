"""Raw pipe-separated page-view lines to typed rows, with a quarantine.

Lines are split on ``|`` keeping empty fields and without trimming. Every
check is a native expression, so validation runs inside the scan's code
generation; a line either yields a typed row or a quarantine row carrying
its file, line number and the first failing reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import digits_only, parse_compact_ts, split_keywords
from eventide.sources.tables import FEED_LINES

SEP = "\\|"


def read_feed_lines(spark: SparkSession, path: str, streaming: bool = False,
                    files_per_batch: int | None = None) -> DataFrame:
    """Text files under ``path`` as (file_name, line_no, line); ``line_no`` is 1-based.

    Only a line feed ends a line. Large files are read in splits by many tasks.
    A stream gives (file_name, split_start, line) instead: it takes files whole,
    so :func:`number_lines` can number the lines of each micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.format("text").option("lineSep", "\n").load(path)
    lines = raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"),
                       F.col("value").alias("line"))
    return lines if streaming else number_lines(lines)


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from lines as a scan gives them, with the start of their split.

    The lines of each split are counted and the counts added up along each
    file. The table of counts has one row for each split, some 128 MB of
    input, and is small enough to be sent to all tasks.
    """
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    counts = placed.groupBy("file_name", "split_start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file_name", "split_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(F.broadcast(starts), ["file_name", "split_start"]).select("file_name", (F.col("_at") + F.col("_shift")).alias("line_no"), "line")


def _fields(lines: DataFrame, text: Column | None = None) -> DataFrame:
    f = F.split(F.col("line") if text is None else text, SEP, -1)
    return lines.select("*", f.alias("_f"), F.size(f).alias("_n"))


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _id(i: int) -> Column:
    return F.when(digits_only(_field(i)), _field(i).try_cast("bigint"))


def _view_checks() -> list[tuple[Column, str]]:
    """(failing condition, reason) pairs for a page-view line, in order."""
    return [
        (F.col("_n") < 13, "too few fields"),
        (_id(0).isNull(), "bad event id"),
        (_id(1).isNull(), "bad page id"),
        (parse_compact_ts(_field(7)).isNull(), "bad start time"),
        (parse_compact_ts(_field(8)).isNull(), "bad end time"),
    ]


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    reason = None
    for cond, text in checks:
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    return reason


def _checked(fields: DataFrame, checks: list[tuple[Column, str]], keep: Sequence[str],
             columns: list[Column]) -> tuple[DataFrame, DataFrame]:
    """(typed rows of the lines that pass, the other lines with the first reason), both with ``keep``."""
    checked = fields.withColumn("_reason", _first_reason(checks))
    valid = checked.where(F.col("_reason").isNull()).select(*keep, *columns)
    bad = checked.where(F.col("_reason").isNotNull()).select(*keep, "line", F.col("_reason").alias("reason"))
    return valid, bad


def _view_columns() -> list[Column]:
    return [
        _id(0).alias("event_id"), _id(1).alias("page_id"), _field(2).alias("referrer"),
        _field(3).alias("section"), _field(4).alias("sub_section"), _field(5).alias("topic"),
        split_keywords(_field(6)).alias("keywords"),
        parse_compact_ts(_field(7)).alias("start_ts"), parse_compact_ts(_field(8)).alias("end_ts"),
        _field(9).alias("device_type"), _field(10).alias("uuid"), _field(11).alias("subscriber_id"),
        _field(12).alias("ip_address"),
    ]


def ingest_page_views(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed views, quarantined lines with a reason).

    A valid line has at least 13 fields (extra ones ignored), digit-only
    event and page ids and two valid 14-digit ``yyyyMMddHHmmss`` times.
    """
    return _checked(_fields(lines), _view_checks(), ["file_name", "line_no"], _view_columns())


def ingest_marked_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mixed feed: 13 fields are data, 14 flagged data (a progress marker whatever
    the flag), 3 fields a bare marker whose third field must be ``W`` to count.

    Returns (accepted rows, rejected lines with a reason).
    """
    f = _fields(lines)
    n = F.col("_n")
    is_data = n.isin(13, 14)
    is_bare = n == 3
    reason = (F.when(~(is_data | is_bare), F.lit("unexpected field count"))
              .when(_id(0).isNull(), F.lit("bad event id"))
              .when(is_data & _id(1).isNull(), F.lit("bad page id"))
              .when(is_data & parse_compact_ts(_field(7)).isNull(), F.lit("bad start time"))
              .when(is_data & parse_compact_ts(_field(8)).isNull(), F.lit("bad end time"))
              .when(is_bare & parse_compact_ts(_field(1)).isNull(), F.lit("bad marker time")))
    checked = f.withColumn("_reason", reason)
    ok = checked.where(F.col("_reason").isNull())
    accepted = ok.select(
        "file_name", "line_no", _id(0).alias("event_id"),
        F.when(is_data, parse_compact_ts(_field(7))).otherwise(parse_compact_ts(_field(1))).alias("start_ts"),
        F.when(is_data, parse_compact_ts(_field(8))).alias("end_ts"),
        F.when(is_data, _id(1)).alias("page_id"),
        F.when(is_data, _field(3)).alias("section"),
        F.when(is_data, _field(4)).alias("sub_section"),
        is_data.alias("is_data"),
        F.when(n == 14, F.lit(True)).when(n == 13, F.lit(False))
        .otherwise(F.coalesce(_field(2) == "W", F.lit(False))).alias("is_marker"))
    rejected = checked.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason"))
    return accepted, rejected


def ingest_slide_feed(lines: DataFrame) -> DataFrame:
    """Lines of 13 or 14 fields whose optional 14th field is that row's window
    slide in milliseconds (digits only and above 0, else null)."""
    f = _fields(lines)
    n = F.col("_n")
    ok = (n.isin(13, 14) & _id(0).isNotNull() & _id(1).isNotNull()
          & parse_compact_ts(_field(7)).isNotNull() & parse_compact_ts(_field(8)).isNotNull())
    slide = F.when((n == 14) & digits_only(_field(13)), _field(13).try_cast("bigint"))
    return f.where(ok).select(
        "file_name", "line_no", _id(0).alias("event_id"), _id(1).alias("page_id"),
        _field(3).alias("section"), _field(4).alias("sub_section"),
        parse_compact_ts(_field(7)).alias("start_ts"), parse_compact_ts(_field(8)).alias("end_ts"),
        F.when(slide > 0, slide).alias("slide_ms"))


__all__ = ["FEED_LINES", "ingest_marked_feed", "ingest_page_views", "ingest_pages", "ingest_prices",
           "ingest_readings", "ingest_slide_feed", "number_lines", "read_feed_lines"]


def ingest_pages(lines: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Page lines (``id|author|url|title|type|yyyyMMdd|section|sub|topic``) to
    (rows of the page dimension, quarantined lines with a reason).

    The whole line is lower-cased first, URL included; fields after the ninth
    are ignored. ``keep`` names columns of ``lines`` that stay beside the rows.
    """
    date = F.when(_field(5).rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(_field(5), F.lit("yyyyMMdd"))).cast("date")
    checks = [(F.col("_n") < 9, "too few fields"), (_id(0).isNull(), "bad page id"), (date.isNull(), "bad date")]
    columns = [_id(0).alias("page_id"), _field(1).alias("author"), _field(2).alias("url"), _field(3).alias("title"),
               _field(4).alias("content_type"), date.alias("publish_date"), _field(6).alias("section"),
               _field(7).alias("sub_section"), _field(8).alias("topic")]
    return _checked(_fields(lines, F.lower("line")), checks, keep, columns)


def ingest_readings(lines: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``machine|value|yyyyMMddHHmmss`` sensor lines to (machine, value, ts) rows
    and quarantined lines with a reason; further fields are ignored."""
    value, ts = _field(1).try_cast("double"), parse_compact_ts(_field(2))
    checks = [(F.col("_n") < 3, "too few fields"), (value.isNull(), "bad value"), (ts.isNull(), "bad time")]
    return _checked(_fields(lines), checks, keep, [_field(0).alias("machine"), value.alias("value"), ts.alias("ts")])


def ingest_prices(lines: DataFrame, kind: Column | str = "price", keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``item|price`` and ``item|pct`` lines to (item, price double, pct bigint)
    rows and quarantined lines with a reason.

    ``kind``, a text or a column, says which of the two a line is: ``price``
    (any number) or ``discount`` (a whole number, perhaps negative).
    """
    is_price = F.lit(kind) == "price"
    price = F.when(is_price, _field(1).try_cast("double"))
    pct = F.when(~is_price & _field(1).rlike(r"^[+-]?[0-9]+\z"), _field(1).try_cast("bigint"))
    checks = [(F.col("_n") < 2, "too few fields"), (F.coalesce(price, pct).isNull(), "bad amount")]
    return _checked(_fields(lines), checks, keep, [_field(0).alias("item"), price.alias("price"), pct.alias("pct")])
