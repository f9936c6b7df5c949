"""Column expressions shared by the jobs.

All of them compile to Catalyst expressions, so they stay inside whole-stage
code generation and are pushed through projections by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Compact time layout of the pipe-separated feeds, e.g. 20250303101502.
COMPACT_TS_FORMAT = "yyyyMMddHHmmss"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dwell_ms(start: ColumnOrName = "start_ts", end: ColumnOrName = "end_ts") -> Column:
    """End minus start in milliseconds; negative values are kept, null end gives null."""
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))


def digits_only(c: ColumnOrName) -> Column:
    """True when the text is one or more ASCII decimal digits and nothing else."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))


def compact_digits(c: ColumnOrName) -> Column:
    """True when the text is exactly 14 ASCII digits."""
    return F.coalesce(_col(c).rlike(r"^[0-9]{14}\z"), F.lit(False))


def parse_compact_ts(c: ColumnOrName) -> Column:
    """``yyyyMMddHHmmss`` text to a timestamp (UTC); null unless 14 digits of a real time."""
    c = _col(c)
    return F.when(compact_digits(c), F.try_to_timestamp(c, F.lit(COMPACT_TS_FORMAT)))


def format_compact_ts(c: ColumnOrName) -> Column:
    """Timestamp to ``yyyyMMddHHmmss`` text in the session zone (UTC)."""
    return F.date_format(_col(c), COMPACT_TS_FORMAT)


def hour_and_tag(line: ColumnOrName, sep: str = ",") -> tuple[Column, Column, Column]:
    """Split a ``time,#Tag`` line: (has two fields, hour text, lower-cased tag).

    The hour is the first 10 characters of the time field, so a 12- or 14-digit
    time both give ``yyyyMMddHH``. The tag is lower-cased but not trimmed.
    """
    parts = F.split(_col(line), sep, -1)
    ok = F.size(parts) >= 2
    return ok, F.substring(F.get(parts, 0), 1, 10), F.lower(F.get(parts, 1))


def split_keywords(c: ColumnOrName, sep: str = ":") -> Column:
    """Colon list to array, dropping trailing empty items but keeping inner ones.

    Empty text gives ``[""]``; text made of separators only gives ``[]``.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, f"{sep}+$", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def tokens(text: ColumnOrName, prefix: str | Column = "w") -> Column:
    """Lower-case, split on every single space, and prefix each token as ``prefix_token``."""
    words = F.split(F.lower(_col(text)), " ", -1)
    pre = prefix if isinstance(prefix, Column) else F.lit(prefix)
    return F.transform(words, lambda w: F.concat(pre, F.lit("_"), w))


def device_class(c: ColumnOrName = "device_type") -> Column:
    """``m`` when the device is "mobile" in any letter case (no trimming), else ``b``."""
    return F.when(F.lower(_col(c)) == "mobile", F.lit("m")).otherwise(F.lit("b"))


def discounted(price: ColumnOrName, pct: ColumnOrName) -> Column:
    """``price - price * pct / 100`` in double arithmetic, in that order."""
    p = _col(price).cast("double")
    return p - p * _col(pct).cast("double") / F.lit(100.0)


def ip_bucket(ip: ColumnOrName, n: int) -> Column:
    """Partition of an address: the number after its last '.', modulo ``n``.

    0 when the address is null, has no '.' after its first character, or its
    last part is not all digits.
    """
    ip = _col(ip)
    last = F.substring_index(ip, ".", -1)
    has_dot = F.coalesce(F.locate(".", ip, 2) > 0, F.lit(False))
    numeric = digits_only(last)
    value = last.try_cast("decimal(38,0)")
    return (
        F.when(has_dot & numeric, F.pmod(value, F.lit(n)).cast("int"))
        .otherwise(F.lit(0))
        .cast("int")
    )


def composite_key(cols: list[ColumnOrName], sep: str = "|") -> Column:
    """One text key out of several columns (nulls become empty text)."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def epoch_window_start(ts: ColumnOrName, size_us: int, offset_us: int = 0) -> Column:
    """Start of the epoch-aligned window of ``size_us`` microseconds holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    start = micros - F.pmod(micros - F.lit(offset_us), F.lit(size_us))
    return F.timestamp_micros(start)
