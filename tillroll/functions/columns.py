"""Column expressions shared by the reports, the basket miner and the recommender.

Every helper returns a built-in Spark expression, so the work stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clock time written H:mm or HH:mm, hour 0 to 23, minutes 00 to 59, nothing else.
CLOCK_TIME_PATTERN = r"^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]\z"
# A receipt month written YYYY-MM or YYYYMM with month 01 to 12.
DASHED_MONTH_PATTERN = r"^([0-9]{4})-(0[1-9]|1[0-2])\z"
COMPACT_MONTH_PATTERN = r"^([0-9]{4})(0[1-9]|1[0-2])\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shop_number(shop: str | Column = "shop") -> Column:
    """The first run of ASCII digits in a shop label as a 32-bit integer.

    'Market 2 X' and 'Market 0002 Annex' both give 2; a label without digits,
    a number beyond 32 bits or a null label gives null.
    """
    digits = F.regexp_extract(_col(shop), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int")).cast("int")


def written_hour(receipt_time: str | Column = "receipt_time") -> Column:
    """The text of a receipt time before its first ':' (all of it without one).

    '7' and '07' stay different values and a null time gives a null hour.
    """
    return F.substring_index(_col(receipt_time), ":", 1)


def is_clock_time(receipt_time: str | Column = "receipt_time") -> Column:
    """True for H:mm or HH:mm times with hour 0 to 23; null times are invalid."""
    t = _col(receipt_time)
    return F.coalesce(t.rlike(CLOCK_TIME_PATTERN), F.lit(False))


def clock_hour(receipt_time: str | Column = "receipt_time") -> Column:
    """The hour 0 to 23 of a valid clock time, else null."""
    t = _col(receipt_time)
    return F.when(is_clock_time(t), F.substring_index(t, ":", 1).cast("int"))


def receipt_month(year_month: str | Column = "year_month") -> Column:
    """A receipt month as YYYY-MM; YYYYMM is rewritten, any other form is null."""
    m = _col(year_month)
    return (F.when(m.rlike(DASHED_MONTH_PATTERN), m)
            .when(m.rlike(COMPACT_MONTH_PATTERN),
                  F.concat(F.substring(m, 1, 4), F.lit("-"), F.substring(m, 5, 2))))


def month_start(month: str | Column) -> Column:
    """The first instant of a YYYY-MM month as a timestamp without time zone."""
    return F.to_timestamp_ntz(F.concat(_col(month), F.lit("-01 00:00:00")))


def split_bucket(*parts: str | Column, seed: int = 42, buckets: int = 100) -> Column:
    """A partition-independent bucket in [0, buckets) from an md5 of the values.

    The values are written as decimal text joined by '|' with the seed last,
    e.g. '2|1017633|42'; the bucket is the first 8 hex digits of the md5,
    read as an unsigned number, modulo ``buckets``.
    """
    text = F.concat_ws("|", *[_col(p).cast("string") for p in parts],
                       F.lit(str(seed)))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def joined(items: str | Column, sep: str = ",") -> Column:
    """An item list joined into one text, as the published CSV reports write it."""
    return F.concat_ws(sep, _col(items))
