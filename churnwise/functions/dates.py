"""Date and time parsing of the delivered formats.

Visit times come as 17 digits: ``yyyyMMddHHmmss`` then milliseconds. Member snapshot dates are
``yyyyMMdd`` integers where ``99991231`` means unknown; mission dates are ``yyyyMMdd`` text.
Strict variants fail the job on a malformed value; ``try_`` variants give null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL_DATE = 99991231  # "unknown" in the snapshot's date columns
COMPACT_TIME_PATTERN = r"^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9]([0-5][0-9]|60)[0-9]{3}$"  # its date is checked by parsing it
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _compact_day(c: Column) -> Column:
    return F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2)).try_cast("date")


def compact_timestamp(c, millis: bool = False) -> Column:
    """Visit time of a valid 17-digit text, to the second or the millisecond.

    The time of day is added to the date as a number, which is cheaper than building a time from its six parts.
    """
    c = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    minutes = part(9, 2) * 60 + part(11, 2)
    unit, since_midnight = ("MILLISECOND", minutes * 60000 + part(13, 5)) if millis else ("SECOND", minutes * 60 + part(13, 2))
    return F.timestamp_add(unit, since_midnight, _compact_day(c).cast("timestamp_ntz"))


def try_compact_timestamp(c) -> Column:
    """Seconds-precision visit time from the first 14 digits; null unless the text is a valid 17-digit time."""
    c = _col(c)
    return F.when(c.rlike(COMPACT_TIME_PATTERN), compact_timestamp(c))


def compact_date(c) -> Column:
    """Date of a valid 17-digit visit time, read from its text, which is cheaper than parsing the time once more.

    As in the parsed time, a leap second belongs to the next minute.
    """
    c = _col(c)
    return F.date_add(_compact_day(c), (F.substring(c, 9, 6) == "235960").cast("int"))


def add_compact_millis(ts: Column, c) -> Column:
    """Adds the last three digits of a 17-digit visit time to its seconds-precision time."""
    return F.timestamp_add("MILLISECOND", F.substring(_col(c), 15, 3).try_cast("int"), ts)


def _or_fail(value: Column, c: Column, what: str) -> Column:
    return F.coalesce(value, F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.coalesce(c, F.lit("null")))))


def strict_compact_timestamp(c, what: str = "vst_dtm") -> Column:
    """As ``try_compact_timestamp`` but failing the job on an invalid value."""
    return _or_fail(try_compact_timestamp(c), _col(c), what)


def strict_compact_date(c, what: str = "vst_dtm") -> Column:
    """As ``compact_date`` but failing the job unless the text is a valid 17-digit time."""
    c = _col(c)
    return _or_fail(F.when(c.rlike(COMPACT_TIME_PATTERN), compact_date(c)), c, what)


def try_yyyymmdd(c) -> Column:
    """Date from ``yyyyMMdd`` text or integer; null when it is not a valid date."""
    text = _col(c).cast("string")
    return F.when(text.rlike(COMPACT_DATE_PATTERN), F.try_to_date(text, "yyyyMMdd"))


def strict_yyyymmdd(c, what: str) -> Column:
    """Date from ``yyyyMMdd``; null stays null, anything else that does not parse fails the job."""
    c = _col(c)
    parsed = try_yyyymmdd(c)
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"invalid {what}: "), c.cast("string")))).otherwise(parsed)


def snapshot_date(c, what: str) -> Column:
    """Snapshot date integer to a date, with the ``99991231`` sentinel as null; strict otherwise."""
    c = _col(c)
    return F.when(c == F.lit(SENTINEL_DATE), F.lit(None).cast("date")).otherwise(strict_yyyymmdd(c, what))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_literal(month: str) -> Column:
    """A ``yyyy-MM`` parameter as the date of its first day."""
    return F.lit(month_date(month))


def month_date(month: str):
    """A ``yyyy-MM`` parameter as a ``datetime.date`` of its first day."""
    import datetime

    year, mon = (int(x) for x in month.split("-")[:2])
    return datetime.date(year, mon, 1)


def month_int_bounds(month: str) -> tuple[int, int]:
    """First and last ``yyyyMMdd`` integers of a ``yyyy-MM`` month, for pushed-down filters."""
    first = month_date(month)
    return first.year * 10000 + first.month * 100 + 1, first.year * 10000 + first.month * 100 + 31


def add_months(month: str, n: int) -> str:
    """``yyyy-MM`` shifted by ``n`` months."""
    first = month_date(month)
    index = first.year * 12 + first.month - 1 + n
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def months_between(start: str, end: str) -> list[str]:
    """Inclusive list of ``yyyy-MM`` months from start to end."""
    out, current = [], start
    while month_date(current) <= month_date(end):
        out.append(current)
        current = add_months(current, 1)
    return out


def month_prefix_range(c, first: str, last: str) -> Column:
    """Text that starts with a yyyyMM between two ``yyyy-MM`` months (inclusive), as a range that a scan can use."""
    low, high = (m.replace("-", "")[:6] for m in (first, add_months(last, 1)))
    return (_col(c) >= F.lit(low)) & (_col(c) < F.lit(high))
