"""Date and time rules applied to delivered text.

A delivered date is accepted only as ``year-month-day`` with a four-digit year and one- or
two-digit month and day, forming a real calendar date; nothing may precede or follow it.
Event dates that fail become 1900-01-01 and birth dates 1800-01-01. Times are ``H:M:S`` or
``H:M`` with one- or two-digit parts in range; anything else means midnight.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_SENTINEL = _dt.date(1900, 1, 1)
BIRTH_SENTINEL = _dt.date(1800, 1, 1)

DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?\z"


def _c(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def parse_date(column: Column | str) -> Column:
    """The date the text names, or NULL when it is not a strict year-month-day date."""
    c = _c(column)
    # The length check rejects a trailing line break, which '$' would let through; year 0000
    # does not exist in the calendar the source dates are written in.
    well_formed = c.rlike(DATE_PATTERN) & (F.length(c) <= 10) & ~c.startswith("0000")
    return F.when(well_formed, F.try_to_date(c, "yyyy-M-d"))


def normalize_date(column: Column | str, sentinel: _dt.date = EVENT_SENTINEL) -> Column:
    """Strict date, or ``sentinel`` for NULL or malformed text."""
    return F.coalesce(parse_date(column), F.lit(sentinel))


def _time_parts(column: Column | str) -> tuple[Column, Column, Column, Column]:
    c = _c(column)
    ok_shape = c.rlike(TIME_PATTERN) & (F.length(c) <= 8)
    h = F.regexp_extract(c, TIME_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(c, TIME_PATTERN, 2).try_cast("int")
    s = F.coalesce(F.nullif(F.regexp_extract(c, TIME_PATTERN, 4), F.lit("")).try_cast("int"), F.lit(0))
    valid = ok_shape & (h <= 23) & (m <= 59) & (s <= 59)
    return valid, h, m, s


def normalize_datetime(date_column: Column | str, time_column: Column | str | None = None) -> Column:
    """Datetime from a date and an optional time of day.

    A bad date gives 1900-01-01 00:00:00 and discards the time; a bad or missing time gives
    midnight of the date.
    """
    d = parse_date(date_column)
    midnight = F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd"))
    if time_column is None:
        value = midnight
    else:
        valid, h, m, s = _time_parts(time_column)
        with_time = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), h, m, s)
        value = F.when(valid, with_time).otherwise(midnight)
    sentinel = F.lit(_dt.datetime(1900, 1, 1)).cast("timestamp_ntz")
    return F.when(d.isNotNull(), value).otherwise(sentinel)


def midnight_of(date_column: Column | str, sentinel: _dt.date = EVENT_SENTINEL) -> Column:
    """Midnight of the normalised date."""
    return F.to_timestamp_ntz(F.date_format(normalize_date(date_column, sentinel), "yyyy-MM-dd"))


def default_time(column: Column | str) -> Column:
    """The delivered time text, or '00:00:00' when it is NULL or blank."""
    return F.coalesce(F.nullif(_c(column), F.lit("")), F.lit("00:00:00"))


def split_birth_date(column: Column | str) -> dict[str, Column]:
    """Year, month, day and midnight datetime of a birth date (1800-01-01 when bad)."""
    d = normalize_date(column, BIRTH_SENTINEL)
    return {
        "year_of_birth": F.year(d).cast("int"),
        "month_of_birth": F.month(d).cast("int"),
        "day_of_birth": F.dayofmonth(d).cast("int"),
        "birth_datetime": F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd")),
    }


def split_timestamp(column: Column | str) -> dict[str, Column]:
    """Date and ``HH:MM:SS`` time of ``yyyy-M-d HH:MM:SS`` text; NULL when it is not exactly that."""
    c = _c(column)
    pattern = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\z"
    date_text = F.regexp_extract(c, pattern, 1)
    time_text = F.regexp_extract(c, pattern, 2)
    d = parse_date(date_text)
    valid, h, m, s = _time_parts(time_text)
    ok = c.rlike(pattern) & d.isNotNull() & valid
    return {
        "date": F.when(ok, d),
        "time": F.when(ok, F.format_string("%02d:%02d:%02d", h, m, s)),
    }


# Accepted layouts for mixed-format date text, tried in order.
MIXED_DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "M/d/yyyy", "yyyy-M-d H:mm:ss")


def _layout_pattern(layout: str) -> str:
    """What text in a date layout looks like: one letter stands for one or two digits, more for as many."""
    digits = lambda m: "[0-9]{1,2}" if len(m[0]) == 1 else f"[0-9]{{{len(m[0])}}}"
    return "^" + re.sub("y+|M+|d+|H+|m+|s+", digits, layout) + r"\z"


def standardize_mixed_date(column: Column | str, formats: tuple[str, ...] = MIXED_DATE_FORMATS) -> Column:
    """The calendar date of text written in any declared layout; NULL when none fits."""
    c = F.trim(_c(column))
    blank = c.isNull() | (c == "") | (F.upper(c) == "NULL")
    attempts = [F.when(c.rlike(_layout_pattern(fmt)), F.to_date(F.try_to_timestamp(c, F.lit(fmt)))) for fmt in formats]
    return F.when(~blank, F.coalesce(*attempts))
