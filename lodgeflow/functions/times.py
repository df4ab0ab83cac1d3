"""Dates and times read from log text.

Extracted dates and times stay text in the tables, because their miss values
are text and impossible calendar dates occur.  These helpers read them as real
values only where they are real, and compute differences with arithmetic on
days and seconds so that no session time zone or daylight-saving rule changes a
result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.functions.fields import DEFAULT_TIME

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def real_date(text: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text that names a real calendar day, else null."""
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def is_real_time(text: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text naming a real moment, other than the default time."""
    shaped = text.rlike(_TIME_SHAPE) & (text != F.lit(DEFAULT_TIME))
    return F.coalesce(shaped & real_date(F.substring(text, 1, 10)).isNotNull(), F.lit(False))


def epoch_seconds(text: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 of a real time text, read as wall-clock time."""
    day = real_date(F.substring(text, 1, 10))
    h = F.substring(text, 12, 2).cast("bigint")
    m = F.substring(text, 15, 2).cast("bigint")
    s = F.substring(text, 18, 2).cast("bigint")
    return F.when(
        is_real_time(text),
        F.unix_date(day).cast("bigint") * 86400 + h * 3600 + m * 60 + s,
    )


def time_ntz(text: Column) -> Column:
    """A real time text as a timestamp without zone, else null."""
    return F.when(is_real_time(text), F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def weekday_name(day: Column) -> Column:
    """English three-letter weekday of a date: ``Mon`` … ``Sun``."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(day))
