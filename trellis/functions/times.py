"""Time expressions.

All timestamps here are ``timestamp_ntz`` (wall-clock times without a zone), and every
difference is computed from calendar fields, so results never depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A valid client time: date, one space or 'T', time, and an optional fraction of up to
#: seven digits, with nothing before or after.
VALID_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_client_time(c: Column | str) -> Column:
    """Strictly parse client time text into ``timestamp_ntz``; NULL when invalid.

    The text must match :data:`VALID_TIME_PATTERN` and name a real calendar instant
    (no February 30, no month 13). Fraction digits past the microsecond are cut off.
    """
    c = _col(c)
    normalised = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 100))
    return F.when(c.rlike(VALID_TIME_PATTERN), normalised.try_cast("timestamp_ntz"))


def is_valid_time(c: Column | str) -> Column:
    """True when :func:`parse_client_time` yields a value; never NULL."""
    return parse_client_time(c).isNotNull()


def epoch_days(c: Column | str) -> Column:
    """Whole calendar days from 1970-01-01 to the date of ``c``."""
    return F.datediff(F.to_date(_col(c)), F.lit("1970-01-01").cast("date")).cast("bigint")


def epoch_minutes(c: Column | str) -> Column:
    """Minute index of a wall-clock time (the time truncated to its minute)."""
    c = _col(c)
    return epoch_days(c) * F.lit(1440) + F.hour(c) * F.lit(60) + F.minute(c)


def epoch_seconds(c: Column | str) -> Column:
    """Second index of a wall-clock time (the time truncated to its second)."""
    c = _col(c)
    return epoch_days(c) * F.lit(86400) + F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60) + F.second(c)


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: 10:00:50 to 10:10:10 is 10."""
    return epoch_minutes(end) - epoch_minutes(start)


def seconds_crossed(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from ``start`` to ``end``."""
    return epoch_seconds(end) - epoch_seconds(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end`` as a double, fractions kept."""
    seconds = F.extract(F.lit("SECOND"), _col(end)) - F.extract(F.lit("SECOND"), _col(start))
    return (epoch_minutes(end) - epoch_minutes(start)) + seconds.cast("double") / 60


def days_since(start_date: Column | str, ts: Column | str) -> Column:
    """Calendar days from ``start_date`` to the date of ``ts`` (negative before it)."""
    return F.datediff(F.to_date(_col(ts)), _col(start_date))


def minute_field_of_difference(start: Column | str, end: Column | str) -> Column:
    """The signed minutes field (-59..59) of the interval ``end - start``."""
    return F.extract(F.lit("MINUTE"), _col(end) - _col(start)).cast("int")


def monday_week_of_year(d: Column | str) -> Column:
    """Week number within the year, weeks starting on Monday, week 1 holding 1 January."""
    d = _col(d)
    jan1_weekday = F.weekday(F.trunc(d, "year"))  # 0 = Monday
    return ((F.dayofyear(d) - 1 + jan1_weekday) / 7).cast("int") + 1


def period_week(d: Column | str, origin: str) -> Column:
    """Seven-day period number counted from ``origin`` (period 1 starts on it)."""
    days = F.datediff(_col(d), F.lit(origin).cast("date"))
    return F.floor(days / 7).cast("int") + 1


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(_col(c), "EEEE")


def day_of_week_sunday_first(c: Column | str) -> Column:
    """Day of the week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(c))
