"""Date and time expressions.

Timestamps are naive local wall times (``TIMESTAMP_NTZ``).  Every expression
here is independent of the session time zone: differences and times of day
are computed from the wall-time fields, never by routing a naive time
through the session zone (where a wall time inside a daylight-saving gap
would shift by an hour).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
LAST_SECOND_OF_DAY = SECONDS_PER_DAY - 1


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_id(value) -> int:
    """``yyyymmdd`` integer of a date."""
    d = as_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, built from text so no zone is applied."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = f"{as_date(value).isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def trailing_window(col: Column, as_of, days: int, lag: int = 0) -> Column:
    """Inclusive range ``as_of - lag - days .. as_of - lag`` on a date column."""
    end = as_date(as_of) - dt.timedelta(days=lag)
    start = end - dt.timedelta(days=days)
    return col.between(F.lit(start), F.lit(end))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a naive wall time, read as UTC."""
    utc = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                           F.date_part(F.lit("SECOND"), ts), F.lit("UTC"))
    return F.unix_micros(utc)


def micros_between(start: Column, end: Column) -> Column:
    """Wall-clock microseconds from ``start`` to ``end``."""
    return epoch_micros(end) - epoch_micros(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end``; negative if end is earlier."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def iso_date_prefix(text: Column) -> Column:
    """DATE of the first ten characters of an ISO timestamp string, NULL if invalid."""
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(text, 1, 10).try_cast("date"))


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """UTC wall time of epoch seconds as ``TIMESTAMP_NTZ``."""
    day = F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))
    rest = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.floor(rest / 3600), F.floor(F.pmod(rest, F.lit(3600)) / 60),
                                F.pmod(rest, F.lit(60)))


def instant_of(ts: Column) -> Column:
    """The wall time read as UTC, as a ``TIMESTAMP`` instant (for watermarks)."""
    return F.timestamp_micros(epoch_micros(ts))


def micros_of_day(ts: Column) -> Column:
    """Microseconds since the wall-time midnight of the same day."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def seconds_of_day(ts: Column) -> Column:
    """Whole seconds since midnight (fractions cut)."""
    return F.floor(micros_of_day(ts) / F.lit(1_000_000)).cast("int")


def check_of(ts: Column, first: dt.datetime, every_s: int) -> Column:
    """Number of the first check at or after a wall time, for checks every
    ``every_s`` seconds from ``first`` (number 0) on."""
    return F.ceil(micros_between(ntz_literal(first), ts) / F.lit(every_s * 1_000_000)).cast("int")


def iso_week_year(ts: Column) -> Column:
    """ISO-8601 week-numbering year of a date or timestamp."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def slot_count(start: Column, end: Column, step: Column) -> Column:
    """Number of slots from ``start`` by ``step`` (seconds of day) up to the
    first one reaching or passing ``end``, never past 23:59:59.  A zero step
    or a start after the end gives the start alone."""
    to_end = F.ceil((end - start) / step)
    to_midnight = F.floor((F.lit(LAST_SECOND_OF_DAY) - start) / step)
    return (F.when((step <= 0) | (start >= end), F.lit(1))
            .otherwise(F.least(to_end, to_midnight) + 1)).cast("int")


def slots_at_or_before(t: Column, start: Column, step: Column, count: Column) -> Column:
    """How many of the slots ``start + k*step`` (k < count) are <= ``t``."""
    k = F.when(step <= 0, F.lit(0)).otherwise(F.floor((t - start) / step))
    return F.when(t < start, F.lit(0)).otherwise(F.least(k + 1, count)).cast("int")


def expand_slots(start: Column, end: Column, step: Column) -> Column:
    """Array of slot times (seconds of day) for a recurrence rule."""
    n = slot_count(start, end, step)
    return F.transform(F.sequence(F.lit(0), n - 1),
                       lambda k: (start + k * F.when(step > 0, step).otherwise(0)).cast("int"))
