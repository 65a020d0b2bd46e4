"""Fixed points in time as Spark literals, independent of the session time zone.

Every job takes its clock (`as_of`) as an argument so reruns are repeatable. An instant
may be given as an ISO string (read as UTC), a naive datetime (read as UTC) or an aware
datetime.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def to_instant(value) -> dt.datetime:
    """Normalise a string or datetime to an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def instant_lit(value) -> Column:
    """A TIMESTAMP literal for the instant, built from epoch microseconds."""
    inst = to_instant(value)
    micros = int((inst - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def wall_clock_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal holding the instant's UTC wall-clock time."""
    inst = to_instant(value)
    return F.lit(inst.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A DATE literal for the instant's UTC calendar date."""
    return F.lit(to_instant(value).date())


def utc_date(value) -> dt.date:
    return to_instant(value).date()


def month_starts(first, last) -> list[dt.date]:
    """First days of the months from `first` to `last`, both included."""
    a, b = to_instant(first).date(), to_instant(last).date()
    y, m = a.year, a.month
    out = []
    while (y, m) <= (b.year, b.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def local_to_utc(col: Column, source_tz: str) -> Column:
    """Read a zone-less wall-clock time as local time in `source_tz` and return the instant.

    A local time skipped by a daylight-saving jump moves forward by the jump; a repeated
    local time takes the earlier instant (java.time's rules, applied by make_timestamp).
    """
    seconds = F.date_part(F.lit("SECOND"), col)
    return F.make_timestamp(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
        seconds, F.lit(source_tz),
    )


def utc_date_of(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP column, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def wall_seconds(col: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less time, as the clock on the wall counts them."""
    return (F.unix_date(F.to_date(col)).cast("long") * 86_400 + F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col))
