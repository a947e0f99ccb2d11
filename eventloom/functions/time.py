"""Time helpers.  The session zone is UTC; local report times are derived explicitly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant accepted for created_at: date, 'T', time, optional fraction, optional Z or +-HH:MM.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

# Zone of the operators' dashboards.
REPORT_ZONE = "Asia/Kolkata"


def to_instant(value: dt.datetime | str) -> dt.datetime:
    """A naive UTC datetime from an aware datetime or an ISO string (no zone means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def ts_lit(value: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session zone."""
    instant = to_instant(value)
    return F.lit(instant.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00").cast("timestamp")


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value.isoformat()).cast("date")


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 instant; NULL when the text does not follow the pattern or names no real time."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def local_time(ts: Column, zone: str = REPORT_ZONE) -> Column:
    """Wall-clock time in ``zone`` as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def local_date(ts: Column, zone: str = REPORT_ZONE) -> Column:
    return F.to_date(local_time(ts, zone))


def iso_utc_text(value: dt.datetime | str) -> str:
    """``2024-06-29T00:00:00+00:00`` form of a UTC instant."""
    return to_instant(value).replace(tzinfo=dt.timezone.utc).isoformat()
