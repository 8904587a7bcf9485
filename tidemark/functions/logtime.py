"""Strict parsing of access-log times such as ``05/Feb/2025:13:04:59 +0100``.

The accepted shape is exactly: two-digit day, slash, three-letter English month
in any letter case, slash, four-digit year, colon, two-digit hour, minute and
second separated by colons, one space, a sign and four offset digits.  Anything
else, including leading or trailing text and impossible dates, gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
ACCESS_LOG_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"


def parse_access_time(c: Column | str) -> Column:
    """Instant (``timestamp``) of an access-log time text, null when it does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        c.rlike(ACCESS_LOG_TIME_SHAPE),
        F.try_to_timestamp(c, F.lit(ACCESS_LOG_TIME_FORMAT)),
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")
