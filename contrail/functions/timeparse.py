"""Parsing of post creation times such as ``2026-02-01 05:29:48 +0530``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time followed by a space and a numeric UTC offset, e.g. 2015-02-24 11:35:52 -0800.
CREATED_PATTERN = "yyyy-MM-dd HH:mm:ss Z"


def parse_created(c: str | Column = "tweet_created") -> Column:
    """The instant a post was created, or null when the text does not parse.

    The offset is part of the text, so the result does not depend on the
    session time zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(col, F.lit(CREATED_PATTERN))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(col) / F.lit(3600)), F.lit(24)).cast("int")


def utc_iso_weekday(ts: str | Column) -> Column:
    """ISO day of week of a timestamp in UTC: 1 Monday to 7 Sunday."""
    days = F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / F.lit(86400))
    # 1970-01-01 was a Thursday (ISO day 4).
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_floor(ts: str | Column, seconds: int) -> Column:
    """Start of the UTC-aligned interval of ``seconds`` containing the timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(col)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))
