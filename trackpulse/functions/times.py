"""Time expressions: parse feed time text, cut to the second, window bounds,
ISO rendering and dashboard labels. All times are UTC (the session zone is
set to UTC by ``configure_session``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed time text, e.g. "Mon Jun 02 18:50:00 +0000 2025". The weekday is
# dropped before parsing (Spark formats EEE but does not parse it); it must be a
# weekday, but need not be that of the date.
FEED_TIME_SHAPE = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}\z"
FEED_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# ISO 8601 date-time with a UTC offset (Z, +hh, +hhmm or +hh:mm), optional
# seconds and fraction.
ISO_TIME_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
)

# Rendering formats.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"
DATE_LABEL_FORMAT = "MMMM dd, yyyy"
TIME_LABEL_FORMAT = "HH:mm:ss"


def parse_post_time(text: Column) -> Column:
    """UTC instant of a feed or ISO 8601 time text, cut to the whole second.

    Anything else (empty, "null", impossible dates, bare numbers, ISO without
    an offset) gives null. Each shape is checked with a regular expression
    first so the lenient timestamp cast never sees other text.
    """
    feed = F.when(
        text.rlike(FEED_TIME_SHAPE),
        F.try_to_timestamp(F.substring(text, 5, 1 << 16), F.lit(FEED_TIME_FORMAT)),
    )
    iso = F.when(text.rlike(ISO_TIME_SHAPE), F.try_to_timestamp(
        F.regexp_replace(text, r"^(.{16})(Z|[+-])", "$1:00$2")))
    return F.date_trunc("second", F.coalesce(feed, iso))


def to_second(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def ts_literal(value) -> Column:
    """A timestamp literal read in the session zone (UTC).

    Built from text so that the Python process's local zone never applies.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp")


def seconds(delta: dt.timedelta) -> int:
    return int(delta.total_seconds())


def window_bounds(t: Column, window: dt.timedelta, lag: dt.timedelta) -> tuple[Column, Column]:
    """Closed trailing window for evaluation time ``t`` (already whole seconds):
    hi = t - lag, lo = hi - window; events with lo <= time <= hi count."""
    hi = t - F.make_dt_interval(secs=F.lit(seconds(lag)))
    lo = hi - F.make_dt_interval(secs=F.lit(seconds(window)))
    return lo, hi


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` for an instant, cut to the second."""
    return F.date_format(F.date_trunc("second", ts), ISO_UTC_FORMAT)


def date_label(ts: Column) -> Column:
    """Full English month, two-digit day and year, e.g. ``June 03, 2025``."""
    return F.date_format(ts, DATE_LABEL_FORMAT)


def time_label(ts: Column) -> Column:
    """24-hour zero-padded clock, e.g. ``08:05:03``."""
    return F.date_format(ts, TIME_LABEL_FORMAT)
