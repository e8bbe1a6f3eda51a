"""Status rules and time helpers shared by the session jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionflow.settings import BATCH_MS, END_MARKER


def is_end_marker(activity_type: Column) -> Column:
    """True only for the exact end marker (case and white space matter)."""
    return F.coalesce(activity_type == F.lit(END_MARKER), F.lit(False))


def event_status(activity_type: Column) -> Column:
    """Status a single event gives its session: 'end' on the marker, else 'active'."""
    return F.when(is_end_marker(activity_type), F.lit("end")).otherwise(F.lit("active"))


def timed_out(end_time: Column, as_of_ms: Column | int, timeout_ms: Column | int) -> Column:
    """Strict idle test: the clock is more than ``timeout_ms`` past ``end_time``."""
    # The clock minus the timeout stays in range whatever time an event claims.
    return end_time < F.lit(as_of_ms) - F.lit(timeout_ms)


def session_status(
    ended_by_marker: Column, end_time: Column, as_of_ms: Column | int, timeout_ms: Column | int
) -> Column:
    """'end' when the newest batch holds the marker or the session is idle."""
    return F.when(
        F.coalesce(ended_by_marker, F.lit(False)) | timed_out(end_time, as_of_ms, timeout_ms),
        F.lit("end"),
    ).otherwise(F.lit("active"))


def expire_status(
    status: Column, end_time: Column, as_of_ms: Column | int, timeout_ms: Column | int
) -> Column:
    """Bring a stored status up to date for a clock; 'end' never reverts."""
    return session_status(status == F.lit("end"), end_time, as_of_ms, timeout_ms)


def floor_div(x: Column, d: int) -> Column:
    """Exact integer floor division by a positive constant, negatives included."""
    below = (x % F.lit(d) < 0).cast("long")
    return F.call_function("div", x, F.lit(d)) - below


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp (truncated toward -inf, zone free)."""
    return floor_div(F.unix_micros(ts), 1000)


def batch_of(ts: Column, batch_ms: int = BATCH_MS) -> Column:
    """Micro-batch number of an ingest timestamp: floor(ms / batch_ms)."""
    return floor_div(F.unix_micros(ts), 1000 * batch_ms)


def utc_day(epoch_millis: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value; null outside the years 1 to 9999."""
    day = floor_div(epoch_millis, 86_400_000)
    return F.when(day.between(-719_162, 2_932_896), F.date_from_unix_date(day.try_cast("int")))
