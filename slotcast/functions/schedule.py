"""Scheduling predicates that determine whether a slot is included in a day's policy.

They read ``start_dt``, ``end_dt`` and ``nudge_id``. Timestamps are compared lexicographically, so
malformed values are still ordered. ``day`` is ``yyyyMMdd`` and ``clock`` is the build's time of day
as ``HHmmss``. String arguments are treated as literals, not column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.functions.times import (
    SECONDS_PER_DAY,
    seconds_since_midnight,
    truncate_to_day,
)

Text = str | Column

# The nudge_id of timed messages, which are scheduled for a specific channel.
TIMED_KIND = "14"

DAY_START_TIME = "000000"
DAY_END_TIME = "235959"


def _concat_datetime(day: Text, clock: Text) -> Column:
    return F.concat(F.lit(day), F.lit(clock))


def _starts_on_day(day: Text) -> Column:
    return F.col("start_dt").between(
        _concat_datetime(day, DAY_START_TIME), _concat_datetime(day, DAY_END_TIME)
    )


def effective_end() -> Column:
    """Return ``end_dt``, defaulting to ``start_dt``. A null end does not mean open-ended."""
    return F.coalesce("end_dt", "start_dt")


def is_timed() -> Column:
    """Return whether the slot is a timed channel message. Never null."""
    return F.col("nudge_id").eqNullSafe(TIMED_KIND)


def specific_time() -> Column:
    """Return the trigger time of a timed slot, or null for other message types."""
    return F.when(is_timed(), F.col("start_dt"))


def is_active_at_midnight(day: Text) -> Column:
    """Return whether the slot is active at the start of ``day``, which includes it all day."""
    return _concat_datetime(day, DAY_START_TIME).between(
        F.col("start_dt"), effective_end()
    )


def starts_on_day(day: Text, clock: Text) -> Column:
    """Return whether the slot starts on ``day`` and ends after ``clock`` on that day."""
    return _starts_on_day(day) & (effective_end() > _concat_datetime(day, clock))


def timed_on_day(day: Text) -> Column:
    """Return whether the slot is timed and starts on ``day``, regardless of its end time."""
    return _starts_on_day(day) & is_timed()


def is_active(day: Text, clock: Text) -> Column:
    """Return whether the slot matches any of the three scheduling rules."""
    return is_active_at_midnight(day) | starts_on_day(day, clock) | timed_on_day(day)


def active_span(clock: str) -> Column:
    """Return an interval that contains the start of every day on which the slot is active.

    This expresses the three scheduling rules independently of the day. Two of them apply only to
    the slot's start day. If either matches, the interval is extended to the start of that day.
    """
    first_day = F.substring("start_dt", 1, 8)
    matches_first_day = starts_on_day(first_day, clock) | timed_on_day(first_day)
    first_midnight = F.when(
        matches_first_day, _concat_datetime(first_day, DAY_START_TIME)
    )
    return F.struct(
        F.least("start_dt", first_midnight).alias("first"),
        F.greatest(effective_end(), first_midnight).alias("last"),
    )


def span_covers_day(span: Column, day: Text) -> Column:
    """Return whether an :func:`active_span` includes ``day``."""
    return _concat_datetime(day, DAY_START_TIME).between(span["first"], span["last"])


def may_be_active(first_day: str, last_day: str) -> Column:
    """Return a pushdown predicate that matches a superset of the slots active in the date range."""
    range_start = first_day + DAY_START_TIME
    range_end = last_day + DAY_END_TIME
    start = F.col("start_dt")
    return (start <= range_end) & (
        (F.col("end_dt") >= range_start) | (start >= range_start)
    )


def first_build_time(start_seconds: Column, clock: str) -> Column:
    """Return the build time for a slot's first day (``clock`` the day before) in epoch seconds."""
    return (
        truncate_to_day(start_seconds) - SECONDS_PER_DAY + seconds_since_midnight(clock)
    )
