"""The run timestamp and the dates and labels derived from it."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

DAY_FORMAT = "%Y%m%d"


@dataclass(frozen=True)
class Run:
    """A single job execution, defined by its run time and target day.

    The time is captured once, so a run that crosses midnight still processes a single day and a
    restart with the same ``time`` reproduces the same output. Times are timezone-naive wall-clock
    values, like the schedules they are compared with.
    """

    time: datetime
    day_offset: int = 1
    stb_ver: str = "v532"
    polling_time: str = "4"

    def __post_init__(self) -> None:
        if self.time.tzinfo is not None:
            raise ValueError("the run time must be a wall-clock time without a zone")

    @property
    def target(self) -> datetime:
        """The timestamp the policy is built for, with the same time of day as the run."""
        return self.time + timedelta(days=self.day_offset)

    @property
    def day(self) -> str:
        """The target day as ``yyyyMMdd``."""
        return self.target.strftime(DAY_FORMAT)

    @property
    def clock(self) -> str:
        """The time of day as ``HHmmss``."""
        return self.time.strftime("%H%M%S")

    @property
    def nudge_date(self) -> str:
        """The target timestamp as ``yyyyMMddHHmmss``."""
        return self.day + self.clock

    @property
    def log_time(self) -> str:
        """The target day as ``yyyy.MM.dd``."""
        return self.target.strftime("%Y.%m.%d")

    @property
    def version(self) -> str:
        """The published version name, based on the run time rather than the target time."""
        return self.time.strftime("%Y.%m.%d.%H%M%S")

    def shifted(self, days: int = 0, hours: int = 0) -> Run:
        """Return a copy of this run with its time shifted by the given offset."""
        return replace(self, time=self.time + timedelta(days=days, hours=hours))

    def coming_days(self, num_days: int) -> list[str]:
        """Return ``num_days`` consecutive days, starting with the target day."""
        return [self.shifted(days=offset).day for offset in range(num_days)]

    def target_month(self) -> tuple[date, date]:
        """Return the first and last day of the target month."""
        first_day = self.target.date().replace(day=1)
        return first_day, (first_day + timedelta(days=31)).replace(day=1) - timedelta(
            days=1
        )


# Reports and previews default to a fixed run so that they are reproducible without arguments.
EXAMPLE_RUN = Run(datetime(2024, 1, 14, 12))


def days_between(start: date, end: date) -> list[str]:
    """Return every day from ``start`` to ``end``, inclusive, as ``yyyyMMdd``."""
    if end < start:
        raise ValueError(f"the last day {end} lies before the first day {start}")
    num_days = (end - start).days + 1
    return [
        (start + timedelta(days=offset)).strftime(DAY_FORMAT)
        for offset in range(num_days)
    ]
