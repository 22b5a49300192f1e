from datetime import UTC, date, datetime

import pytest

from slotcast.run import Run, days_between


def test_labels_use_target_day_and_version_uses_run_time():
    run = Run(datetime(2023, 12, 31, 23, 59, 58))
    assert (run.day, run.nudge_date, run.log_time) == (
        "20240101",
        "20240101235958",
        "2024.01.01",
    )
    assert run.version == "2023.12.31.235958"


@pytest.mark.parametrize(
    ("offset", "day"), [(0, "20240228"), (1, "20240229"), (-28, "20240131")]
)
def test_day_offset_preserves_time_of_day(offset, day):
    assert Run(datetime(2024, 2, 28, 7, 5), offset).nudge_date == f"{day}070500"


def test_target_month_handles_leap_years():
    assert Run(datetime(2024, 1, 31)).target_month() == (
        date(2024, 2, 1),
        date(2024, 2, 29),
    )


def test_timezone_aware_run_time_is_rejected():
    with pytest.raises(ValueError, match="without a zone"):
        Run(datetime(2024, 1, 1, tzinfo=UTC))


def test_days_between_is_inclusive_and_rejects_reversed_range():
    assert days_between(date(2023, 12, 31), date(2024, 1, 1)) == [
        "20231231",
        "20240101",
    ]
    with pytest.raises(ValueError, match="before the first day"):
        days_between(date(2024, 1, 2), date(2024, 1, 1))
