from calendar import timegm
from datetime import datetime
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotcast.functions.schedule import (
    active_span,
    span_covers_day,
    is_active,
    may_be_active,
)
from slotcast.functions.times import format_time, parse_time
from slotcast.reports.policy import active_slots
from slotcast.run import Run
from tests.awkward import CLOCKS, DAYS, MALFORMED_TIMES
from tests.support import bag, slot

# (start_dt, end_dt, nudge_id, rules the slot matches in a noon build for 15 January)
CASES = [
    ("20240110000000", "20240120000000", "1", {"at_midnight"}),
    ("20240110000000", "20240115000000", "1", {"at_midnight"}),
    ("20240110000000", "20240114235959", "1", set()),
    ("20240115000000", None, "1", {"at_midnight"}),
    ("20240115080000", "20240115110000", "1", set()),
    ("20240115080000", "20240115120000", "1", set()),
    ("20240115080000", "20240115120001", "1", {"starts_on_day"}),
    ("20240115235959", None, None, {"starts_on_day"}),
    ("20240115080000", None, "1", set()),
    ("20240115080000", None, "14", {"timed_on_day"}),
    ("20240110000000", None, "1", set()),
    ("20240116000000", "20240120000000", "14", set()),
    ("20240110000000", "20240120000000", "14", {"at_midnight"}),
    ("20240115180000", "20240114000000", "1", set()),
    (
        "20240115000000",
        "99991231235959",
        "14",
        {"at_midnight", "starts_on_day", "timed_on_day"},
    ),
    ("2024-02-01 00:00:00", "20240220000000", "1", {"at_midnight"}),
    (None, "20240120000000", "14", set()),
]
SLOTS = [
    slot(slot_id, start_dt=start, end_dt=end, nudge_id=nudge_id)
    for slot_id, (start, end, nudge_id, _) in enumerate(CASES)
]


def test_each_rule_matches_expected_slots(spark, source_of):
    matched_rules = {
        row.slot_id: {rule for rule, value in row.asDict().items() if value is True}
        for row in active_slots(spark, source_of(slot=SLOTS)).collect()
    }
    assert matched_rules == {
        slot_id: rules for slot_id, (*_, rules) in enumerate(CASES) if rules
    }


def test_morning_slot_is_active_in_midnight_build_but_not_noon_build(spark, source_of):
    source = source_of(
        slot=[slot(1, start_dt="20240115080000", end_dt="20240115110000")]
    )
    assert active_slots(spark, source, Run(datetime(2024, 1, 14))).count() == 1
    assert active_slots(spark, source, Run(datetime(2024, 1, 14, 12))).count() == 0


def test_pushdown_filter_and_active_span_are_consistent_with_is_active(spark):
    times = [
        day + time_of_day
        for day, time_of_day in product(DAYS, [*CLOCKS, "0", " ", "9"])
    ] + MALFORMED_TIMES
    slots_df = spark.createDataFrame(
        product(times, times, ["1", "14", None]),
        "start_dt string, end_dt string, nudge_id string",
    )
    for time_of_day in ("000000", "120000", "235959"):
        active_df = slots_df.where(is_active("20240115", time_of_day))
        assert set(bag(active_df.select(may_be_active("20240115", "20240115")))) == {
            (True,)
        }
        assert bag(
            slots_df.where(span_covers_day(active_span(time_of_day), "20240115"))
        ) == bag(active_df)


def test_malformed_timestamps_parse_to_null(spark):
    edge_cases = [
        "20230229000000",
        "20240115235960",
        "202401150800001",
        "00001231000000",
    ]
    texts = MALFORMED_TIMES + edge_cases
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert bag(df.select(parse_time(F.col("text")))) == {(None,): len(texts)}


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes().map(lambda ts: ts.replace(microsecond=0)), min_size=50))
def test_valid_timestamps_round_trip_through_epoch_seconds(spark, timestamps):
    timestamps += [datetime(2024, 3, 10, 2, 30), datetime(1582, 10, 10)]
    timestamps += [datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59)]
    expected = [
        (f"{ts.year:04d}{ts:%m%d%H%M%S}", timegm(ts.timetuple())) for ts in timestamps
    ]
    epoch_seconds = parse_time(F.col("text"))
    df = spark.createDataFrame(expected, "text string, seconds bigint")
    assert bag(df.select(format_time(epoch_seconds), epoch_seconds)) == bag(expected)
