"""Check that sketch-based reports stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from itertools import product
from math import ceil, floor

from slotcast.reports.planning import QUANTILES, approx_schedule_quantiles
from slotcast.reports.quality import HOT_KEY_COLUMNS, approx_heavy_hitters
from slotcast.reports.reach_estimates import approx_daily_reach, approx_slot_reach
from tests.support import report, run_sql, group_into_sets, slot, run_reference_sql


def column(source: str, table: str, column_name: str) -> list:
    return run_sql(source, f"SELECT {column_name} FROM {table}")[
        column_name
    ].to_pylist()


def get_reachable_devices(source: str) -> dict[str, dict]:
    return {
        row["stb_id"]: row
        for row in run_reference_sql(source, "device")
        if row["exclude_all_yn"] != "Y"
    }


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_slot_reach_estimates(spark, any_source):
    devices_by_segment = group_into_sets(
        run_reference_sql(any_source, "membership"), "seg_id", "stb_id"
    )
    segments_by_slot = group_into_sets(
        run_reference_sql(any_source, "live_link"), "slot_id", "seg_id"
    )
    reachable_ids = set(get_reachable_devices(any_source))
    rows = approx_slot_reach(spark, any_source).collect()
    assert sorted(row.slot_id for row in rows) == sorted(
        column(any_source, "slot", "slot_id")
    )
    estimates = {}
    for slot_id, segments, reach in rows:
        assert segments == len(segments_by_slot[slot_id])
        assert (
            estimates.setdefault(frozenset(segments_by_slot[slot_id]), reach) == reach
        )
    for segments, reach in estimates.items():
        assert_close(
            reach,
            len(
                reachable_ids
                & set().union(*(devices_by_segment[seg_id] for seg_id in segments))
            ),
        )


def test_slot_reach_with_many_segments_and_one_large_segment(spark, source_of):
    source = source_of(
        slot=[slot(1), slot(2), slot(3)],
        seg=[(seg_id, "", "N", "Y") for seg_id in range(3001)],
        slot_seg=[*((1, seg_id) for seg_id in range(1, 3001)), (2, 0), (2, 1), (3, 1)],
        stb_info=[report(f"d{i}", i, f"0,{i}") for i in range(20_000)],
    )
    rows = sorted(approx_slot_reach(spark, source).collect())
    assert [row.segments for row in rows] == [3000, 2, 1]
    for row, exact in zip(rows, [3000, 20_000, 1]):
        assert_close(row.reach, exact)


def test_daily_reach_estimates(spark, any_source):
    devices_by_segment = group_into_sets(
        run_reference_sql(any_source, "membership"), "seg_id", "stb_id"
    )
    segments_by_slot = group_into_sets(
        run_reference_sql(any_source, "live_link"), "slot_id", "seg_id"
    )
    reachable_devices = get_reachable_devices(any_source)
    exposures = run_sql(any_source, "FROM exposure").to_pylist()
    menu_by_exposure = {row["exposure_id"]: row["menu_id"] for row in exposures}
    days = [str(day) for day in range(20240115, 20240122)]
    served_segments = {
        key: set()
        for key in product(set(menu_by_exposure.values()) - {None}, [*days, "week"])
    }
    for row in run_reference_sql(any_source, "active_on", where="clock = '120000'"):
        if (menu := menu_by_exposure.get(row["exposure_id"])) and row["day"] in days:
            for span in (row["day"], "week"):
                served_segments[menu, span] |= segments_by_slot[row["slot_id"]]

    rows = approx_daily_reach(spark, any_source).collect()
    assert sorted((row.menu_id, row.span) for row in rows) == sorted(served_segments)
    for menu, span, reach in rows:
        targeted_ids = set().union(
            *(devices_by_segment[seg_id] for seg_id in served_segments[menu, span])
        )
        devices = [
            reachable_devices[stb_id]
            for stb_id in targeted_ids & reachable_devices.keys()
        ]
        assert_close(
            reach, sum(menu not in device["exclude_menu_ids"] for device in devices)
        )


def test_schedule_quantiles(spark, any_source):
    values = defaultdict(list)
    for row in run_reference_sql(any_source, "timed_slot", where="starts <= ends"):
        nudge_id = row["nudge_id"] or ""
        values[nudge_id, "duration"].append(
            (row["ends"] - row["starts"]).total_seconds()
        )
        if row["saved_at"]:
            values[nudge_id, "lead"].append(
                (row["starts"] - row["saved_at"]).total_seconds()
            )

    rows = approx_schedule_quantiles(spark, any_source).collect()
    assert sorted((row.nudge_id, row.measure) for row in rows) == sorted(values)
    for row in rows:
        sorted_values = sorted(values[row.nudge_id, row.measure])
        assert row.slots == len(sorted_values) and row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            min_rank = max(1, ceil((quantile - 0.005) * row.slots - 1))
            assert (
                row[name]
                in sorted_values[
                    min_rank - 1 : floor((quantile + 0.005) * row.slots + 1)
                ]
            )


def test_heavy_hitters(spark, any_source):
    rows = approx_heavy_hitters(spark, any_source).collect()
    for table, column_name in HOT_KEY_COLUMNS:
        values = column(any_source, table, column_name)
        counts = Counter(str(value) for value in values if value is not None)
        total = counts.total()
        heavy_hitters = {
            row.item: row
            for row in rows
            if row.source_column == f"{table}.{column_name}"
        }
        assert {
            item for item, count in counts.items() if count >= 0.01 * total
        } <= heavy_hitters.keys()
        for item, row in heavy_hitters.items():
            assert row.total_rows == total and counts[item] >= 0.005 * total
            assert abs(row.row_estimate - counts[item]) <= 0.005 * total
