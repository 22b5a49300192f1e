"""Test each stream with out-of-order input, a restart, and a batch replay simulating a crash."""

import json
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from slotcast.run import EXAMPLE_RUN as RUN
from slotcast.sources import open_tables
from slotcast.streaming.devices import StreamingAudiences, StreamingProfiles
from slotcast.streaming.edits import EditCounts
from slotcast.streaming.feeds import run_available_now, read_table_stream
from slotcast.streaming.history import StreamingSegmentHistory
from slotcast.streaming.policy import StreamingPolicy
from tests.awkward import generate_edge_case_rows
from tests.support import make_arrow_table, bag, slot, run_reference_sql

ROWS = generate_edge_case_rows()


@pytest.fixture
def drive(spark, tmp_path):
    """Stream each table as three files, simulating a crash after the second is processed."""

    def run_stream_with_replay(root: str, build_stream, **tables) -> None:
        shuffled_tables = {
            name: Random(1).sample(rows, len(rows)) for name, rows in tables.items()
        }
        for file_indices in ((0, 1), (2,)):
            for name, rows in shuffled_tables.items():
                (tmp_path / name).mkdir(exist_ok=True)
                for file_index in file_indices:
                    file_path = tmp_path / name / f"{file_index}.parquet"
                    pq.write_table(
                        make_arrow_table(name, rows[file_index::3]), file_path
                    )
            run_available_now(
                build_stream(
                    *(
                        read_table_stream(spark, name, f"{tmp_path}/{name}", 1)
                        for name in tables
                    )
                )
            )
            if file_indices == (0, 1):
                # Delete the checkpoint commit marker so Spark replays the already written batch.
                commit_markers = list(Path(root).glob("_progress/commits/*1*"))
                assert commit_markers
                for marker in commit_markers:
                    marker.unlink()

    return run_stream_with_replay


def test_profiles_keep_latest_record_per_device(spark, tmp_path, drive, awkward_source):
    profiles = StreamingProfiles(spark, f"{tmp_path}/out")
    drive(profiles.root, profiles.follow, stb_info=ROWS["stb_info"])
    expected = run_reference_sql(awkward_source, "device")
    assert bag(profiles.read().drop("writes")) == bag(
        tuple(row.values()) for row in expected
    )


def test_audience_counts_match_full_recompute(spark, tmp_path, drive, awkward_source):
    audiences = StreamingAudiences(spark, f"{tmp_path}/out")
    drive(audiences.root, audiences.follow, stb_info=ROWS["stb_info"])
    expected = [
        (row["seg_id"], row["devices"], row["willing"])
        for row in run_reference_sql(awkward_source, "segment_audiences")
        if row["devices"]
    ]
    assert bag(audiences.read(open_tables(spark, awkward_source))) == bag(expected)


def test_policy_stream_writes_each_row_exactly_once(
    spark, tmp_path, drive, awkward_source
):
    policy = StreamingPolicy(spark, f"{tmp_path}/out", 2)
    tables = open_tables(spark, awkward_source)
    drive(
        policy.root,
        lambda slots_df: policy.follow(slots_df, tables, RUN),
        slot=ROWS["slot"],
    )
    assert (
        len(json.loads(max(Path(policy.root).glob("_commits/*.json")).read_text())) <= 2
    )
    quarantine_rows = run_reference_sql(awkward_source, "policy_quarantine")
    lost_by_slot = Counter(
        {row["slot_id"]: row["lost_rows"] for row in quarantine_rows}
    )
    assert bag(policy.per_slot()) == bag(
        (
            row["slot_id"],
            row["row_count"] - lost_by_slot[row["slot_id"]],
            lost_by_slot[row["slot_id"]],
        )
        for row in run_reference_sql(awkward_source, "policy_fanout")
        if row["row_count"]
    )


def test_segment_history_joins_links_to_slots_in_any_arrival_order(
    spark, tmp_path, drive, awkward_source
):
    history = StreamingSegmentHistory(spark, f"{tmp_path}/out", max_deltas=2)
    drive(
        history.root,
        lambda slots_df, links_df: history.follow(slots_df, links_df, RUN),
        slot=ROWS["slot"],
        slot_seg=ROWS["slot_seg"],
    )
    expected = run_reference_sql(awkward_source, "segment_history")
    assert bag(history.read()) == bag(tuple(row.values()) for row in expected)
    tables = open_tables(spark, awkward_source)
    unmatched_df = (
        tables["slot_seg"]
        .dropna(subset="slot_id")
        .join(tables["slot"], "slot_id", "left_anti")
    )
    assert bag(history.pending()) == bag(unmatched_df) != bag([])


def test_edit_counts_include_rows_arriving_years_late(spark, tmp_path, drive):
    timestamps = ["20240109120000", "20240109120001", "20240109125959"]
    timestamps += ["20200101000000", "20240230000000"]
    slots = [
        slot(slot_id, apply_dt=timestamp)
        for slot_id, timestamp in enumerate(timestamps * 3)
    ]
    slots.append(slot(99, apply_dt="20240109123000", exposure_id=None, start_dt="soon"))
    edit_counts = EditCounts(spark, f"{tmp_path}/out")
    drive(
        edit_counts.root,
        lambda slots_df: edit_counts.follow(slots_df, RUN.clock),
        slot=slots,
    )
    assert bag(edit_counts.read()) == bag(
        [
            ("20240109120000", "3", 9, 6),
            ("20200101000000", "3", 3, 0),
            ("20240109120000", "", 1, 0),
        ]
    )
