import json
import shutil

import pytest

from slotcast import cli
from slotcast.jobs.daily import PolicyTarget, UndecodableRowsError
from slotcast.streaming.devices import StreamingProfiles
from tests.fake_cluster import FakeCluster
from tests.support import bag, report, slot

NOON_ARGS = ("--run-time", "2024-01-12T12:00:00")


@pytest.fixture
def source(source_of):
    slots = [slot(1), slot(2, manual_text="prose"), slot(3, start_dt="20240115000000")]
    return source_of(
        slot=slots, slot_seg=[(1, 1), (2, 1), (3, 1)], stb_info=[report("a", 1, "1")]
    )


@pytest.fixture
def call(spark, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out or "null")

    return run_cli


def test_policy_commands_end_to_end(spark, call, source, tmp_path):
    path_args = ("--source", source, "--target", tmp_path)
    with pytest.raises(UndecodableRowsError):
        call("daily", *path_args, *NOON_ARGS)
    counts = call("daily", *path_args, *NOON_ARGS, "--on-invalid", "quarantine")
    assert (counts["published"], counts["rejected"], counts["slot_hist_inserted"]) == (
        1,
        1,
        2,
    )
    assert call("versions", tmp_path / "policy")["current"] == "2024.01.12.120000"
    assert call("backfill", *path_args, "2024-01-12", "2024-01-14") == [
        "20240112",
        "20240114",
    ]
    assert (
        len(call("withdraw-day", "--target", tmp_path, "2024-01-13")["unreferenced"])
        == 3
    )
    assert PolicyTarget(spark, str(tmp_path)).history.days() == ["20240112", "20240114"]
    call("status", "--target", tmp_path, "--output", tmp_path / "status")
    status_rows = bag(spark.read.parquet(f"{tmp_path}/status"))
    assert {
        ("policy", "20240113", 1, 1),
        ("slot_hist", "20240114", 2, 2),
    } <= status_rows.keys()


def test_device_export_can_be_promoted_separately(call, source, tmp_path):
    staged = call("devices", "--source", source, "--target", tmp_path, "--no-promote")
    assert call("versions", tmp_path) == {
        "current": None,
        "documents": {staged["name"]: 1},
    }
    assert (
        call("versions", tmp_path, "--switch-to", staged["name"])["current"]
        == staged["name"]
    )


def test_report_uses_run_time_argument(spark, call, source, tmp_path):
    call(
        "report",
        "active_slots",
        "--source",
        source,
        *NOON_ARGS,
        "--output",
        tmp_path / "out",
    )
    assert bag(spark.read.parquet(f"{tmp_path}/out").select("slot_id")) == bag(
        [(1,), (2,)]
    )


def test_stream_processes_available_inbox_files(spark, call, source, tmp_path):
    (tmp_path / "stb_info").mkdir()
    shutil.copy(f"{source}/stb_info.parquet", tmp_path / "stb_info")
    call("stream", "profiles", "--inbox", tmp_path, "--target", tmp_path / "out")
    assert StreamingProfiles(spark, f"{tmp_path}/out").read().count() == 1


def test_single_day_stream_requires_run_time(call, tmp_path):
    with pytest.raises(SystemExit, match="--run-time"):
        call("stream", "segment-history", "--inbox", tmp_path, "--target", tmp_path)


def test_search_load_indexes_current_device_version(
    call, source, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "SearchCluster", FakeCluster)
    config_path = tmp_path / "cluster.json"
    config_path.write_text(json.dumps({"url": str(tmp_path)}))
    call("devices", "--source", source, "--target", tmp_path / "out", *NOON_ARGS)
    aliases = call(
        "search-load", "--cluster", config_path, "--devices", tmp_path / "out"
    )
    assert aliases == {"index-nudge-stb-info": "index-nudge-stb-info-2024.01.12.120000"}
