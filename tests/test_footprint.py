"""Tests for storage, shuffle and per-task data volumes, which limit how far jobs can scale."""

import gzip
import json

import pyarrow.parquet as pq
import pytest

from slotcast.jobs.daily import PolicyTarget, run_daily
from slotcast.jobs.history import HistoryStore
from slotcast.jobs.landing import land_snapshot
from slotcast.jobs.profiles import ProfileTable
from slotcast.jobs.shared_store import SharedPolicyStore
from slotcast.models.lookalikes import segment_lookalikes
from slotcast.operators import sizing
from slotcast.operators.sizing import bounded_tasks
from slotcast.previews import search
from slotcast.reports.serving import policy_fanout
from slotcast.run import EXAMPLE_RUN as RUN
from slotcast.sinks.deltas import DeltaTables
from slotcast.sinks.handover import BulkHandover
from slotcast.sources import open_tables
from slotcast.streaming.feeds import run_available_now, read_table_stream
from slotcast.streaming.history import StreamingSegmentHistory
from tests.support import bag, report, settings, measure_shuffle_metric, slot


@pytest.fixture
def fanned_out(source_of):
    """Source with one slot that fans out to 2,000 documents."""
    return source_of(slot=[slot(1)], slot_seg=[(1, 1), (1, 2)] * 1000)


def read_compressed_json_lines(directory):
    compressed_parts = [file.read_bytes() for file in directory.rglob("part-*")]
    decompressed = b"".join(map(gzip.decompress, compressed_parts))
    assert sum(map(len, compressed_parts)) < len(decompressed) / 10
    return [json.loads(line) for line in decompressed.splitlines()]


def test_published_and_delivered_documents_are_compressed(spark, fanned_out, tmp_path):
    bulk_sink = BulkHandover(spark, str(tmp_path / "handover"))
    run_daily(fanned_out, PolicyTarget(spark, str(tmp_path)), RUN, search=bulk_sink)
    published = read_compressed_json_lines(tmp_path / "policy")
    delivered = read_compressed_json_lines(tmp_path / "handover")[1::2]
    assert len(published) == 2000 and sorted(map(str, delivered)) == sorted(
        map(str, published)
    )


def test_shared_store_compresses_documents(spark, fanned_out, tmp_path):
    store = SharedPolicyStore(spark, str(tmp_path))
    tables = open_tables(spark, fanned_out)
    store.replace_day(tables, RUN)
    assert (
        len(read_compressed_json_lines(tmp_path / "documents"))
        == store.documents().count()
        == 2000
    )


@pytest.fixture
def crowded(source_of):
    """Source with 600 devices in two segments, both linked to the same 30 slots."""
    return source_of(
        slot=[slot(slot_id, exposure_id=str(slot_id % 5 + 1)) for slot_id in range(30)],
        slot_seg=[(slot_id, seg_id) for slot_id in range(30) for seg_id in (1, 2)],
        stb_info=[report(f"box{i}", i, "1,2") for i in range(600)],
    )


def measure_shuffle_bytes(df):
    return measure_shuffle_metric(df, "dataSize")


def test_bounded_tasks_keeps_smaller_partition_sizes_and_restores_config(spark):
    size_configs = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    }
    with settings(spark, size_configs):
        with bounded_tasks(spark.range(1)) as materialize:
            assert [int(spark.conf.get(name)) for name in size_configs] == [
                8 << 20,
                16 << 10,
            ]
            materialized_df = materialize(spark.range(1))
        assert {name: spark.conf.get(name) for name in size_configs} == size_configs
    assert bag(materialized_df) == {(0,): 1}


def test_search_load_preview_compresses_request_files(
    spark, fanned_out, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "scratch_folder", lambda _: str(tmp_path))
    summary = search.search_index_load(spark, fanned_out).first()
    assert (
        len(read_compressed_json_lines(tmp_path / summary.index_name))
        == 2 * summary.documents
        == 4000
    )


@pytest.fixture
def tiny_tasks(monkeypatch, at_scale):
    """Lower the rows per task so the ``crowded`` source needs more than the default eight tasks."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)


def test_lookalike_task_count_scales_with_devices(spark, crowded, tiny_tasks):
    lookalikes_df = segment_lookalikes(spark, crowded)
    assert len(lookalikes_df.inputFiles()) > 8 and lookalikes_df.count() == 240


@pytest.fixture
def appended_plans(monkeypatch):
    plans, original_append = [], DeltaTables.append

    def record_plans_and_append(store, frames, **options):
        plans.extend(df._jdf.queryExecution().executedPlan() for df in frames.values())
        return original_append(store, frames, **options)

    monkeypatch.setattr(DeltaTables, "append", record_plans_and_append)
    return lambda: "".join(plan.toString() for plan in plans)


def test_large_slot_batch_is_not_broadcast(spark, fanned_out, tmp_path, appended_plans):
    ids_df = spark.range(300_000).toDF("slot_id")
    slots_df = ids_df.crossJoin(open_tables(spark, fanned_out)["slot"].drop("slot_id"))
    slots_df.write.parquet(str(tmp_path / "slot"))
    ids_df.selectExpr("slot_id", "1L AS seg_id").write.parquet(
        str(tmp_path / "slot_seg")
    )
    history = StreamingSegmentHistory(spark, str(tmp_path / "history"))
    streams = [
        read_table_stream(spark, name, str(tmp_path / name))
        for name in ("slot", "slot_seg")
    ]
    run_available_now(history.follow(*streams, RUN))
    assert history.read().count() == 300_000
    assert "Join" in appended_plans() and "Broadcast" not in appended_plans()


def test_fanout_report_task_count_scales_with_links(spark, source_of, tiny_tasks):
    links = [(slot_id, 1) for slot_id in range(300)] * 2
    fanout_df = policy_fanout(
        spark, source_of(slot=map(slot, range(300)), slot_seg=links)
    )
    assert len(fanout_df.inputFiles()) > 8
    assert bag(fanout_df.drop("slot_id")) == {(2, 2, 2, 1, "selected"): 300}


def test_large_report_batch_is_not_broadcast(spark, crowded, tmp_path, appended_plans):
    stb_info_df = open_tables(spark, crowded)["stb_info"]
    ids_df = spark.range(300_000).selectExpr("concat('box', id) AS stb_id", "id AS seq")
    reports_df = ids_df.unionByName(stb_info_df.limit(0), allowMissingColumns=True)
    profiles = ProfileTable(spark, str(tmp_path / "profiles"))
    assert [profiles.merge(reports_df), profiles.merge(reports_df)] == [300_000, 0]
    assert "Join" in appended_plans() and "Broadcast" not in appended_plans()


def test_source_snapshots_and_history_use_zstd(spark, fanned_out, tmp_path):
    snapshot = land_snapshot(spark, fanned_out, str(tmp_path / "copy"))
    HistoryStore(spark, str(tmp_path / "history")).replace_days(
        snapshot, [RUN.day], RUN.clock
    )
    for directory in ("copy", "history"):
        footers = map(pq.read_metadata, (tmp_path / directory).rglob("part-*"))
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"}
