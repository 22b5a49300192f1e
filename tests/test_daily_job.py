from dataclasses import replace
from datetime import date

import pytest

from slotcast.jobs.daily import OnInvalid, PolicyTarget, UndecodableRowsError, run_daily
from slotcast.jobs.history import HistoryStore, ReplacementCounts
from slotcast.jobs.shared_store import SharedPolicyStore
from slotcast.paths import ManagedDirectory
from slotcast.plans.documents import compare_versions
from slotcast.run import EXAMPLE_RUN as RUN
from slotcast.sinks.handover import BulkHandover
from slotcast.sinks.versions import UnknownVersionError
from slotcast.sources import open_tables, overlay
from tests.support import bag, inject_task_failure, slot

LINKS = {
    "slot_seg": [(1, 1), (1, 2), (2, 1), (3, 8)],
    "slot_stb_model": [(1, "G0"), (3, "G1")],
}


@pytest.fixture
def target(spark, tmp_path):
    return PolicyTarget(spark, str(tmp_path / "target"))


@pytest.fixture
def sound(source_of):
    """Source with five valid policy rows. Slot 3 is undecodable but has no active segment."""
    return source_of(slot=[slot(1), slot(2), slot(3, manual_text="prose")], **LINKS)


@pytest.fixture
def broken(source_of):
    """Source with five policy rows, one of them from a deliberately malformed slot."""
    return source_of(slot=[slot(1), slot(2, ext_info="{", manual_text=None)], **LINKS)


def test_rerun_replaces_history_without_adding_version(target, sound):
    first = run_daily(sound, target, RUN)
    second = run_daily(sound, target, RUN)
    assert (first.selected, first.published, second.published) == (5, 5, 5)
    assert list(first.history.values()) == [
        ReplacementCounts(0, 3),
        ReplacementCounts(0, 4),
        ReplacementCounts(0, 2),
    ]
    assert list(second.history.values()) == [
        ReplacementCounts(3, 3),
        ReplacementCounts(4, 4),
        ReplacementCounts(2, 2),
    ]
    assert bag(target.list_versions()) == bag(
        [("2024.01.14.120000", "2024.01.15", 5, True)]
    )
    metrics_df = target.runs.read().where("attempt = 2").select("metric", "row_count")
    assert dict(metrics_df.collect()) == second.metrics()


def test_rejects_different_build_with_same_version(target, sound):
    run_daily(sound, target, replace(RUN, day_offset=0))
    with pytest.raises(FileExistsError, match="another build"):
        run_daily(sound, target, RUN)
    assert target.history.days() == []


def test_default_mode_publishes_nothing_if_any_row_is_undecodable(target, broken):
    with pytest.raises(UndecodableRowsError, match="1 of 5 .* slot 2"):
        run_daily(broken, target, RUN)
    assert (target.policy.versions(), target.history.days()) == ({}, [])
    assert target.runs.read().count() == 0


def test_quarantine_mode_rejects_invalid_rows_and_publishes_valid_rows(target, broken):
    counts = run_daily(broken, target, RUN, OnInvalid.QUARANTINE)
    assert (counts.published, counts.rejected, target.policy.read().count()) == (
        4,
        1,
        4,
    )
    rejected_df = target.rejected(RUN.version).select(
        "slot_id", "seg", "reason", "slot_ext_info"
    )
    assert bag(rejected_df) == bag([(2, "seg_1_all", "bad_ext_info", "{")])


def test_empty_policy_keeps_current_version_and_writes_no_history(
    target, sound, source_of
):
    run_daily(sound, target, RUN)
    counts = run_daily(source_of(slot=[slot(1)]), target, RUN.shifted(days=1))
    assert set(counts.metrics().values()) == {0}
    assert (target.policy.current().name, target.history.days()) == (
        RUN.version,
        [RUN.day],
    )


@pytest.mark.parametrize("day_offset", [0, 2])
def test_only_next_day_build_writes_history(target, sound, day_offset):
    assert run_daily(sound, target, replace(RUN, day_offset=day_offset)).published == 5
    assert target.history.days() == []


def test_late_retry_completes_history_without_replacing_newer_policy(
    target, sound, monkeypatch
):
    original_replace = target.history.store.replace

    def failing_replace(partitions, frames):
        failing_df = inject_task_failure(frames["slot_hist"], "slot_id", 2)
        return original_replace(partitions, {**frames, "slot_hist": failing_df})

    with monkeypatch.context() as patch, pytest.raises(Exception, match="task lost"):
        patch.setattr(target.history.store, "replace", failing_replace)
        # Disable cleanup to simulate a killed process.
        patch.setattr(ManagedDirectory, "remove", lambda _: None)
        run_daily(sound, target, RUN)
    assert [df.count() for df in target.history.read().values()] == [0, 0, 0]
    assert len(target.history.store.unreferenced()) >= 2

    newer_run = replace(RUN.shifted(hours=1), day_offset=0)
    run_daily(sound, target, newer_run)
    run_daily(sound, target, RUN)
    assert [df.count() for df in target.history.read().values()] == [3, 4, 2]
    assert target.policy.current().name == newer_run.version


def test_out_of_order_run_does_not_roll_back_current_version(
    spark, target, sound, tmp_path
):
    search = BulkHandover(spark, f"{tmp_path}/search")
    older_run = RUN.shifted(days=-1)
    for run in (RUN, older_run):
        run_daily(sound, target, run, search=search)
    assert list(target.policy.versions()) == [older_run.version, RUN.version]
    assert (target.policy.current().name, target.history.days()) == (
        RUN.version,
        [RUN.day],
    )

    with pytest.raises(UnknownVersionError):
        target.roll_back("2024.01.01.120000", search)
    assert list(search.aliases().values()) == [f"index-nudge-policy-v532-{RUN.version}"]
    target.roll_back(older_run.version, search)
    assert target.policy.current().name == older_run.version
    assert list(search.aliases().values()) == [
        f"index-nudge-policy-v532-{older_run.version}"
    ]


def test_history_is_written_only_after_policy_delivery(
    spark, target, sound, tmp_path, monkeypatch
):
    search = BulkHandover(spark, f"{tmp_path}/search")
    original_load = search.load
    with monkeypatch.context() as patch, pytest.raises(Exception, match="task lost"):
        patch.setattr(
            search,
            "load",
            lambda df, index: original_load(
                inject_task_failure(df, "doc_id", "0"), index
            ),
        )
        run_daily(sound, target, RUN, search=search)
    assert (search.aliases(), target.history.days()) == ({}, [])

    run_daily(sound, target, RUN, search=search)
    (index,) = search.aliases().values()
    assert bag(search.read(index).select("document")) == bag(target.policy.read())
    assert target.history.days() == [RUN.day]


def test_audit_classifies_mismatches_between_documents_and_history(target, source_of):
    invalid_source = source_of(
        slot=[slot(1), slot(2, manual_text="prose"), slot(3)], **LINKS
    )
    unrecorded_run = replace(RUN.shifted(hours=1), day_offset=2)
    for run in (RUN, unrecorded_run):
        run_daily(invalid_source, target, run, OnInvalid.QUARANTINE)
    assert sorted(target.audit().collect()) == [
        (RUN.version, "20240115", 1, 4, "matched"),
        (RUN.version, "20240115", 2, 0, "quarantined"),
        (RUN.version, "20240115", 3, 0, "unpublished"),
        (unrecorded_run.version, "20240116", 1, 4, "unrecorded"),
    ]


def test_backfill_matches_daily_loads_and_skips_existing_days(
    spark, tmp_path, awkward_source
):
    tables = open_tables(spark, awkward_source)
    backfilled = HistoryStore(spark, f"{tmp_path}/filled")
    daily = HistoryStore(spark, f"{tmp_path}/daily")
    for history in (backfilled, daily):
        history.replace_days(tables, ["20240114"], "210000")
    missing_days = backfilled.backfill(
        tables, date(2024, 1, 13), date(2024, 1, 16), "120000", step=2
    )
    assert missing_days == ["20240113", "20240115", "20240116"]
    for day in missing_days:
        daily.replace_days(tables, [day], "120000")
    assert list(map(bag, backfilled.read().values())) == list(
        map(bag, daily.read().values())
    )
    assert (
        backfilled.backfill(tables, date(2024, 1, 13), date(2024, 1, 16), "120000")
        == []
    )


def test_shared_store_clears_day_even_if_new_build_is_empty(
    spark, tmp_path, sound, source_of
):
    store = SharedPolicyStore(spark, f"{tmp_path}/shared")
    tables = open_tables(spark, sound)
    assert store.replace_day(tables, RUN) == ReplacementCounts(0, 5)
    store.replace_day(tables, replace(RUN, stb_ver="v531"))
    assert store.replace_day(open_tables(spark, source_of()), RUN) == ReplacementCounts(
        5, 0
    )
    assert bag(store.documents().select("stb_ver", "log_time")) == {
        ("v531", "2024.01.15"): 5
    }


def test_source_read_failure_leaves_target_unchanged(spark, target, sound):
    run_daily(sound, target, RUN)
    tables = open_tables(spark, sound)
    failing_links_df = inject_task_failure(tables["slot_stb_model"], "stb_type", "G0")
    failing_source = overlay(tables, slot_stb_model=failing_links_df)
    with pytest.raises(Exception, match="task lost"):
        run_daily(failing_source, target, RUN.shifted(days=1))
    assert (list(target.policy.versions()), target.history.days()) == (
        [RUN.version],
        [RUN.day],
    )


def test_version_diff_detects_edits_and_ignores_run_timestamps(target, source_of):
    links = [(slot_id, 1) for slot_id in range(1, 6)]
    edited_slots = [slot(1), slot(2, ext_info='{"rank":2}'), slot(3), slot(5)]
    next_run = RUN.shifted(days=1)
    run_daily(source_of(slot=map(slot, range(1, 5)), slot_seg=links), target, RUN)
    run_daily(
        source_of(slot=edited_slots, slot_seg=[*links, (3, 1), (3, 1)]),
        target,
        next_run,
    )
    diff_df = compare_versions(
        target.policy.read(RUN.version), target.policy.read(next_run.version)
    )
    assert bag(diff_df) == bag(
        [
            (2, "changed", 1, 1),
            (3, "changed", 1, 3),
            (4, "removed", 1, 0),
            (5, "added", 0, 1),
        ]
    )
