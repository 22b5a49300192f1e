import json

from pyspark.sql import functions as F

from slotcast.jobs.devices import export_devices
from slotcast.jobs.profiles import AudienceCounts, ProfileTable
from slotcast.jobs.refresh import ChangeBatch, IncrementalPolicyStore
from slotcast.reports.policy import policy_rows
from slotcast.run import EXAMPLE_RUN as RUN
from slotcast.sinks.versions import VersionStore
from slotcast.sources import open_tables, overlay
from tests.support import make_arrow_table, bag, report, slot


def reports(spark, *rows):
    return spark.createDataFrame(make_arrow_table("stb_info", rows))


def test_rerun_promotes_staged_export(spark, tmp_path, source_of):
    old_report = report("d", 1, "1", exclude_menu_ids="menu001", exclude_all_yn="Y")
    source = source_of(
        stb_info=[report("d", 2, "3,3"), old_report, report(None, 3, "1")]
    )
    target = VersionStore(spark, f"{tmp_path}/devices")
    staged = export_devices(source, target, RUN, promote=False)
    assert target.current() is None
    assert export_devices(source, target, RUN) == staged == target.current()
    assert [json.loads(row.document) for row in target.read().collect()] == [
        {
            "stb_id": "d",
            "exclude_all_yn": "N",
            "service_day": "2024.01.14.120000",
            "seg_ids": ["3", "3"],
            "exclude_menu_ids": [],
        }
    ]


def test_rerunning_older_export_keeps_newer_version_current(spark, tmp_path, source_of):
    source = source_of(stb_info=[report("d", 1)])
    target = VersionStore(spark, f"{tmp_path}/devices")
    for days in (-1, 0, -1):
        export_devices(source, target, RUN.shifted(days=days))
    assert target.current().name == RUN.version


def test_late_and_replayed_reports_do_not_overwrite_newer_profile(spark, tmp_path):
    profiles = ProfileTable(spark, str(tmp_path), max_deltas=2)
    batch_df = reports(
        spark, report("a", 5, "1"), report("b", 2, "1", exclude_all_yn="Y")
    )
    assert profiles.merge(batch_df) == 2
    assert (
        profiles.merge(
            reports(spark, report("a", 4, "2"), report("b", 6), report("c", 1, ""))
        )
        == 2
    )
    assert profiles.merge(batch_df) == 0
    assert bag(profiles.read()) == bag(
        [
            ("a", 5, ["1"], [], "N", 1),
            ("b", 6, [], [], "N", 2),
            ("c", 1, [""], [], "N", 1),
        ]
    )


def test_audience_counts_decrease_when_devices_leave_or_opt_out(
    spark, tmp_path, source_of
):
    tables = open_tables(spark, source_of())
    counts = AudienceCounts(spark, f"{tmp_path}/counts", max_deltas=2)
    counts.merge(reports(spark, report("a", 1, "1,2,2,8"), report("b", 2, "1")))
    assert bag(counts.read(tables)) == bag([(1, 2, 2), (2, 1, 1)])
    for _ in range(2):
        counts.merge(
            reports(spark, report("a", 3, "1", exclude_all_yn="Y"), report("b", 0, "2"))
        )
        assert bag(counts.read(tables)) == bag([(1, 2, 1)])


def test_incremental_refresh_writes_only_affected_rows(spark, tmp_path, source_of):
    links = [(slot_id, seg_id) for slot_id in range(10) for seg_id in (1, 2)]
    tables = open_tables(spark, source_of(slot=map(slot, range(10)), slot_seg=links))
    policy = IncrementalPolicyStore(spark, f"{tmp_path}/policy", tables, RUN)
    assert policy.build() == 20
    assert policy.apply(ChangeBatch(slots=tables["slot"].where("slot_id = 3"))) == 2
    assert (
        policy.apply(ChangeBatch(deleted_segments=tables["seg"].where("seg_id = 2")))
        == 0
    )
    assert bag(policy.read().select("seg_id")) == {(1,): 10}


def test_successive_refreshes_match_full_rebuilds(spark, tmp_path, awkward_source):
    tables = open_tables(spark, awkward_source)
    slots_df = tables["slot"]
    segments_df = tables["seg"]
    policy = IncrementalPolicyStore(spark, str(tmp_path), tables, RUN, max_deltas=2)
    policy.build()

    def apply_changes(df, upserts_df, deletes_df, key):
        merged_df = df.join(upserts_df.select(key), key, "left_anti").unionByName(
            upserts_df
        )
        return merged_df.join(deletes_df.select(key), key, "left_anti")

    for step in range(3):
        end_dt = F.lit(f"202{3 + step}1231235959")
        use_yn = F.lit("NYY"[step])
        changes = ChangeBatch(
            slots=tables["slot"]
            .where(f"slot_id % 4 = {step}")
            .withColumn("end_dt", end_dt),
            deleted_slots=tables["slot"].where(f"slot_id % 7 = {step}"),
            segments=tables["seg"]
            .where(f"seg_id % {step + 2} = 1")
            .withColumn("use_yn", use_yn),
            deleted_segments=tables["seg"].where(f"seg_id % 9 = {step}"),
        )
        policy.apply(changes)
        slots_df = apply_changes(
            slots_df, changes.slots, changes.deleted_slots, "slot_id"
        )
        segments_df = apply_changes(
            segments_df, changes.segments, changes.deleted_segments, "seg_id"
        )
        rebuilt_df = policy_rows(spark, overlay(tables, slot=slots_df, seg=segments_df))
        assert bag(policy.read()) == bag(rebuilt_df.select(policy.read().columns))
