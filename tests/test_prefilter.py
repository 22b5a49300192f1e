"""Test that builds prefilter the link tables and shuffle only the rows they use."""

import pytest

from slotcast.jobs.daily import OnInvalid, PolicyTarget, publish_policy
from slotcast.jobs.history import HistoryStore
from slotcast.jobs.shared_store import SharedPolicyStore
from slotcast.operators.prefilter import prefiltered_joins
from slotcast.plain_sql import load_sql
from slotcast.plans.documents import render_policy
from slotcast.previews.policy import policy_version_diff, rebuild_today
from slotcast.run import EXAMPLE_RUN as RUN
from slotcast.sources import open_tables
from tests.support import (
    assert_matches_sql,
    settings,
    measure_shuffle_metric,
    shuffled_rows,
    slot,
    write_stale_links,
)

SCAN_SIZE_SETTING = (
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
)


def test_shared_store_does_not_shuffle_stale_links(spark, tmp_path, at_scale):
    tables = open_tables(spark, write_stale_links(tmp_path / "source"))
    store = SharedPolicyStore(spark, str(tmp_path / "store"))
    with shuffled_rows() as counts:
        store.replace_day(tables, RUN, OnInvalid.QUARANTINE)
    assert (store.documents().count(), store.rejected().count()) == (2, 2)
    assert 0 < sum(counts) < 1000


def test_rejected_rows_do_not_shuffle_links_of_valid_slots(spark, source_of, at_scale):
    source = source_of(
        slot=[slot(1), slot(2, ext_info="{")], slot_seg=[(2, 1), *[(1, 1)] * 2000]
    )
    rejected_df = render_policy(open_tables(spark, source), RUN).rejected
    with prefiltered_joins(spark), settings(spark, {SCAN_SIZE_SETTING: "0"}):
        assert 0 < measure_shuffle_metric(rejected_df, "shuffleRecordsWritten") < 100
    assert [(row.slot_id, row.reason) for row in rejected_df.collect()] == [
        (2, "bad_ext_info")
    ]


def test_session_config_is_restored_after_failure(spark):
    with settings(spark, {SCAN_SIZE_SETTING: "5g"}):
        with pytest.raises(OSError), prefiltered_joins(spark):
            raise OSError
        assert spark.conf.get(SCAN_SIZE_SETTING) == "5g"


def test_publishing_does_not_shuffle_stale_links(spark, tmp_path, at_scale):
    tables = open_tables(spark, write_stale_links(tmp_path / "source"))
    target = PolicyTarget(spark, str(tmp_path / "target"))
    with shuffled_rows() as counts:
        publish_policy(tables, target, RUN, OnInvalid.QUARANTINE)
    assert (target.policy.read().count(), target.rejected(RUN.version).count()) == (
        2,
        2,
    )
    assert 0 < sum(counts) < 1000


def test_history_does_not_shuffle_stale_links(spark, tmp_path, at_scale):
    tables = open_tables(spark, write_stale_links(tmp_path / "source"))
    history = HistoryStore(spark, str(tmp_path / "history"))
    with shuffled_rows() as counts:
        history.replace_days(tables, RUN.coming_days(2), RUN.clock)
    assert [df.count() for df in history.read().values()] == [4, 4, 4]
    assert 0 < sum(counts) < 1000


@pytest.mark.parametrize("preview", [rebuild_today, policy_version_diff])
def test_repeated_builds_do_not_shuffle_stale_links(spark, tmp_path, at_scale, preview):
    source = write_stale_links(tmp_path)
    with shuffled_rows() as counts:
        result_df = preview(spark, source)
    assert_matches_sql(result_df, source, load_sql(preview.__name__))
    assert 0 < sum(counts) < 1000
