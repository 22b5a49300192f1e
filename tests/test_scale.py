"""Test physical plan properties and task retry behavior that matter on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from slotcast.jobs.daily import OnInvalid, PolicyTarget, run_daily
from slotcast.jobs.history import HistoryStore
from slotcast.operators import salting
from slotcast.operators.batches import BatchKeys
from slotcast.operators.ordered import CHUNK_COLUMN, assign_chunks
from slotcast.operators.staging import materialize
from slotcast.plans.devices import build_device_profiles
from slotcast.plans.documents import render_policy
from slotcast.reports.policy import active_slots, policy_rows
from slotcast.run import EXAMPLE_RUN as RUN
from slotcast.sources import open_tables, overlay
from tests.support import slot, run_reference_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_active_slots_pushes_down_date_filter_and_prunes_columns(
    spark, sample_source, plan_of
):
    plan = plan_of(active_slots(spark, sample_source))
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert "LessThanOrEqual(start_dt,20240115235959)" in pushed_filters
    assert "GreaterThanOrEqual(end_dt,20240115000000)" in pushed_filters
    assert (
        "struct<slot_id:bigint,start_dt:string,end_dt:string,nudge_id:string>" in plan
    )


def test_policy_plan_has_no_python_udf_cartesian_product_or_broadcast(
    spark, sample_source, plan_of, at_scale
):
    assert not re.search(
        "Python|Cartesian|Broadcast", plan_of(policy_rows(spark, sample_source))
    )


def test_policy_scans_slots_twice_and_each_link_table_once(
    spark, sample_source, monkeypatch, at_scale
):
    scan_counts = Counter()

    def count_scans(df):
        df.collect()
        nodes = [df._jdf.queryExecution().executedPlan()]
        while nodes:
            node = nodes.pop()
            if node.nodeName().startswith("Scan"):
                scan_counts[
                    node.relation().location().rootPaths().head().getName()
                ] += 1
            elif node.nodeName() == "AdaptiveSparkPlan":
                nodes.append(node.executedPlan())
            elif node.nodeName().endswith("QueryStage"):
                nodes.append(node.plan())
            nodes += map(node.children().apply, range(node.children().size()))
        return df

    monkeypatch.setattr(salting, "materialize", lambda df: materialize(count_scans(df)))
    count_scans(policy_rows(spark, sample_source))
    assert [
        scan_counts[f"{table}.parquet"]
        for table in ("slot", "slot_seg", "slot_stb_model")
    ] == [2, 1, 1]


def test_batch_key_lookup_does_not_shuffle_stored_table(spark, plan_of, at_scale):
    stored_df = materialize(spark.range(1000))
    batch_df = spark.range(100, 200, 10)
    matched_df = BatchKeys(batch_df, "id").narrow(stored_df)
    assert ") Exchange" not in plan_of(
        matched_df
    ) and "LessThanOrEqual(id,190)" in plan_of(matched_df)
    fallback_df = BatchKeys(batch_df, "id", max_broadcast_keys=9).narrow(stored_df)
    assert "Broadcast" not in plan_of(fallback_df)
    assert (
        sorted(matched_df.collect())
        == sorted(fallback_df.collect())
        == batch_df.collect()
    )


def test_device_profiles_use_one_shuffle_with_partial_aggregation(
    spark, sample_source, plan_of
):
    plan = plan_of(build_device_profiles(open_tables(spark, sample_source)["stb_info"]))
    assert plan.count(") Exchange") == 1 and "partial_max_by" in plan


def test_date_filter_prunes_history_partitions(
    spark, awkward_source, tmp_path, plan_of
):
    history = HistoryStore(spark, str(tmp_path))
    history.replace_days(
        open_tables(spark, awkward_source), RUN.coming_days(2), RUN.clock
    )
    plan = plan_of(history.read()["slot_hist"].where(F.col("save_date") == RUN.day))
    assert re.search(r"PartitionFilters: .*save_date#\d+ = 20240115", plan)


@pytest.mark.parametrize(
    ("table", "target"),
    [
        ("slot_seg", "pmod(xxhash64(id), 2) + 1"),
        ("slot_stb_model", "CAST(xxhash64(id) AS STRING)"),
    ],
)
def test_skewed_slot_rows_are_spread_across_partitions(
    spark, source_of, at_scale, table, target
):
    links = [(slot_id, 1) for slot_id in range(30)]
    tables = open_tables(spark, source_of(slot=map(slot, range(30)), slot_seg=links))
    skewed_df = tables[table].union(
        spark.range(0, 80_000, 1, 8).selectExpr("7L", target)
    )
    policy_df = policy_rows(spark, overlay(tables, **{table: skewed_df}))
    partition_ids = (
        policy_df.select(F.spark_partition_id().alias("task")).toPandas().task
    )
    assert (
        len(partition_ids) > 80_000
        and partition_ids.value_counts(normalize=True).max() < 0.3
    )


def test_skewed_slot_documents_are_spread_across_partitions(spark, source_of, at_scale):
    source = source_of(slot=[slot(1), slot(2)], slot_seg=[(1, 1), *[(2, 1)] * 60_000])
    documents_df = render_policy(open_tables(spark, source), RUN).documents
    partition_ids = (
        documents_df.select(F.spark_partition_id().alias("task")).toPandas().task
    )
    assert (
        len(partition_ids) == 60_001
        and partition_ids.value_counts(normalize=True).max() < 0.3
    )


def test_skewed_group_is_split_into_balanced_chunks(spark, at_scale):
    df = spark.range(24_000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    chunks = assign_chunks(df, ["key"], ["id"]).toPandas()
    assert chunks[CHUNK_COLUMN].value_counts().max() < 4_500
    assert chunks[chunks.key.isna()][CHUNK_COLUMN].nunique() >= 3


def test_task_retries_do_not_duplicate_or_miscount_rows(
    spark, awkward_source, tmp_path
):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    tables = open_tables(spark, awkward_source)
    flaky_tables = {
        name: tables[name].mapInArrow(
            yield_then_fail_first_attempt, tables[name].schema
        )
        for name in ("slot", "slot_seg", "slot_stb_model")
    }
    target = PolicyTarget(spark, str(tmp_path))
    counts = run_daily(
        overlay(tables, **flaky_tables), target, RUN, OnInvalid.QUARANTINE
    )
    assert counts.metrics() == dict(
        row.values() for row in run_reference_sql(awkward_source, "daily_run")
    )
    assert target.policy.read().count() == counts.published
    for table, df in target.history.read().items():
        assert df.count() == counts.history[table].inserted
