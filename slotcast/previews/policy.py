"""Dry runs of publishing the policy. All of them quarantine rows that cannot be decoded."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.jobs.daily import OnInvalid, PolicyTarget, publish_policy, run_daily
from slotcast.jobs.shared_store import SharedPolicyStore
from slotcast.operators.staging import scratch_folder
from slotcast.plans.documents import (
    compare_versions,
    with_document_fields,
    summarize_rejected_slots,
    nullify_ext_info,
)
from slotcast.plans.lookups import RULE_COLUMNS
from slotcast.plans.policy import POLICY_TABLES
from slotcast.run import EXAMPLE_RUN, Run
from slotcast.sinks.files import DOCUMENT_FILE_SCHEMA, create_empty_df
from slotcast.sources import Source, open_tables

# Hours between the regular build and the simulated rebuild.
REBUILD_HOURS = 6
OLDER_STB_VER = "v531"


def daily_run(spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN) -> DataFrame:
    """Run the full daily job, and return the row count metrics that it recorded."""
    target = PolicyTarget(spark, scratch_folder(spark))
    run_daily(source, target, run, OnInvalid.QUARANTINE)
    return target.runs.read().select("metric", "row_count")


def rebuild_today(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Run the daily job and a same-day rebuild, and return the documents the rebuild published.

    ``history_slots`` shows that the rebuild did not modify the history written by the daily job.
    """
    tables = open_tables(spark, source, POLICY_TABLES)
    target = PolicyTarget(spark, scratch_folder(spark))
    rebuild_run = replace(
        run.shifted(days=run.day_offset, hours=REBUILD_HOURS), day_offset=0
    )
    run_daily(tables, target, run, OnInvalid.QUARANTINE)
    published = run_daily(tables, target, rebuild_run, OnInvalid.QUARANTINE).published

    # An empty rebuild leaves the previous version current, so do not return its documents.
    documents = with_document_fields(
        (
            target.policy.read()
            if published
            else create_empty_df(spark, DOCUMENT_FILE_SCHEMA)
        ),
        "slot_id bigint, seg_id bigint, stb_group string, stb_model string, nudge_date string, "
        "log_time string",
    )
    history_slot_count = target.history.read()["slot_hist"].count()
    return documents.drop("document").select(
        F.lit(target.policy.current().name if published else "").alias("version"),
        "*",
        F.lit(history_slot_count).cast("bigint").alias("history_slots"),
    )


def policy_documents(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Publish the policy, and return each JSON document with its main fields and key count."""
    target = PolicyTarget(spark, scratch_folder(spark))
    publish_policy(
        open_tables(spark, source, POLICY_TABLES), target, run, OnInvalid.QUARANTINE
    )
    rules_ddl = ", ".join(f"{name} string" for name in RULE_COLUMNS)
    documents = with_document_fields(
        target.policy.read(),
        "slot_id bigint, seg_id bigint, seg string, stb_group string, stb_model string, "
        f"menu_id string, txt array<string>, {rules_ddl}, polling_time string",
    )
    key_count = F.size(F.json_object_keys(nullify_ext_info())).alias("key_count")
    return documents.select(*documents.drop("document").columns, key_count, "document")


def policy_quarantine(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Publish the policy, and return a summary of the quarantined slots for editors to fix."""
    target = PolicyTarget(spark, scratch_folder(spark))
    publish_policy(
        open_tables(spark, source, POLICY_TABLES), target, run, OnInvalid.QUARANTINE
    )
    return summarize_rejected_slots(target.rejected(run.version))


def policy_version_diff(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Publish the previous day's policy and the run's; return the slots whose documents differ."""
    tables = open_tables(spark, source, POLICY_TABLES)
    target = PolicyTarget(spark, scratch_folder(spark))
    versions = []
    for build_run in (run.shifted(days=-1), run):
        published = publish_policy(
            tables, target, build_run, OnInvalid.QUARANTINE
        ).published
        versions.append(
            target.policy.read()
            if published
            else create_empty_df(spark, DOCUMENT_FILE_SCHEMA)
        )
    return compare_versions(*versions)


def policy_replace_day(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Load two days and two software versions into a shared store, then rebuild one of them.

    Returns the store's final document count per slot.
    """
    tables = open_tables(spark, source, POLICY_TABLES)
    store = SharedPolicyStore(spark, scratch_folder(spark))
    build_runs = (
        run.shifted(days=-1),
        replace(run, stb_ver=OLDER_STB_VER),
        run,
        run.shifted(hours=REBUILD_HOURS),
    )
    for build_run in build_runs:
        store.replace_day(tables, build_run, OnInvalid.QUARANTINE)
    return (
        with_document_fields(store.documents(), "slot_id bigint, nudge_date string")
        .groupBy("stb_ver", "log_time", "slot_id", "nudge_date")
        .agg(F.count("*").alias("documents"))
    )
