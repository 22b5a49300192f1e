"""Dry runs of writing, overwriting and reading the history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.jobs.history import HistoryStore
from slotcast.operators.staging import materialize, scratch_folder
from slotcast.plans.history import reconstruct_segment_counts
from slotcast.run import EXAMPLE_RUN, Run
from slotcast.sources import Source, open_tables

# Hours between the regular build and the simulated rerun.
RERUN_HOURS = 9


def _snapshot_and_rerun(
    spark: SparkSession, source: Source, run: Run, table: str
) -> DataFrame:
    tables = open_tables(spark, source)
    history = HistoryStore(spark, scratch_folder(spark), keep=[table])
    for _ in range(2):
        history.replace_days(tables, [run.day], run.clock)
    return history.read()[table]


def slot_history(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Snapshot twice and return the slot history: one unchanged row per active slot."""
    return _snapshot_and_rerun(spark, source, run, "slot_hist")


def segment_history(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Snapshot twice and return the segment history: all segment links of active slots."""
    return _snapshot_and_rerun(spark, source, run, "slot_seg_hist")


def model_history(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Snapshot twice and return the group history: all device-group links of active slots."""
    return _snapshot_and_rerun(spark, source, run, "slot_stb_model_hist")


def history_rerun(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Snapshot two days, rerun the second later, and count replaced and untouched rows by table."""
    tables = open_tables(spark, source)
    history = HistoryStore(spark, scratch_folder(spark))
    previous_day = run.shifted(days=-1).day
    history.replace_days(tables, [previous_day, run.day], run.clock)
    rerun_stats = history.replace_days(
        tables, [run.day], run.shifted(hours=RERUN_HOURS).clock
    )
    untouched_counts = history.store.count([(previous_day,)])
    return spark.createDataFrame(
        [
            (table, stats.deleted, stats.inserted, untouched_counts[table])
            for table, stats in rerun_stats.items()
        ],
        "table_name string, deleted bigint, inserted bigint, untouched bigint",
    )


def history_delete_day(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Snapshot three days, delete the middle one twice, and return row counts before and after."""
    history = HistoryStore(spark, scratch_folder(spark))
    days = run.shifted(days=-1).coming_days(3)
    history.replace_days(open_tables(spark, source), days, run.clock)
    before = materialize(
        history.row_counts(days).withColumnRenamed("row_count", "rows_before")
    )
    for _ in range(2):
        history.delete_day(run.day)
    after = history.row_counts(days).withColumnRenamed("row_count", "rows_after")
    return before.join(after, ["table_name", "save_date"])


def policy_from_history(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN, days: int = 7
) -> DataFrame:
    """Snapshot the ``days`` before the run and reconstruct each segment's policy counts."""
    tables = open_tables(spark, source)
    history = HistoryStore(spark, scratch_folder(spark))
    history.replace_days(tables, run.shifted(days=-days).coming_days(days), run.clock)
    return reconstruct_segment_counts(history.read(), tables)
