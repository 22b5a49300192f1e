"""Overwrite, delete and backfill the daily partitions of the three history tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.groups import union_all
from slotcast.operators.prefilter import prefiltered_joins
from slotcast.paths import StoragePath
from slotcast.plans.history import HISTORY_TABLES, build_history_snapshot
from slotcast.run import days_between
from slotcast.sinks.commits import CommitLog
from slotcast.sinks.database import Database
from slotcast.sinks.partitions import PartitionedTables
from slotcast.sources import SCHEMAS, Tables

log = logging.getLogger(__name__)

DAYS_PER_BATCH = 16

_ROW_COUNT_COLUMNS = {
    "slot_hist": "slots",
    "slot_seg_hist": "segment_links",
    "slot_stb_model_hist": "group_links",
}


@dataclass(frozen=True)
class ReplacementCounts:
    """Number of rows deleted from and inserted into a table by an overwrite."""

    deleted: int = 0
    inserted: int = 0


class HistoryStore:
    """The slot, segment-link and group-link history tables, partitioned by ``save_date``.

    Each day is committed atomically across all three tables, so link rows are never orphaned.
    ``keep`` selects the tables stored under this root and defaults to all three.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep: Iterable[str] = HISTORY_TABLES
    ):
        schemas = {table: SCHEMAS[HISTORY_TABLES[table]] for table in keep}
        self.store = PartitionedTables(spark, root, schemas, ["save_date"])
        self.mirrors = CommitLog(StoragePath(spark, root) / "_mirrors")

    def days(self) -> list[str]:
        """Return the days that have a snapshot, including empty snapshots."""
        return [day for (day,) in self.store.partitions()]

    def read(self, days: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Return the history tables by name, optionally filtered to ``days``."""
        return self.store.read_all(None if days is None else [(day,) for day in days])

    def row_counts(self, days: Sequence[str]) -> DataFrame:
        """Return ``(table_name, save_date, row_count)`` per table and day, including zero counts."""
        date_spine_df = self.store.spark.range(1).select(
            F.explode(F.lit(list(days)).cast("array<string>")).alias("save_date"),
            F.lit(0).alias("stored"),
        )
        combined_df = union_all(
            df.select("save_date", F.lit(1).alias("stored"))
            .unionByName(date_spine_df)
            .withColumn("table_name", F.lit(table))
            for table, df in self.read(days).items()
        )
        return combined_df.groupBy("table_name", "save_date").agg(
            F.sum("stored").alias("row_count")
        )

    def day_sizes(self) -> DataFrame:
        """Return one row per stored day, with a row count column for each table."""
        grouped = self.row_counts(self.days()).groupBy("save_date")
        counts_df = grouped.pivot("table_name", list(self.store.schemas)).sum(
            "row_count"
        )
        return counts_df.withColumnsRenamed(_ROW_COUNT_COLUMNS)

    def replace_days(
        self, tables: Tables, days: Sequence[str], clock: str
    ) -> dict[str, ReplacementCounts]:
        """Overwrite the partitions for ``days`` with snapshots for the build time ``clock``."""
        partitions = [(day,) for day in days]
        snapshots = {
            table: build_history_snapshot(tables, table, days, clock)
            for table in self.store.schemas
        }
        deleted = self.store.count(partitions)
        with prefiltered_joins(self.store.spark):
            inserted = self.store.replace(partitions, snapshots)
        log.info("history of %s: deleted %s, inserted %s", days, deleted, inserted)
        return {
            table: ReplacementCounts(deleted[table], inserted[table])
            for table in snapshots
        }

    def delete_day(self, day: str) -> None:
        """Drop a day's partition from all three tables, if it exists."""
        self.store.drop([(day,)])
        self.store.purge()

    def mirror_day(self, day: str, database: Database) -> dict[str, ReplacementCounts]:
        """Sync one day to the database's history tables, clearing it there if it was deleted here.

        Returns the row counts per table and appends them to the ``mirrors`` commit log.
        """
        raw_counts = database.replace_where("save_date", day, self.read([day]))
        counts_by_table = {
            table: ReplacementCounts(*counts) for table, counts in raw_counts.items()
        }
        record = {
            "save_date": day,
            **{table: asdict(counts) for table, counts in counts_by_table.items()},
        }
        self.mirrors.update(lambda _: record)
        log.info("mirrored %s", record)
        return counts_by_table

    def backfill(
        self,
        tables: Tables,
        start_date: date,
        end_date: date,
        clock: str,
        step: int = DAYS_PER_BATCH,
    ) -> list[str]:
        """Snapshot and return the missing days from ``start_date`` through ``end_date``.

        Each batch of ``step`` days uses one pass over the source and one commit, so an interruption
        loses at most one batch and a rerun processes only the remaining days.
        """
        missing_days = sorted(
            set(days_between(start_date, end_date)) - set(self.days())
        )
        for offset in range(0, len(missing_days), step):
            self.replace_days(tables, missing_days[offset : offset + step], clock)
        return missing_days
