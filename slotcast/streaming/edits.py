"""Hourly counts of saved slots, used to detect when a same-day rebuild is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from slotcast.functions.schedule import first_build_time
from slotcast.operators.groups import latest_per_key
from slotcast.plans.slots import with_epoch_seconds
from slotcast.sinks.deltas import DELTA_COLUMN, DeltaTables, Frames
from slotcast.streaming.feeds import create_checkpointed_writer


def count_hourly_edits(slots_df: DataFrame, build_time: str) -> DataFrame:
    """Count slots saved per hour and placement, and how many missed the build at ``build_time``."""
    hour_start = F.concat(F.substring("apply_dt", 1, 10), F.lit("0000"))
    placement = F.coalesce("exposure_id", F.lit(""))
    is_after_build = F.col("saved_at") > first_build_time(F.col("starts"), build_time)
    return (
        with_epoch_seconds(
            slots_df, starts=F.col("start_dt"), saved_at=F.col("apply_dt")
        )
        .where(F.col("saved_at").isNotNull())
        .groupBy(hour_start.alias("hour_start"), placement.alias("exposure_id"))
        .agg(
            F.count("*").alias("saved"), F.count_if(is_after_build).alias("after_build")
        )
    )


class EditCounts:
    """The persisted result of :func:`count_hourly_edits` over a stream of slots."""

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "hour_start string, exposure_id string, saved bigint, after_build bigint"
        )
        self._store = DeltaTables(spark, root, {"counts": schema}, self._settle)
        self.root = root

    @staticmethod
    def _settle(deltas: Frames) -> Frames:
        return {
            "counts": latest_per_key(
                deltas["counts"], ["hour_start", "exposure_id"], DELTA_COLUMN
            )
        }

    def read(self) -> DataFrame:
        return self._store.read()["counts"]

    def follow(self, slots_df: DataFrame, build_time: str) -> DataStreamWriter:
        """Return a writer that stores the updated totals for the hours each micro-batch affects.

        Writing totals rather than increments makes replays idempotent. There is no watermark, so
        late rows are never dropped; the state is only one row per hour and placement.
        """
        writer = create_checkpointed_writer(
            count_hourly_edits(slots_df, build_time), self.root
        ).outputMode("update")
        return writer.foreachBatch(
            lambda totals_df, _: self._store.append({"counts": totals_df})
        )
