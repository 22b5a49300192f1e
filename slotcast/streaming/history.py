"""Build one day's segment history by joining separate streams of slots and slot-segment links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from slotcast.functions.schedule import is_active
from slotcast.operators.batches import BatchKeys
from slotcast.operators.staging import materialize, scratch_scope
from slotcast.run import Run
from slotcast.sinks.deltas import MAX_DELTAS, DeltaTables, Frames
from slotcast.streaming.feeds import create_checkpointed_writer

_SCHEMAS = {
    "slot_seg_hist": "save_date string, slot_id bigint, seg_id bigint",
    "arrived": "slot_id bigint, active boolean",
    "pending": "slot_id bigint, seg_id bigint",
}


class StreamingSegmentHistory:
    """A history table that appends each link of an active slot once both have arrived.

    A link can arrive any time before or after its slot, so a watermark cannot bound the join. State
    is instead persisted with the result: an active flag per arrived slot, and the links whose slot
    has not arrived. Micro-batches use ordinary batch joins, so Spark can split skewed slot keys.
    """

    def __init__(self, spark: SparkSession, root: str, max_deltas: int = MAX_DELTAS):
        self._store = DeltaTables(spark, root, _SCHEMAS, self._settle, max_deltas)
        self.root = root

    @staticmethod
    def _settle(deltas: Frames) -> Frames:
        pending_df = deltas["pending"].join(
            deltas["arrived"].select("slot_id"), "slot_id", "left_anti"
        )
        return {**deltas, "pending": pending_df}

    def read(self) -> DataFrame:
        return self._store.read()["slot_seg_hist"]

    def pending(self) -> DataFrame:
        """Return the links whose slot has not arrived yet."""
        return self._store.read()["pending"]

    def follow(
        self, slots_df: DataFrame, links_df: DataFrame, run: Run
    ) -> DataStreamWriter:
        """Return a writer that ingests both streams.

        If a slot reappears in a later micro-batch, its first version is kept.
        """
        active_flags_df = slots_df.select(
            "slot_id", is_active(run.day, run.clock).eqNullSafe(True).alias("active")
        )
        events_df = active_flags_df.unionByName(
            links_df, allowMissingColumns=True
        ).dropna(subset="slot_id")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self._store.has_batch(batch_id):
                with scratch_scope():
                    self._store.append(self._changes(batch_df, run), batch=batch_id)

        return create_checkpointed_writer(events_df, self.root).foreachBatch(
            process_batch
        )

    def _changes(self, batch_df: DataFrame, run: Run) -> Frames:
        batch_keys = BatchKeys(batch_df, "slot_id")
        deltas = self._store.deltas()
        seen_slots_df = batch_keys.narrow(deltas["arrived"]).selectExpr(
            "slot_id", "active AS was_active"
        )
        slots_df = materialize(
            batch_df.dropna(subset="active")
            .unionByName(seen_slots_df, allowMissingColumns=True)
            .groupBy("slot_id")
            .agg(
                F.coalesce(F.max("was_active"), F.max("active")).alias("active"),
                F.max("was_active").isNull().alias("is_new"),
            )
        )
        slots_df = batch_keys.sized(slots_df)
        new_slots_df = slots_df.where("is_new")
        links_df = (
            batch_df.where(F.col("active").isNull())
            .drop("active")
            .join(slots_df, "slot_id", "left")
        )
        resolved_links_df = batch_keys.narrow(deltas["pending"]).join(
            new_slots_df, "slot_id"
        )
        active_links_df = links_df.unionByName(
            resolved_links_df, allowMissingColumns=True
        ).where("active")
        return {
            "slot_seg_hist": active_links_df.withColumn("save_date", F.lit(run.day)),
            "arrived": new_slots_df.sortWithinPartitions("slot_id"),
            "pending": links_df.where(F.col("active").isNull()).sortWithinPartitions(
                "slot_id"
            ),
        }
