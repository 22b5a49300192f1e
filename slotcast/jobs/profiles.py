"""Device profiles and audience counts, updated incrementally from batches of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.batches import BatchKeys
from slotcast.operators.groups import latest_per_key
from slotcast.operators.staging import materialize, scratch_scope
from slotcast.plans.audience import explode_reported_segments, with_opt_out_flag
from slotcast.plans.devices import PROFILE_SCHEMA, build_device_profiles
from slotcast.plans.slots import get_live_segments
from slotcast.sinks.deltas import DELTA_COLUMN, MAX_DELTAS, DeltaTables, Frames
from slotcast.sources import Tables


def _newest(profiles_df: DataFrame) -> DataFrame:
    return latest_per_key(profiles_df, ["stb_id"], "seq")


def _get_newer_profiles(reports_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the batch's new or updated profiles, with the stored profile as ``previous``.

    Only stored rows for devices in the batch are deduplicated, so a small batch does not shuffle
    the rest of the table.
    """
    batch_keys = BatchKeys(reports_df, "stb_id")
    affected_df = batch_keys.narrow(stored_df)
    previous_df = _newest(affected_df).select(
        "stb_id", F.struct(*stored_df.columns).alias("previous")
    )
    joined_df = build_device_profiles(reports_df).join(
        batch_keys.sized(previous_df), "stb_id", "left"
    )
    return joined_df.where(
        F.col("previous").isNull() | (F.col("seq") > F.col("previous.seq"))
    )


class ProfileTable:
    """One profile per device, with a ``writes`` column that counts its inserts and updates.

    A profile is only replaced by one with a higher ``seq``, so late, duplicate and out-of-order
    batches are safe.
    """

    def __init__(self, spark: SparkSession, root: str, max_deltas: int = MAX_DELTAS):
        schemas = {"profiles": f"{PROFILE_SCHEMA}, writes int"}
        self._store = DeltaTables(spark, root, schemas, self._settle, max_deltas)
        self.root = root

    @staticmethod
    def _settle(deltas: Frames) -> Frames:
        return {"profiles": _newest(deltas["profiles"])}

    def read(self) -> DataFrame:
        return self._store.read()["profiles"]

    def merge(self, reports_df: DataFrame) -> int:
        """Upsert a batch of reports and return the number of devices changed."""
        write_count = F.coalesce("previous.writes", F.lit(0)) + 1
        stored_df = self._store.deltas()["profiles"].select("stb_id", "seq", "writes")
        with scratch_scope():
            changed_df = _get_newer_profiles(reports_df, stored_df).withColumn(
                "writes", write_count
            )
            return self._store.append({"profiles": changed_df})["profiles"]


class AudienceCounts:
    """Device counts per segment, updated incrementally with each batch.

    Counts are committed together with the profiles they were derived from. This makes merges
    idempotent: a replayed batch contains no newer profiles, so the counts do not change.
    """

    def __init__(self, spark: SparkSession, root: str, max_deltas: int = MAX_DELTAS):
        counts_schema = "seg_id bigint, devices bigint, willing bigint"
        schemas = {"profiles": PROFILE_SCHEMA, "counts": counts_schema}
        self._store = DeltaTables(spark, root, schemas, self._settle, max_deltas)
        self.root = root

    @staticmethod
    def _total(adjustments_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("devices", "willing")]
        totals_df = adjustments_df.groupBy("seg_id").agg(*sums)
        return totals_df.where((F.col("devices") != 0) | (F.col("willing") != 0))

    @classmethod
    def _settle(cls, deltas: Frames) -> Frames:
        return {
            "profiles": _newest(deltas["profiles"]),
            "counts": cls._total(deltas["counts"]),
        }

    def read(self, tables: Tables) -> DataFrame:
        """Return the counts for live segments that have at least one device.

        Counts are stored for every segment id that devices report, so a segment that goes live
        later needs no backfill.
        """
        return self._store.read()["counts"].join(
            get_live_segments(tables), "seg_id", "left_semi"
        )

    def merge(self, reports_df: DataFrame) -> None:
        """Increment the counts of each changed device's new segments and decrement its old ones."""
        with scratch_scope():
            changed_df = materialize(
                _get_newer_profiles(
                    reports_df, self._store.deltas()["profiles"].drop(DELTA_COLUMN)
                )
            )
            increments_df = changed_df.drop("previous").withColumn("devices", F.lit(1))
            decrements_df = changed_df.select("previous.*", F.lit(-1).alias("devices"))
            adjustments_df = explode_reported_segments(
                with_opt_out_flag(increments_df.unionByName(decrements_df))
            )
            opted_in_delta = F.when(F.col("refuses_all"), 0).otherwise(F.col("devices"))
            counts_df = self._total(
                adjustments_df.withColumn("willing", opted_in_delta)
            )
            self._store.append({"profiles": changed_df, "counts": counts_df})
