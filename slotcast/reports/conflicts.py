"""Reports on slots that are scheduled for the same screen position at the same time.

All reports use a sweep line over the slots' periods instead of a pairwise self-join, so the cost
stays linear when thousands of slots are booked on one position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.times import format_time
from slotcast.operators.components import connected_components
from slotcast.operators.groups import with_group_totals
from slotcast.operators.ordered import before, scan_groups
from slotcast.operators.staging import frees_scratch, materialize
from slotcast.plans.slots import join_distinct_live_segments, with_valid_periods
from slotcast.sources import Source, Tables, open_tables

PLACEMENT_KEYS = ["seg_id", "exposure_id"]
POSITION_KEYS = [*PLACEMENT_KEYS, "slot_idx"]


def _get_slot_bookings(tables: Tables, key_columns: list[str]) -> DataFrame:
    """Return each slot's period per live segment, dropping rows with a null in ``key_columns``."""
    slots = with_valid_periods(tables["slot"])
    bookings = join_distinct_live_segments(
        slots, tables, "exposure_id", "slot_idx", "starts", "ends"
    )
    return bookings.select(*key_columns, "slot_id", "starts", "ends").dropna(
        subset=key_columns
    )


def slot_position_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per slot and segment, the other slots that overlap it in time at the same position.

    The count is the number of other slots that start at or before the slot's end, minus the number
    that end before its start.
    """
    events = _get_slot_bookings(open_tables(spark, source), POSITION_KEYS).selectExpr(
        *POSITION_KEYS, "slot_id", "stack(2, starts, 0, ends, 1) AS (at, is_end)"
    )
    running_counts = scan_groups(
        events,
        keys=POSITION_KEYS,
        order=["at", "is_end", "slot_id"],
        started=before("sum", 1 - F.col("is_end")),
        ended=before("sum", F.col("is_end")),
    )
    contribution = F.when(F.col("is_end") == 1, F.col("started") - 1).otherwise(
        -F.col("ended")
    )
    conflict_counts = running_counts.groupBy("slot_id", *POSITION_KEYS).agg(
        F.sum(contribution).alias("rivals")
    )
    return conflict_counts.where(F.col("rivals") > 0)


def placement_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak concurrent slot count per segment and placement, and when it first occurs."""
    load_deltas = (
        _get_slot_bookings(open_tables(spark, source), PLACEMENT_KEYS)
        .selectExpr(*PLACEMENT_KEYS, "stack(2, starts, 1, ends + 1, -1) AS (at, step)")
        .groupBy(*PLACEMENT_KEYS, "at")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") == 1).alias("started"),
        )
    )
    running_totals = scan_groups(
        load_deltas, PLACEMENT_KEYS, ["at"], running=before("sum", F.col("change"))
    )
    load = F.col("running") + F.col("change")
    return running_totals.groupBy(*PLACEMENT_KEYS).agg(
        F.sum("started").alias("slots"),
        F.max(load).alias("peak"),
        format_time(F.max_by("at", F.struct(load, -F.col("at")))).alias("peak_at"),
    )


@frees_scratch
def slot_conflict_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group conflicting slots into connected components, across segments.

    At each position, overlapping periods form contiguous intervals. Linking every slot only to the
    earlier conflicting slot that ends last gives the same components as linking all conflicts.
    """
    tables = open_tables(spark, source)
    latest_ending_slot = before("max", F.struct("ends", "slot_id"))
    conflict_edges = (
        scan_groups(
            _get_slot_bookings(tables, POSITION_KEYS),
            POSITION_KEYS,
            ["starts", "slot_id"],
            holder=latest_ending_slot,
        )
        .where(F.col("holder.ends") >= F.col("starts"))
        .selectExpr("slot_id AS a", "holder.slot_id AS b")
    )
    periods = with_valid_periods(tables["slot"]).select("slot_id", "starts", "ends")
    slot_components = (
        connected_components(conflict_edges)
        .toDF("slot_id", "component")
        .join(periods, "slot_id")
    )
    return with_group_totals(
        materialize(slot_components),
        ["component"],
        F.min("slot_id").alias("group_id"),
        F.count("*").alias("group_size"),
        format_time(F.min("starts")).alias("group_start"),
        format_time(F.max("ends")).alias("group_end"),
    ).drop("component", "starts", "ends")
