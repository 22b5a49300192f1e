"""Reach estimates from HyperLogLog sketches, which can be merged without rescanning device data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.groups import compute_set_digests
from slotcast.operators.staging import frees_scratch, materialize, materialize_all
from slotcast.plans.audience import (
    get_current_devices,
    explode_reported_segments,
    refused_menus,
)
from slotcast.plans.slots import (
    only_live,
    explode_active_days,
    join_distinct_live_segments,
    join_distinct_segments,
    with_menu,
    with_active_spans,
)
from slotcast.run import EXAMPLE_RUN, Run
from slotcast.session import get_shuffle_partitions
from slotcast.sources import Source, Tables, open_tables

# 2^14 registers: at most 16 kB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Caps the broadcast at 8 MB. All other sketches are shuffled.
MAX_BROADCAST_SKETCHES = 500
MAX_COLLECTED_SEGMENTS = 1_000
DAYS_PER_WEEK = 7
WEEK_TOTAL_LABEL = "week"


def _device_sketch() -> Column:
    # Hash the ids first: sketches ignore the empty string, which is a valid device id.
    return F.hll_sketch_agg(F.xxhash64("stb_id"), HLL_LG_CONFIG_K).alias("sketch")


def _get_reachable_devices(tables: Tables) -> DataFrame:
    return get_current_devices(tables).where(~F.col("refuses_all"))


def build_audience_sketches(tables: Tables) -> DataFrame:
    """Build a reusable ``(seg_id, sketch)`` row per live segment, excluding opted-out devices."""
    sketches = (
        explode_reported_segments(_get_reachable_devices(tables))
        .groupBy("seg_id")
        .agg(_device_sketch())
    )
    return only_live(sketches, tables)


def estimate_reach(links: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimate ``(slot_id, segments, reach)`` from sketches and distinct ``(slot_id, seg_id)`` links.

    Each distinct set of segments is estimated once, so equal sets get equal estimates.
    """
    set_digests = materialize(compute_set_digests(links, "slot_id", F.col("seg_id")))
    distinct_sets = materialize(
        set_digests.groupBy("digest", "size").agg(F.min("slot_id").alias("slot_id"))
    )
    # Copies of a few large, frequently linked sketches would dominate the shuffle. Broadcast those
    # instead, and join them only after each set's other sketches have been co-located.
    hot_sketches = materialize(
        sketches.join(links.groupBy("seg_id").count(), "seg_id")
        .orderBy(F.desc(F.col("count") * F.length("sketch")))
        .limit(MAX_BROADCAST_SKETCHES)
        .selectExpr("seg_id", "sketch AS popular_sketch")
    )
    other_sketches = sketches.join(F.broadcast(hot_sketches), "seg_id", "left_anti")

    def estimate_set_reach(set_sketches: DataFrame) -> DataFrame:
        reach = F.hll_sketch_estimate(
            F.hll_union_agg(F.coalesce("sketch", "popular_sketch"))
        )
        all_sketches = set_sketches.join(F.broadcast(hot_sketches), "seg_id", "left")
        return all_sketches.groupBy("digest").agg(reach.alias("reach"))

    set_sketches = links.join(distinct_sets, "slot_id").join(
        other_sketches, "seg_id", "left"
    )
    # Oversized sets are merged map-side instead of being repartitioned into a single task.
    is_oversized = F.col("size") > MAX_COLLECTED_SEGMENTS
    repartitioned = set_sketches.where(~is_oversized).repartition(
        get_shuffle_partitions(links.sparkSession), "digest"
    )
    estimates = materialize(
        estimate_set_reach(repartitioned).unionByName(
            estimate_set_reach(set_sketches.where(is_oversized))
        )
    )
    return set_digests.join(estimates, "digest").selectExpr(
        "slot_id", "size AS segments", "reach"
    )


@frees_scratch
def approx_slot_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return the live segment count and estimated device reach of every slot, past or planned."""
    tables = open_tables(spark, source)
    links = join_distinct_live_segments(tables["slot"], tables)
    estimates = estimate_reach(*materialize_all(links, build_audience_sketches(tables)))
    return tables["slot"].select("slot_id").join(estimates, "slot_id", "left").fillna(0)


def approx_daily_reach(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Estimate each menu's device reach for each of the next seven days and for the whole week."""
    tables = open_tables(spark, source)
    days = run.coming_days(DAYS_PER_WEEK)
    span_labels = [*days, WEEK_TOTAL_LABEL]
    slots = with_menu(with_active_spans(tables["slot"], days, run.clock), tables)
    # Pre-aggregate both sides of the join: slots to the spans in which a menu serves a segment, and
    # devices to one sketch per segment and set of opted-out menus.
    served_spans = (
        explode_active_days(
            join_distinct_segments(slots, tables, "menu_id", "span"), days, "day"
        )
        .select(
            "seg_id",
            "menu_id",
            F.explode(F.array("day", F.lit(WEEK_TOTAL_LABEL))).alias("span"),
        )
        .distinct()
        .transform(only_live, tables)
    )
    audience_sketches = (
        explode_reported_segments(
            _get_reachable_devices(tables).withColumn("refused", refused_menus(tables))
        )
        .groupBy("seg_id", "refused")
        .agg(_device_sketch())
    )
    served_spans, audience_sketches = materialize_all(served_spans, audience_sketches)
    reach = (
        audience_sketches.join(served_spans, "seg_id")
        .where(~F.array_contains("refused", F.col("menu_id")))
        .groupBy("menu_id", "span")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"))
    )
    menus = tables["exposure"].select("menu_id").dropna().distinct()
    menu_spans = menus.withColumn("span", F.explode(F.lit(span_labels)))
    return menu_spans.join(reach, ["menu_id", "span"], "left").fillna(0)
