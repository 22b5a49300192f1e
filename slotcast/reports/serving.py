"""Reports for serving a policy: row volume, slot order, required images and daily changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.schedule import DAY_END_TIME, is_active, may_be_active
from slotcast.functions.text import image_url
from slotcast.operators.ordered import before, group_total, scan_groups
from slotcast.operators.sizing import bounded_tasks
from slotcast.plans.slots import (
    fan_out,
    group_links,
    join_models,
    join_targets,
    get_live_segments,
    slot_position_sort_key,
    select_active,
    with_menu,
)
from slotcast.run import EXAMPLE_RUN, Run
from slotcast.sources import Source, Tables, open_tables


def _coalesce_to_empty(name: str) -> Column:
    return F.coalesce(name, F.lit("")).alias(name)


def policy_day_diff(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Return the rows added to and removed from the run's policy relative to the previous day.

    A slot that is active on both days has the same rows on both, so only slots whose active status
    changes are fanned out.
    """
    tables = open_tables(spark, source)
    previous_day = run.shifted(days=-1).day
    target_day = run.day
    was_active = is_active(previous_day, run.clock)
    will_be_active = is_active(target_day, run.clock)
    changed_slots = (
        tables["slot"]
        .where(may_be_active(previous_day, target_day) & (was_active != will_be_active))
        .select(
            "slot_id",
            F.when(will_be_active, "added").otherwise("removed").alias("change"),
        )
    )
    return (
        fan_out(changed_slots, tables)
        .groupBy(
            "slot_id",
            "seg_id",
            _coalesce_to_empty("stb_group"),
            _coalesce_to_empty("stb_model"),
            "change",
        )
        .agg(F.count("*").alias("copies"))
    )


def policy_serving_lists(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Return the policy as numbered slot lists, one per segment, device model and menu."""
    tables = open_tables(spark, source)
    entries = with_menu(
        fan_out(select_active(tables["slot"], run), tables), tables
    ).select(
        "seg_id",
        _coalesce_to_empty("stb_model"),
        _coalesce_to_empty("menu_id"),
        "slot_id",
        slot_position_sort_key().alias("place"),
    )
    numbered = scan_groups(
        entries.distinct(),
        keys=["seg_id", "stb_model", "menu_id"],
        order=["place", "slot_id"],
        list_position=before("sum", F.lit(1)),
        list_size=group_total("sum", F.lit(1)),
    )
    return numbered.withColumn("list_position", F.col("list_position") + 1).drop(
        "place"
    )


def policy_fanout(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Count each active slot's total and duplicate policy rows, with the reason if it has none.

    A slot's rows are the cross product of its segments and device targets, so the counts are
    multiplied without generating the rows.
    """
    tables = open_tables(spark, source)
    with bounded_tasks(
        tables["slot_seg"], tables["slot_stb_model"]
    ) as materialize_result:
        return materialize_result(_compute_fanout_counts(tables, run))


def _compute_fanout_counts(tables: Tables, run: Run) -> DataFrame:
    # Force a sort-merge join: Spark underestimates the ids' size and would broadcast too much data.
    slots = select_active(tables["slot"], run).select("slot_id").hint("merge")
    live_segments = get_live_segments(tables).select(
        "seg_id", F.lit(True).alias("live")
    )
    segment_counts = (
        tables["slot_seg"]
        .join(slots, "slot_id", "left_semi")
        .groupBy("slot_id", "seg_id")
        .count()
        .join(live_segments, "seg_id", "left")
        .groupBy("slot_id")
        .agg(
            F.sum("count").alias("segment_links"),
            F.sum(F.when(F.col("live"), F.col("count"))).alias("live_links"),
            F.count("live").alias("distinct_segments"),
        )
    )
    target_counts = (
        join_models(slots.join(group_links(slots, tables), "slot_id"), tables)
        .groupBy("slot_id", "stb_group", "stb_model")
        .count()
        .groupBy("slot_id")
        .agg(F.sum("count").alias("targets"), F.count("*").alias("distinct_targets"))
    )
    row_count = F.col("live_links") * F.col("targets")
    distinct_rows = F.col("distinct_segments") * F.col("distinct_targets")
    outcome = (
        F.when(F.col("segment_links") == 0, "no_segment")
        .when(F.col("live_links") == 0, "no_live_segment")
        .otherwise("selected")
    )
    return (
        target_counts.join(segment_counts, "slot_id", "left")
        .fillna(0)
        .select(
            "slot_id",
            "segment_links",
            "live_links",
            row_count.alias("row_count"),
            (row_count - distinct_rows).alias("redundant_rows"),
            outcome.alias("outcome"),
        )
    )


def policy_volume_cube(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Count policy rows, slots and segments in a cube over menu, message type and device group.

    ``rolled_up`` is the grouping id, with a bit set for each aggregated dimension. It distinguishes
    a subtotal's null from a null in the data.
    """
    tables = open_tables(spark, source)
    dimensions = ["menu_id", "nudge_type", "stb_group"]
    # Model is not a dimension, so weight each group by its model count instead of joining each one.
    model_counts = (
        tables["stb_model"].groupBy("stb_type").count().toDF("stb_group", "models")
    )
    weighted_targets = (
        with_menu(join_targets(select_active(tables["slot"], run), tables), tables)
        .join(tables["nudge"], "nudge_id", "left")
        .join(model_counts, "stb_group", "left")
    )
    cube = weighted_targets.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum(F.coalesce("models", F.lit(1))).alias("row_count"),
        F.count_distinct("slot_id").alias("slots"),
        F.count_distinct("seg_id").alias("segments"),
    )
    return cube.select("rolled_up", *dimensions, "row_count", "slots", "segments")


def image_manifest(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Classify each image as required for the run, needed later, or unused and safe to remove."""
    slots = open_tables(spark, source)["slot"].where(
        F.col("file_saved_name").isNotNull()
    )
    images = slots.groupBy(image_url(F.col("file_saved_name")).alias("img_url")).agg(
        F.count("*").alias("slots"),
        F.count_if(is_active(run.day, run.clock)).alias("active_slots"),
        F.count_if(F.col("start_dt") > run.day + DAY_END_TIME).alias("later_slots"),
    )
    state = (
        F.when(F.col("active_slots") > 0, "serve")
        .when(F.col("later_slots") > 0, "upcoming")
        .otherwise("unused")
    )
    return images.withColumn("state", state)
