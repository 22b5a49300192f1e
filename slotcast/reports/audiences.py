"""Reports on the size and composition of the audience segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.ids import exact_id, split_ids
from slotcast.operators.ordered import after, before, assign_chunks, scan_chunks
from slotcast.operators.staging import frees_scratch, materialize
from slotcast.plans.audience import (
    get_current_devices,
    explode_reported_segments,
    build_memberships,
    refused_menus,
    collect_segment_sets,
    with_opt_out_flag,
)
from slotcast.plans.slots import (
    collect_menus,
    get_live_segments,
    only_live,
    join_distinct_live_segments,
    select_active,
)
from slotcast.run import EXAMPLE_RUN, Run
from slotcast.sources import Source, open_tables


def segment_audiences(spark: SparkSession, source: Source) -> DataFrame:
    """Return each live segment's device count, opted-in device count and share of all devices."""
    tables = open_tables(spark, source)
    # Append null to every device's segment list, so the same pass also yields the device total.
    items = F.explode(F.array_distinct(F.concat("seg_ids", F.array(F.lit(None)))))
    counts = materialize(
        get_current_devices(tables)
        .withColumn("item", items)
        .groupBy("item")
        .agg(
            F.count("*").alias("devices"),
            F.count_if(~F.col("refuses_all")).alias("willing"),
        )
    )
    total_devices = counts.where(F.col("item").isNull()).select("devices").scalar()
    segment_sizes = counts.select(
        exact_id(F.col("item")).alias("seg_id"), "devices", "willing"
    )
    audiences = get_live_segments(tables).join(segment_sizes.dropna(), "seg_id", "left")
    return audiences.withColumn("share", F.col("devices") / total_devices).fillna(0)


def menu_opt_outs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the opt-out count and rate per segment and menu."""
    tables = open_tables(spark, source)
    # Pre-aggregate devices with identical opt-outs before exploding by menu.
    opt_out_counts = (
        explode_reported_segments(
            get_current_devices(tables).withColumn("refused", refused_menus(tables))
        )
        .groupBy("seg_id", "refuses_all", "refused")
        .count()
        .transform(only_live, tables)
    )
    is_opted_out = F.col("refuses_all") | F.array_contains("refused", F.col("menu_id"))
    return (
        opt_out_counts.withColumn("menus", collect_menus(tables))
        .withColumn("menu_id", F.explode("menus"))
        .groupBy("seg_id", "menu_id")
        .agg(
            F.sum("count").alias("devices"),
            F.sum(F.when(is_opted_out, F.col("count")).otherwise(0)).alias("refusing"),
        )
        .withColumn("refusal_rate", F.col("refusing") / F.col("devices"))
    )


def segment_retirement_impact(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Count each live segment's active slots and devices, and those with no other live segment."""
    tables = open_tables(spark, source)
    links = join_distinct_live_segments(select_active(tables["slot"], run), tables)
    memberships = build_memberships(get_current_devices(tables), tables)
    return (
        get_live_segments(tables)
        .select("seg_id")
        .join(_count_segment_dependents(links, "slot_id", "slots"), "seg_id", "left")
        .join(
            _count_segment_dependents(memberships, "stb_id", "devices"),
            "seg_id",
            "left",
        )
        .fillna(0)
    )


def _count_segment_dependents(
    links: DataFrame, key_col: str, count_col: str
) -> DataFrame:
    """Count the ``key_col`` values linked to each segment, in total and exclusively."""
    total_counts = links.groupBy("seg_id").agg(F.count("*").alias(count_col))
    exclusive_counts = (
        links.groupBy(key_col)
        .agg(F.count("*").alias("segments"), F.min("seg_id").alias("seg_id"))
        .where(F.col("segments") == 1)
        .groupBy("seg_id")
        .agg(F.count("*").alias(f"sole_{count_col}"))
    )
    return total_counts.join(exclusive_counts, "seg_id", "left")


@frees_scratch
def segment_cover_plan(
    spark: SparkSession, source: Source, picks: int = 10
) -> DataFrame:
    """Greedily select up to ``picks`` segments, each adding the most uncovered opted-in devices.

    Devices are pre-aggregated by segment set, so each round is one aggregation over uncovered sets.
    """
    tables = open_tables(spark, source)
    opted_in = materialize(
        get_current_devices(tables)
        .where(~F.col("refuses_all"))
        .select("stb_id", "seg_ids")
    )
    total = opted_in.count()
    uncovered = materialize(
        collect_segment_sets(build_memberships(opted_in, tables))
        .groupBy("segments")
        .count()
    )

    plan, covered = [], 0
    for round_no in range(1, picks + 1):
        best = (
            uncovered.select(F.explode("segments").alias("seg_id"), "count")
            .groupBy("seg_id")
            .agg(F.sum("count").alias("gain"))
            .orderBy(F.desc("gain"), "seg_id")
            .first()
        )
        if best is None:
            break
        covered += best.gain
        plan.append((round_no, best.seg_id, best.gain, covered, covered / total))
        uncovered = uncovered.where(~F.array_contains("segments", best.seg_id))
    return spark.createDataFrame(
        plan,
        "round_no int, seg_id bigint, new_devices bigint, covered bigint, covered_share double",
    )


def _parse_id_set(column: str) -> Column:
    return F.sort_array(F.array_distinct(F.array_remove(split_ids(F.col(column)), "")))


def device_profile_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each device's profile history, with each version's ``seq`` range and changes."""
    reports = open_tables(spark, source)["stb_info"].where(F.col("stb_id").isNotNull())
    profile = F.struct(
        _parse_id_set("seg_ids").alias("segments"),
        _parse_id_set("exclude_menu_ids").alias("menus"),
        "refuses_all",
    )
    key_cols, order_cols = ["stb_id"], ["seq"]
    profiles = with_opt_out_flag(reports.distinct()).select(
        "stb_id", "seq", profile.alias("profile")
    )
    previous = before("max", F.struct("seq", "profile"))
    with_previous = scan_chunks(
        assign_chunks(profiles, key_cols, order_cols),
        key_cols,
        order_cols,
        previous=previous,
    )

    segments = F.col("profile.segments")
    previous_segments = F.coalesce("previous.profile.segments", F.array())
    metrics = {
        "segments_added": F.size(F.array_except(segments, previous_segments)),
        "segments_removed": F.size(F.array_except(previous_segments, segments)),
        "refused_menus": F.size("profile.menus"),
        "refuses_all": F.col("profile.refuses_all"),
    }
    changes = (
        with_previous.where(~F.col("profile").eqNullSafe(F.col("previous.profile")))
        .withColumns(metrics)
        .drop("profile", "previous")
    )
    versions = scan_chunks(
        changes, key_cols, order_cols, to_seq=after("min", F.col("seq"))
    )
    return versions.select("stb_id", F.col("seq").alias("from_seq"), "to_seq", *metrics)
