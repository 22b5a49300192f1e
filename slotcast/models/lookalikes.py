"""Recommend additional segments for a device based on similar devices.

Devices are assigned to peer groups by their rarest segment, which is their most informative
feature. A segment's score is the fraction of peers that belong to it, smoothed by its share of all
memberships. Training is one count per peer group and segment, so it is linear in the memberships.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.models.holdout import is_held_out
from slotcast.operators.ordered import before, group_total, scan_groups
from slotcast.operators.sizing import bounded_tasks
from slotcast.operators.staging import materialize
from slotcast.plans.audience import (
    get_current_devices,
    build_memberships,
    count_segment_devices,
)
from slotcast.sources import Source, Tables, open_tables

PAGE_SIZE = 16


def segment_lookalikes(
    spark: SparkSession, source: Source, suggestions: int = 5
) -> DataFrame:
    """Return the top ``suggestions`` new segments per device, using a leave-one-out holdout.

    The hit rate on the hidden segments of held-out devices measures model quality. Use
    :func:`suggest_segments` directly to train on all memberships.
    """
    tables = open_tables(spark, source)
    with bounded_tasks(tables["stb_info"]) as materialize_result:
        return materialize_result(
            suggest_segments(get_training_memberships(tables), suggestions)
        )


def get_training_memberships(tables: Tables) -> DataFrame:
    """Return all memberships except one, chosen by ``seq``, per held-out device with several."""
    devices = (
        build_memberships(get_current_devices(tables), tables)
        .groupBy("stb_id", "seq")
        .agg(F.sort_array(F.collect_list("seg_id")).alias("segments"))
    )
    num_segments = F.size("segments")
    holdout_index = F.when(
        is_held_out() & (num_segments > 1), F.pmod("seq", num_segments)
    )
    memberships = devices.select(
        "stb_id",
        holdout_index.alias("hidden"),
        F.posexplode("segments").alias("position", "seg_id"),
    )
    return memberships.where(~F.col("position").eqNullSafe(F.col("hidden"))).select(
        "stb_id", "seg_id"
    )


def suggest_segments(memberships: DataFrame, suggestions: int) -> DataFrame:
    """Return ``(stb_id, suggestion_no, seg_id, score)`` for each device's top new segments.

    A device with ``n`` segments only needs the top ``n + suggestions`` entries of its peer group's
    ranking, with the global ranking as a fallback if that is too short. Only those pages are joined.
    """
    memberships = materialize(memberships)
    segment_sizes = materialize(count_segment_devices(memberships))
    devices = materialize(
        memberships.join(segment_sizes, "seg_id")
        .groupBy("stb_id")
        .agg(
            F.min_by("seg_id", F.struct("devices", "seg_id")).alias("peer_group"),
            F.collect_list("seg_id").alias("segments"),
        )
    )
    pages = materialize(_build_ranking_pages(devices, segment_sizes))
    peer_groups = pages.where(F.col("page") == 0).select(
        "peer_group", "peers", "places"
    )

    search_depth = F.size("segments") + suggestions
    device_pages = devices.join(peer_groups, "peer_group").withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.floor((search_depth - 1) / PAGE_SIZE)))
    )
    peer_candidates = device_pages.join(
        pages.select("peer_group", "page", "entries"), ["peer_group", "page"]
    )
    global_candidates = device_pages.where(F.col("places") < search_depth).join(
        pages.where(F.col("peer_group").isNull()).select("page", "entries"), "page"
    )
    new_entries = F.filter(
        "entries", lambda entry: ~F.array_contains("segments", entry["seg_id"])
    )
    rank_window = Window.partitionBy("stb_id").orderBy(F.desc("score"), "seg_id")
    return (
        peer_candidates.unionByName(global_candidates)
        .select(
            "stb_id", "peers", F.slice(new_entries, 1, suggestions).alias("entries")
        )
        .repartition("stb_id")
        .select("stb_id", "peers", F.inline("entries"))
        .groupBy("stb_id", "seg_id")
        .agg(F.max(F.col("weight") / (F.col("peers") + 1)).alias("score"))
        .select(
            "stb_id",
            F.row_number().over(rank_window).alias("suggestion_no"),
            "seg_id",
            "score",
        )
        .where(F.col("suggestion_no") <= suggestions)
    )


def _build_ranking_pages(devices: DataFrame, segment_sizes: DataFrame) -> DataFrame:
    """Rank and paginate each peer group's segments. The null group holds the global ranking."""
    total_memberships = segment_sizes.agg(F.sum("devices")).scalar()
    shares = segment_sizes.select(
        "seg_id", (F.col("devices") / total_memberships).alias("share")
    )
    peer_counts = (
        devices.select("peer_group", F.explode("segments").alias("seg_id"))
        .groupBy("peer_group", "seg_id")
        .agg(F.count("*").alias("votes"))
        .join(shares, "seg_id")
        .unionByName(shares.withColumn("votes", F.lit(0)), allowMissingColumns=True)
    )
    weight = F.col("votes") + F.col("share")
    ranked = scan_groups(
        peer_counts.withColumns({"weight": weight, "descending": -weight}),
        keys=["peer_group"],
        order=["descending", "seg_id"],
        place=before("sum", F.lit(1)),
        places=group_total("sum", F.lit(1)),
        # Every peer belongs to the segment that defines the group, so the max is the group size.
        peers=group_total("max", F.col("votes")),
    )
    page = F.floor(F.col("place") / PAGE_SIZE).alias("page")
    entries = F.sort_array(F.collect_list(F.struct("place", "seg_id", "weight"))).alias(
        "entries"
    )
    return ranked.groupBy("peer_group", "peers", "places", page).agg(entries)
