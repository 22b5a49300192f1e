"""Device segment memberships and opt-out preferences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.ids import exact_id
from slotcast.operators.staging import materialize
from slotcast.plans.devices import build_device_profiles
from slotcast.plans.slots import collect_menus, only_live
from slotcast.sources import Tables


def with_opt_out_flag(profiles: DataFrame) -> DataFrame:
    """Add the ``refuses_all`` flag. Only an exact ``Y`` counts as an opt-out."""
    return profiles.withColumn("refuses_all", F.col("exclude_all_yn").eqNullSafe("Y"))


def get_current_devices(tables: Tables) -> DataFrame:
    """Return each device's current profile with the ``refuses_all`` flag."""
    return with_opt_out_flag(build_device_profiles(tables["stb_info"]))


def refused_menus(tables: Tables) -> Column:
    """Return the existing menus a device opted out of, sorted so identical sets compare equal."""
    return F.array_intersect(collect_menus(tables), "exclude_menu_ids")


def explode_reported_segments(devices: DataFrame) -> DataFrame:
    """Return one row per device and distinct reported ``seg_id``, including unknown segments."""
    exploded = devices.withColumn("item", F.explode(F.array_distinct("seg_ids")))
    parsed = exploded.withColumn("seg_id", exact_id(F.col("item"))).drop(
        "item", "seg_ids"
    )
    return parsed.where(F.col("seg_id").isNotNull())


def build_memberships(devices: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per device and live segment that it belongs to."""
    return only_live(explode_reported_segments(devices), tables)


def materialize_memberships(tables: Tables) -> DataFrame:
    """Materialize all ``(stb_id, seg_id)`` memberships for reuse across multiple passes."""
    return materialize(
        build_memberships(get_current_devices(tables), tables).select(
            "stb_id", "seg_id"
        )
    )


def count_segment_devices(memberships: DataFrame) -> DataFrame:
    """Return ``(seg_id, devices)`` with the device count of each non-empty segment."""
    return memberships.groupBy("seg_id").agg(F.count("*").alias("devices"))


def collect_segment_sets(memberships: DataFrame) -> DataFrame:
    """Return ``(stb_id, segments)``. Each array is sorted and no longer than the reported list."""
    return memberships.groupBy("stb_id").agg(
        F.sort_array(F.collect_list("seg_id")).alias("segments")
    )
