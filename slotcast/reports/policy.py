"""Reports on a run's policy and its intermediate steps, so editors can trace a row's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.payloads import json_type
from slotcast.functions.schedule import (
    is_active_at_midnight,
    starts_on_day,
    timed_on_day,
)
from slotcast.plans.documents import with_decoded_payloads
from slotcast.plans.lookups import (
    RULE_COLUMNS,
    raise_on_error,
    with_display_rules,
    with_text,
)
from slotcast.plans.policy import POLICY_TABLES, build_policy
from slotcast.plans.slots import (
    group_links,
    join_live_segments,
    join_models,
    select_active,
)
from slotcast.run import EXAMPLE_RUN, Run
from slotcast.sources import Source, Tables, open_tables


def policy_rows(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Return the policy: one row per active slot, live segment link, device group and model."""
    return build_policy(open_tables(spark, source, POLICY_TABLES), run)


def active_slots(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Return the run's active slots, with flags showing which scheduling rules each one matches."""
    rule_flags = {
        "at_midnight": is_active_at_midnight(run.day),
        "starts_on_day": starts_on_day(run.day, run.clock),
        "timed_on_day": timed_on_day(run.day),
    }
    slots = select_active(open_tables(spark, source)["slot"], run)
    return slots.withColumns(rule_flags).select(
        "slot_id", "start_dt", "end_dt", *rule_flags
    )


def live_slot_segments(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Return every link from an active slot to a live segment, with the segment's label."""
    tables = open_tables(spark, source)
    slot_segments = join_live_segments(select_active(tables["slot"], run), tables)
    return slot_segments.select("slot_id", "seg_id", "seg")


def slot_device_models(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Return the device models each active slot targets. The all-models flag is a pass-through."""
    tables = open_tables(spark, source)
    slots = select_active(tables["slot"], run)
    slot_models = join_models(slots.join(group_links(slots, tables), "slot_id"), tables)
    return slot_models.select("slot_id", "all_stb_mdl_yn", "stb_group", "stb_model")


def _get_slots_with_text(tables: Tables) -> DataFrame:
    return raise_on_error(with_text(tables["slot"], tables), "text_fault", ["slot_id"])


def render_slot_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return each slot's text with colors applied, and its origin (template or manual)."""
    origin = F.when(F.col("text_id").isNull(), "manual").otherwise("template")
    slots = _get_slots_with_text(open_tables(spark, source))
    return slots.select("slot_id", origin.alias("origin"), "txt")


def slot_display_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return the display timings that each slot inherits from its placement."""
    tables = open_tables(spark, source)
    slots = raise_on_error(
        with_display_rules(tables["slot"], tables), "rule_fault", ["slot_id"]
    )
    return slots.select("slot_id", "exposure_id", *RULE_COLUMNS)


def decode_slot_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Return each slot's decoded text, and whether the slot would fail a build once active."""
    decoded = with_decoded_payloads(_get_slots_with_text(open_tables(spark, source)))
    ext_type = json_type(F.col("ext_value"))
    return decoded.select(
        "slot_id",
        "status",
        F.col("txt_items").alias("txt"),
        F.when(F.col("ext_value").isNotNull(), ext_type).alias("ext_kind"),
    )
