"""Build the daily policy: the messages to show to each segment and device model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.schedule import specific_time
from slotcast.functions.text import image_url
from slotcast.operators.salting import SaltedProduct
from slotcast.plans.lookups import raise_on_error, with_display_rules, with_text
from slotcast.plans.slots import join_live_segments, join_models, select_active
from slotcast.run import Run
from slotcast.session import concurrently
from slotcast.sources import SCHEMAS, Tables

POLICY_TABLES = tuple(table for table in SCHEMAS if table != "stb_info")

# The policy schema, in the column order that consumers expect.
POLICY_COLUMNS = {
    "slot_id": "bigint",
    "seg_id": "bigint",
    "seg": "string",
    "stb_group": "string",
    "slot_idx": "int",
    "start_dt": "string",
    "end_dt": "string",
    "all_stb_mdl_yn": "string",
    "exposure_id": "string",
    "nudge_id": "string",
    "suggest_id": "bigint",
    "img_type": "string",
    "set_slot_cnt": "int",
    "text_id": "bigint",
    "txt": "string",
    "ext_info": "string",
    "specific_once_yn": "string",
    "specific_time": "string",
    "specific_service_id": "string",
    "img_url": "string",
    "menu_id": "string",
    "floating_yn": "string",
    "nudge_type": "string",
    "type": "string",
    "stb_model": "string",
    "ui_type": "string",
    "nudge_date": "string",
    "log_time": "string",
    "stb_ver": "string",
    "zapping_policy": "string",
    "display_epg_policy": "int",
    "display_breaktime_policy": "string",
    "display_specific_policy": "int",
    "display_general_policy": "string",
}
# Columns that identify a row's target. The rest form the message, which depends only on the slot.
TARGET_COLUMNS = ("seg_id", "seg", "stb_group", "stb_model")
MESSAGE_COLUMNS = tuple(name for name in POLICY_COLUMNS if name not in TARGET_COLUMNS)

EMPTY_EXT_INFO = "[]"

_POLICY_COLUMN_RENAMES = {
    "icon_id": "img_type",
    "once_yn": "specific_once_yn",
    "service_id": "specific_service_id",
    "btn_type": "ui_type",
    "ext_info": "slot_ext_info",
}


def slot_messages(tables: Tables, run: Run) -> DataFrame:
    """Return one row per active slot with its source columns, message and ``lookup_fault``.

    All slot-level lookups and rendering happen here, before the fan-out.
    """
    slots = with_display_rules(
        with_text(select_active(tables["slot"], run), tables), tables
    )
    derived_columns = {
        "ext_info": F.coalesce("slot_ext_info", F.lit(EMPTY_EXT_INFO)),
        "specific_time": specific_time(),
        "img_url": image_url(F.col("file_saved_name")),
        "nudge_date": F.lit(run.nudge_date),
        "log_time": F.lit(run.log_time),
        "stb_ver": F.lit(run.stb_ver),
        "lookup_fault": F.coalesce("text_fault", "rule_fault"),
    }
    return (
        slots.join(tables["exposure"], "exposure_id", "left")
        .join(tables["nudge"], "nudge_id", "left")
        .join(tables["suggest"], "suggest_id", "left")
        .withColumnsRenamed(_POLICY_COLUMN_RENAMES)
        .withColumns(derived_columns)
    )


def slot_addresses(tables: Tables, run: Run) -> SaltedProduct:
    """Return the live segments and models of the active slots, scanning each link table once.

    These joins carry no message text, and the first join drops the links of inactive slots.
    """
    active_ids = select_active(tables["slot"], run).select("slot_id")
    groups = active_ids.join(
        tables["slot_stb_model"].withColumnRenamed("stb_type", "stb_group"), "slot_id"
    )
    return SaltedProduct(
        join_live_segments(active_ids, tables), join_models(groups, tables), "slot_id"
    )


def check_lookups(df: DataFrame) -> DataFrame:
    """Fail on an ambiguous lookup, but only for messages that were joined to a target."""
    return raise_on_error(df, "lookup_fault", ["slot_id", *TARGET_COLUMNS])


def build_policy(tables: Tables, run: Run) -> DataFrame:
    """Build the run's policy rows without deduplicating, decoding or sorting them."""
    spark = tables["slot"].sparkSession
    builders = (slot_addresses, slot_messages)
    targets, messages = concurrently(spark, lambda build: build(tables, run), builders)
    return check_lookups(targets.join(messages)).select(*POLICY_COLUMNS)
