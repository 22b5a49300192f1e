"""Serialise policy rows to the JSON documents served to devices."""

from __future__ import annotations

from collections.abc import Mapping
from operator import call
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.payloads import decode_json, decode_text
from slotcast.operators.staging import materialize
from slotcast.plans.policy import (
    TARGET_COLUMNS,
    MESSAGE_COLUMNS,
    EMPTY_EXT_INFO,
    POLICY_COLUMNS,
    check_lookups,
    slot_addresses,
    slot_messages,
)
from slotcast.run import Run
from slotcast.session import concurrently
from slotcast.sources import Tables

OK = "ok"
BAD_EXT_INFO = "bad_ext_info"
BAD_TXT = "bad_txt"

# The two menus that have menu-specific display fields.
GUIDE_MENU, BREAK_MENU = "menu001", "menu009"

# Fields that change between runs even when the source data does not.
RUN_TIMESTAMP_FIELDS = ("@timestamp", "nudge_date", "log_time")

# Rejected rows hold the full policy row, the reason, and the fields an editor needs for a fix.
REJECTED_COLUMNS = {
    **POLICY_COLUMNS,
    "reason": "string",
    "apply_user_id": "string",
    "manual_text": "string",
    "slot_ext_info": "string",
}
REJECTED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REJECTED_COLUMNS.items()
)

# ext_info is appended to the document as raw text, so no parser has to handle it or can alter it.
_EXT_INFO_PREFIX = ',"ext_info":'


class RenderedPolicy(NamedTuple):
    """A run's policy rows, split into JSON documents and rejected rows."""

    documents: DataFrame
    rejected: DataFrame


def with_decoded_payloads(slots: DataFrame) -> DataFrame:
    """Decode ``txt`` and ``ext_info`` into ``txt_items`` and ``ext_value``, and add ``status``.

    Only manual text needs parsing. Templates use ``halves`` directly if both parts are non-null.
    """
    template_parts = F.col("halves")
    has_both_parts = template_parts[0].isNotNull() & template_parts[1].isNotNull()
    items = F.when(template_parts.isNull(), decode_text(F.col("txt"))).when(
        has_both_parts, template_parts
    )
    decoded_columns = {
        "txt_items": items,
        "ext_value": decode_json(F.coalesce("ext_info", F.lit(EMPTY_EXT_INFO))),
    }
    status = (
        F.when(F.col("ext_value").isNull(), BAD_EXT_INFO)
        .when(F.col("txt_items").isNull(), BAD_TXT)
        .otherwise(OK)
    )
    return slots.withColumns(decoded_columns).withColumn("status", status)


def null_to_empty_string(column_name: str) -> Column:
    """Replace null with ``""``, as devices expect. Numbers are cast to variant to allow both."""
    data_type = "string" if POLICY_COLUMNS[column_name] == "string" else "variant"
    return F.expr(
        f"coalesce(CAST({column_name} AS {data_type}), CAST('' AS {data_type}))"
    )


def prune_by_menu(fields: Mapping[str, Column]) -> dict[str, Column]:
    """Null out the display fields that the slot's menu does not use, so the JSON omits them."""
    is_guide_menu = F.col("menu_id").eqNullSafe(GUIDE_MENU)
    is_break_menu = F.col("menu_id").eqNullSafe(BREAK_MENU)
    conditions = {
        "display_epg_policy": is_guide_menu,
        "display_breaktime_policy": is_break_menu,
        "display_specific_policy": is_break_menu,
        "display_general_policy": ~is_guide_menu & ~is_break_menu,
    }
    return {
        **fields,
        **{name: F.when(cond, fields[name]) for name, cond in conditions.items()},
    }


def _to_json_object(fields: Mapping[str, Column]) -> Column:
    struct_col = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(struct_col, {"ignoreNullFields": "true"})


def _build_message_fields(run: Run) -> dict[str, Column]:
    fields = {
        name: null_to_empty_string(name)
        for name in MESSAGE_COLUMNS
        if name != "ext_info"
    }
    fields["txt"] = F.col("txt_items")
    fields["@timestamp"] = F.lit(run.time.isoformat())
    fields["polling_time"] = F.lit(run.polling_time)
    return prune_by_menu(fields)


def _render_slots(tables: Tables, run: Run) -> DataFrame:
    """Render active slots to ``message`` (JSON minus the opening brace), or ``broken`` if invalid."""
    decoded = with_decoded_payloads(slot_messages(tables, run))
    is_valid = F.col("status") == OK
    json_body = F.btrim(_to_json_object(_build_message_fields(run)), F.lit("{}"))
    ext_info = F.when(F.col("ext_value") == "null", '""').otherwise(F.col("ext_value"))
    message = F.concat(json_body, F.lit(_EXT_INFO_PREFIX), ext_info, F.lit("}"))
    rejected_fields = F.struct(
        *(name for name in REJECTED_COLUMNS if name not in TARGET_COLUMNS)
    )
    return decoded.withColumn("reason", F.col("status")).select(
        "slot_id",
        "lookup_fault",
        F.when(is_valid, message).alias("message"),
        F.when(~is_valid, rejected_fields).alias("broken"),
    )


def render_policy(tables: Tables, run: Run) -> RenderedPolicy:
    """Split the run's policy into rendered documents and rows that cannot be decoded.

    Payloads are decoded and serialised once per slot. The fan-out then only prepends the four
    target fields to that JSON fragment.
    """
    tasks = (
        lambda: materialize(_render_slots(tables, run)),
        lambda: slot_addresses(tables, run),
    )
    slots, targets = concurrently(tables["slot"].sparkSession, call, tasks)
    # Use a sort-merge join: long texts compress so well that Spark would wrongly broadcast them.
    slots = slots.hint("merge")
    valid_slots = slots.where(F.col("message").isNotNull()).drop("broken")
    # Unlike a null check, a comparison lets Spark prefilter the targets by these few slots.
    invalid_slots = slots.where(F.col("broken.reason") != OK).select(
        "lookup_fault", "broken.*"
    )

    target_json = _to_json_object(
        {name: null_to_empty_string(name) for name in TARGET_COLUMNS}
    )
    document = F.concat(F.btrim(target_json, F.lit("}")), F.lit(","), "message")
    return RenderedPolicy(
        documents=check_lookups(targets.join(valid_slots)).select(
            document.alias("document")
        ),
        rejected=check_lookups(targets.join(invalid_slots)).select(*REJECTED_COLUMNS),
    )


def summarize_rejected_slots(rejected: DataFrame) -> DataFrame:
    """Return one row per rejected slot with the reason, row count, editor and input values."""
    input_cols = ["apply_user_id", "text_id", "manual_text", "slot_ext_info"]
    slots = rejected.groupBy("slot_id", "reason", *input_cols).agg(
        F.count("*").alias("lost_rows")
    )
    summary = slots.select("slot_id", "reason", "lost_rows", *input_cols)
    return summary.withColumnRenamed("slot_ext_info", "ext_info")


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return slots with ``added``, ``removed`` or ``changed`` documents, ignoring run timestamps.

    Each slot's documents are reduced to a count and a checksum before the shuffle.
    """
    content = F.map_filter("fields", lambda key, _: ~key.isin(*RUN_TIMESTAMP_FIELDS))
    ext_info = F.substr("document", F.instr("document", _EXT_INFO_PREFIX))
    checksum = F.xxhash64(F.sort_array(F.map_entries(content)), ext_info).cast(
        "decimal(20)"
    )
    change_type = (
        F.when(F.col("documents_before") == 0, "added")
        .when(F.col("documents_after") == 0, "removed")
        .when(F.col("imbalance") != 0, "changed")
    )
    return (
        before.withColumn("is_new", F.lit(False))
        .unionByName(after.withColumn("is_new", F.lit(True)))
        .withColumn("fields", F.from_json(nullify_ext_info(), "map<string, string>"))
        .groupBy(F.col("fields.slot_id").cast("bigint").alias("slot_id"))
        .agg(
            F.count_if(~F.col("is_new")).alias("documents_before"),
            F.count_if("is_new").alias("documents_after"),
            F.sum(F.when(F.col("is_new"), checksum).otherwise(-checksum)).alias(
                "imbalance"
            ),
        )
        .select(
            "slot_id",
            change_type.alias("change"),
            "documents_before",
            "documents_after",
        )
        .where(F.col("change").isNotNull())
    )


def nullify_ext_info() -> Column:
    """Return ``document`` with ``ext_info`` set to null, as it may exceed JSON parser limits."""
    document = F.col("document")
    prefix = _EXT_INFO_PREFIX
    nullified = F.concat(
        F.substring_index(document, prefix, 1), F.lit(prefix + "null}")
    )
    return F.when(document.contains(prefix), nullified).otherwise(document)


def with_document_fields(documents: DataFrame, schema: str) -> DataFrame:
    """Parse stored documents and add the fields in the DDL ``schema`` as columns."""
    parsed = documents.withColumn("fields", F.from_json(nullify_ext_info(), schema))
    return parsed.select(*documents.columns, "fields.*")
