"""Filter slots by schedule and join them to their target segments and device models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.schedule import (
    active_span,
    span_covers_day,
    effective_end,
    is_active,
    may_be_active,
)
from slotcast.functions.text import segment_label
from slotcast.functions.times import parse_time
from slotcast.operators.batches import BatchKeys
from slotcast.operators.staging import materialize_all
from slotcast.run import Run
from slotcast.sources import Tables, overlay


def select_active(slots: DataFrame, run: Run) -> DataFrame:
    """Return the slots that are active for the run."""
    return slots.where(may_be_active(run.day, run.day) & is_active(run.day, run.clock))


def with_active_spans(slots: DataFrame, days: Sequence[str], clock: str) -> DataFrame:
    """Filter to slots that may be active on any of ``days`` and add their active ``span``."""
    return slots.where(may_be_active(min(days), max(days))).withColumn(
        "span", active_span(clock)
    )


def explode_active_days(
    rows: DataFrame, days: Sequence[str], day_col: str
) -> DataFrame:
    """Explode each row to one per day of ``days`` in its ``span``, with the day in ``day_col``.

    Apply this after joins so that they process each slot once, however long it runs.
    """
    exploded = rows.withColumn(day_col, F.explode(F.lit(list(days))))
    return exploded.where(span_covers_day(F.col("span"), F.col(day_col)))


def with_epoch_seconds(slots: DataFrame, **time_cols: Column) -> DataFrame:
    """Add each of ``time_cols`` parsed to epoch seconds, or null for invalid timestamps."""
    # A single-row generator stops Spark from inlining the parsing into every downstream filter.
    parsed = F.struct(
        *(parse_time(column).alias(name) for name, column in time_cols.items())
    )
    return slots.select("*", F.inline(F.array(parsed)))


def with_valid_periods(slots: DataFrame) -> DataFrame:
    """Filter to valid schedules and add inclusive ``starts`` and ``ends`` in epoch seconds."""
    periods = with_epoch_seconds(slots, starts=F.col("start_dt"), ends=effective_end())
    return periods.where(F.col("starts") <= F.col("ends"))


def slot_position_sort_key() -> Column:
    """Return ``slot_idx`` as a sort key that orders nulls last."""
    return F.coalesce(F.col("slot_idx").cast("bigint"), F.lit(2**31))


def is_live() -> Column:
    """Check that a segment is in use and not deleted. Both flags must match exactly."""
    return (F.col("del_yn") == "N") & (F.col("use_yn") == "Y")


def get_live_segments(tables: Tables) -> DataFrame:
    """Return the id and label, ``(seg_id, seg)``, of each segment that can be targeted."""
    label = segment_label(F.col("seg_id"), F.col("seg_name"))
    return tables["seg"].where(is_live()).select("seg_id", label.alias("seg"))


def filter_tables_by_slots(tables: Tables, slot_ids: DataFrame) -> Tables:
    """Filter the slot tables to a batch and materialise them, so other rows are read only once."""
    batch_keys = BatchKeys(slot_ids, "slot_id")
    table_names = ("slot", "slot_seg", "slot_stb_model")
    filtered_dfs = materialize_all(
        *(batch_keys.narrow(tables[name]) for name in table_names)
    )
    return overlay(tables, **dict(zip(table_names, filtered_dfs)))


def only_live(rows: DataFrame, tables: Tables) -> DataFrame:
    """Filter to rows whose ``seg_id`` is live. Apply this after aggregating where possible."""
    return rows.join(get_live_segments(tables).select("seg_id"), "seg_id")


def join_distinct_segments(
    slots: DataFrame, tables: Tables, *columns: str
) -> DataFrame:
    """Return ``slot_id``, the slot's ``columns`` and ``seg_id``, with links deduplicated."""
    return (
        slots.select("slot_id", *columns).join(tables["slot_seg"], "slot_id").distinct()
    )


def join_distinct_live_segments(
    slots: DataFrame, tables: Tables, *columns: str
) -> DataFrame:
    return only_live(join_distinct_segments(slots, tables, *columns), tables)


def join_live_segments(slots: DataFrame, tables: Tables) -> DataFrame:
    """Join slots to live segments, adding ``seg_id`` and ``seg``. Duplicate links are preserved."""
    return slots.join(tables["slot_seg"], "slot_id").join(
        get_live_segments(tables), "seg_id"
    )


def group_links(slots: DataFrame, tables: Tables) -> DataFrame:
    """Return all ``(slot_id, stb_group)`` links, plus a null group for any unlinked ``slots``.

    An inner join with the result is equivalent to a left outer join with the links, but lets Spark
    split skewed partitions when one slot holds a large share of the links.
    """
    slot_ids = slots.select("slot_id")
    links = tables["slot_stb_model"].withColumnRenamed("stb_type", "stb_group")
    linked_ids = (
        links.join(slot_ids, "slot_id", "left_semi").select("slot_id").distinct()
    )
    unlinked_ids = slot_ids.join(linked_ids, "slot_id", "left_anti")
    return links.unionByName(unlinked_ids, allowMissingColumns=True)


def join_models(rows: DataFrame, tables: Tables) -> DataFrame:
    """Left join each row to the models of its group. ``stb_model`` is null if there are none."""
    models = tables["stb_model"].selectExpr(
        "stb_type AS stb_group", "model AS stb_model"
    )
    return rows.join(models, "stb_group", "left")


def join_targets(slots: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per combination of a slot's live segment links and group links."""
    return join_live_segments(slots, tables).join(group_links(slots, tables), "slot_id")


def fan_out(slots: DataFrame, tables: Tables) -> DataFrame:
    """Expand slots to the policy grain: slot x live segment link x device group x model."""
    return join_models(join_targets(slots, tables), tables)


def with_menu(slots: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``menu_id`` of the slot's placement, or null."""
    return slots.join(
        tables["exposure"].select("exposure_id", "menu_id"), "exposure_id", "left"
    )


def collect_menus(tables: Tables) -> Column:
    """Collect all menu ids into one array. The placement table is a small, bounded lookup."""
    return tables["exposure"].agg(F.sort_array(F.collect_set("menu_id"))).scalar()
