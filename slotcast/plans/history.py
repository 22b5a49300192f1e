"""Daily snapshots of the active slots and their links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.operators.staging import materialize
from slotcast.plans.slots import only_live, explode_active_days, with_active_spans
from slotcast.sources import SCHEMAS, Tables

# Maps each history table to its source table.
HISTORY_TABLES = {
    "slot_hist": "slot",
    "slot_seg_hist": "slot_seg",
    "slot_stb_model_hist": "slot_stb_model",
}


def build_history_snapshot(
    tables: Tables, history_table: str, days: Sequence[str], clock: str
) -> DataFrame:
    """Build one history table's rows for all ``days`` in a single pass over its source.

    History records what was scheduled, not what was sent: rows are copied unchanged, duplicate
    links are preserved, and segments need not be live.
    """
    source_table = HISTORY_TABLES[history_table]
    df = with_active_spans(tables["slot"], days, clock)
    if source_table != "slot":
        df = tables[source_table].join(df.select("slot_id", "span"), "slot_id")
    return explode_active_days(df, days, "save_date").select(
        "save_date", *SCHEMAS[source_table].names
    )


def reconstruct_segment_counts(history: Tables, tables: Tables) -> DataFrame:
    """Derive slot, model and policy row counts from history, per snapshot day and live segment.

    Uses the current segment and model tables, since history does not snapshot them.
    """
    slot_day_keys = ["save_date", "slot_id"]
    # Models come from a small lookup table, so the set collected per slot stays small.
    targets = (
        history["slot_hist"]
        .join(history["slot_stb_model_hist"], slot_day_keys, "left")
        .join(tables["stb_model"], "stb_type", "left")
        .groupBy(*slot_day_keys)
        .agg(
            F.count("*").alias("targets"),
            F.sort_array(F.collect_set("model")).alias("models"),
        )
    )
    model_set_counts = (
        history["slot_seg_hist"]
        .groupBy(*slot_day_keys, "seg_id")
        .agg(F.count("*").alias("links"))
        .join(materialize(targets), slot_day_keys)
        .groupBy("save_date", "seg_id", "models")
        .agg(
            F.count("*").alias("slots"),
            F.sum(F.col("links") * F.col("targets")).alias("rows"),
        )
    )
    is_first_position = F.coalesce("position", F.lit(0)) == 0
    return (
        model_set_counts.select(
            "*", F.posexplode_outer("models").alias("position", "model")
        )
        .groupBy("save_date", "seg_id")
        .agg(
            F.sum(F.when(is_first_position, F.col("slots"))).alias("slots"),
            F.count_distinct("model").alias("models"),
            F.sum(F.when(is_first_position, F.col("rows"))).alias("row_count"),
        )
        .transform(only_live, tables)
        .select("save_date", "seg_id", "slots", "models", "row_count")
    )
