"""Data quality checks for source errors that silently drop, blank or duplicate messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.functions.schedule import is_timed
from slotcast.functions.times import parse_time
from slotcast.operators.groups import merge_group, compute_set_digests, union_all
from slotcast.operators.json_paths import extract_json_paths
from slotcast.operators.staging import frees_scratch, materialize
from slotcast.plans.audience import get_current_devices
from slotcast.plans.slots import is_live
from slotcast.sources import SCHEMAS, Source, open_tables

# (child table, key column, parent table). The key column has the same name in both tables.
FOREIGN_KEYS = (
    ("slot", "text_id", "nudge_text"),
    ("slot", "exposure_id", "exposure"),
    ("slot", "nudge_id", "nudge"),
    ("slot", "suggest_id", "suggest"),
    ("slot_seg", "slot_id", "slot"),
    ("slot_seg", "seg_id", "seg"),
    ("slot_stb_model", "slot_id", "slot"),
    ("slot_stb_model", "stb_type", "stb_model"),
)

# Join keys known to be skewed toward a single value.
HOT_KEY_COLUMNS = (("stb_info", "stb_id"), ("slot_seg", "seg_id"), ("slot", "text_id"))

# Ignored when detecting duplicates: the id and audit columns are not part of a slot's content.
_METADATA_COLUMNS = ("slot_id", "apply_user_id", "apply_dt")


def schedule_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Check for malformed or implausible schedules, returning one row per slot and failed check."""
    start_dt, end_dt, starts, ends = map(
        F.col, ("start_dt", "end_dt", "starts", "ends")
    )
    checks = {
        "missing_start": start_dt.isNull(),
        "bad_start": start_dt.isNotNull() & starts.isNull(),
        "bad_end": end_dt.isNotNull() & ends.isNull(),
        "ends_before_start": ends < starts,
        "instant_only": starts.isNotNull() & end_dt.isNull() & ~is_timed(),
    }
    problem = F.explode(
        F.array(*(F.when(is_invalid, name) for name, is_invalid in checks.items()))
    )
    return (
        open_tables(spark, source)["slot"]
        .withColumns({"starts": parse_time(start_dt), "ends": parse_time(end_dt)})
        .select(
            "slot_id", problem.alias("problem"), "start_dt", "end_dt", "apply_user_id"
        )
        .where(F.col("problem").isNotNull())
    )


def reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check referential integrity by counting the null and dangling rows of each foreign key."""
    table_names = {
        name
        for table, _, parent_table in FOREIGN_KEYS
        for name in (table, parent_table)
    }
    tables = open_tables(spark, source, table_names)

    def audit_foreign_key(table: str, column: str, parent_table: str) -> DataFrame:
        child_keys = tables[table].select(column, F.lit(True).alias("is_use"))
        parent_keys = tables[parent_table].select(column, F.lit(False).alias("is_use"))
        # Aggregating the union avoids a join, and map-side aggregation collapses hot keys.
        key_counts = (
            child_keys.unionByName(parent_keys)
            .groupBy(column)
            .agg(F.count_if("is_use").alias("uses"), F.every("is_use").alias("unknown"))
        )
        is_dangling = F.col(column).isNotNull() & F.col("unknown")
        totals = key_counts.agg(
            F.lit(f"{table}.{column}").alias("relation"),
            F.sum("uses").alias("row_count"),
            F.sum(F.when(F.col(column).isNull(), F.col("uses"))).alias("null_rows"),
            F.sum(F.when(is_dangling, F.col("uses"))).alias("dangling_rows"),
            F.count_if(is_dangling).alias("dangling_values"),
        )
        return totals.fillna(0)

    return union_all(audit_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of every table with row, null, empty-string and exact distinct counts.

    Also reports the number of whitespace-padded values (which fail to match in joins), the maximum
    length, and the most frequent value with its row count (which reveals hot keys).
    """
    tables = open_tables(spark, source, SCHEMAS)

    def unpivot_table(table: str) -> DataFrame:
        column_names = SCHEMAS[table].names
        string_casts = [f"CAST({name} AS STRING) AS {name}" for name in column_names]
        # A zero-weight row of nulls keeps the columns of an empty table in the result.
        placeholder = spark.range(1).selectExpr("0 AS weight")
        return (
            tables[table]
            .selectExpr(*string_casts, "1 AS weight")
            .unionByName(placeholder, allowMissingColumns=True)
            .unpivot(
                [F.lit(table).alias("table_name"), "weight"],
                column_names,
                "column_name",
                "value",
            )
        )

    value, row_count = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(
            value.isNotNull(), F.struct((-row_count).alias("order"), value, row_count)
        )
    )
    return (
        union_all(map(unpivot_table, SCHEMAS))
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("weight").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", row_count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.sum(F.when(value.rlike(r"\A\s|\s\z"), row_count).otherwise(0)).alias(
                "padded_count"
            ),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["rows"].alias("top_count"),
        )
    )


@frees_scratch
def ext_info_field_types(spark: SparkSession, source: Source) -> DataFrame:
    """List the JSON fields in the slots' ``ext_info`` and flag those with mixed types.

    An index with no explicit mapping infers a field's type from the first value it receives and
    rejects values of other types.
    """
    slots = open_tables(spark, source)["slot"].where(F.col("ext_info").isNotNull())
    fields = (
        extract_json_paths(slots, "slot_id", F.col("ext_info"))
        .groupBy("path", "json_type")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("slot_id").alias("slots"),
        )
    )
    type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("path")
    )
    return fields.withColumn("mixed", type_count > 1)


@frees_scratch
def duplicate_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Find slots with identical schedule, content and targets, and the one to keep in each group.

    Slots are compared by digest to avoid shuffling their full text and link sets.
    """
    tables = open_tables(spark, source)
    content = F.struct(*tables["slot"].drop(*_METADATA_COLUMNS).columns)
    content_hashes = tables["slot"].select(
        "slot_id", F.sha2(F.to_json(content), 256).alias("signature")
    )
    # Few slots have duplicate content, and only those need their links compared.
    candidates = materialize(
        _filter_duplicate_signatures(content_hashes).select("slot_id", "signature")
    )

    def hash_targets(table: str, column: str) -> DataFrame:
        links = (
            tables[table].dropna().join(candidates, "slot_id", "left_semi").distinct()
        )
        digests = compute_set_digests(links, "slot_id", F.col(column))
        return digests.selectExpr("slot_id", f"digest AS {column}_set")

    signature = F.to_json(F.struct("signature", "seg_id_set", "stb_type_set"))
    slot_signatures = (
        candidates.join(hash_targets("slot_seg", "seg_id"), "slot_id", "left")
        .join(hash_targets("slot_stb_model", "stb_type"), "slot_id", "left")
        .select("slot_id", signature.alias("signature"))
    )
    return _filter_duplicate_signatures(slot_signatures).select(
        "slot_id", "keeper_id", "copies"
    )


def _filter_duplicate_signatures(slots: DataFrame) -> DataFrame:
    slots = materialize(slots)
    groups = slots.groupBy("signature").agg(
        F.min("slot_id").alias("keeper_id"), F.count("*").alias("copies")
    )
    return slots.join(materialize(groups.where(F.col("copies") > 1)), "signature")


def stale_device_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Find segment ids that devices still report but no policy can match, with the reason."""
    tables = open_tables(spark, source)
    reported_segments = (
        get_current_devices(tables)
        .select(F.explode(F.array_distinct("seg_ids")).alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("devices"))
    )
    reason = (
        F.when(F.col("del_yn") == "Y", "deleted")
        .when(F.col("seg_id").isNotNull(), "disabled")
        .when(F.col("item").rlike(r"\A[1-9][0-9]*\z"), "unknown")
        .otherwise("malformed")
    )
    return (
        reported_segments.join(
            tables["seg"], F.col("item") == F.col("seg_id").cast("string"), "left"
        )
        .where(~is_live().eqNullSafe(True))
        .select("item", reason.alias("reason"), "devices")
    )


def approx_heavy_hitters(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find device ids, segments and templates making up at least ``share`` of their column's rows.

    Each column is scanned once with frequent-items sketches, without shuffling its values. Sketches
    are merged per group of tasks, and the groups' top-k counts are summed. The error is under 10%
    of ``share``, so a cutoff 25% below ``share`` gives no false negatives.
    """
    tables = open_tables(spark, source)
    cutoff = 0.75 * share
    top_k_expr = f"approx_top_k(item, {int(20 / share)}, {int(100 / share)})"

    def estimate_top_k(table: str, column: str) -> DataFrame:
        return (
            tables[table]
            .select(F.col(column).cast("string").alias("item"))
            .dropna()
            .groupBy(merge_group(spark))
            .agg(F.expr(top_k_expr).alias("top"), F.count("*").alias("rows"))
            .withColumn("source_column", F.lit(f"{table}.{column}"))
        )

    partial_top_k = materialize(
        union_all(estimate_top_k(table, column) for table, column in HOT_KEY_COLUMNS)
    )
    return (
        partial_top_k.select("source_column", F.inline("top"))
        .groupBy("source_column", "item")
        .agg(F.sum("count").alias("row_estimate"))
        .join(
            partial_top_k.groupBy("source_column").agg(
                F.sum("rows").alias("total_rows")
            ),
            "source_column",
        )
        .where(F.col("row_estimate") >= F.col("total_rows") * cutoff)
    )
