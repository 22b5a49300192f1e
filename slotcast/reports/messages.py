"""Reports on messages that pass validation and are published but will not display as intended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.schedule import is_active
from slotcast.functions.text import ANY_TOKEN
from slotcast.plans.documents import prune_by_menu
from slotcast.plans.lookups import (
    PLACEMENT_RULES,
    RULE_COLUMNS,
    raise_on_error,
    with_display_rules,
    with_text,
)
from slotcast.plans.slots import group_links, join_models, select_active, with_menu
from slotcast.run import EXAMPLE_RUN, Run
from slotcast.sources import Source, open_tables


def unresolved_color_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Find color tokens that remain in a slot's rendered text and would be shown on screen.

    Rendering replaces only two tokens, only on an exact match, and never inside a template. Every
    remaining delimiter is reported, including unclosed ones.
    """
    tables = open_tables(spark, source)
    slots = raise_on_error(with_text(tables["slot"], tables), "text_fault", ["slot_id"])
    return (
        slots.withColumn(
            "token", F.explode(F.regexp_extract_all("txt", F.lit(ANY_TOKEN), 0))
        )
        .groupBy("slot_id", "token", "text_id", "apply_user_id")
        .agg(F.count("*").alias("occurrences"))
    )


def display_rule_gaps(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Find placements whose display timings do not reach the documents, with affected slot counts.

    Timings depend on the placement, while a document's keys depend on the menu, and nothing keeps
    the two in sync. As a result, a key can be published ``blank`` or a timing can be ``dropped``.
    An ``ambiguous`` timing fails the first build that uses it. The zapping key is present in every
    document, but only one placement is expected to populate it.
    """
    tables = open_tables(spark, source)
    placements = (
        tables["slot"]
        .groupBy("exposure_id")
        .agg(
            F.count("*").alias("slots"),
            F.count_if(is_active(run.day, run.clock)).alias("active_slots"),
        )
    )
    expected_rules = prune_by_menu(dict.fromkeys(RULE_COLUMNS, F.lit(True)))
    is_zapping_placement = (
        F.col("exposure_id") == PLACEMENT_RULES["zapping_policy"].exposure_id
    )
    expected_rules["zapping_policy"] = F.when(is_zapping_placement, True)
    problem_columns = [
        F.when(is_expected.isNull() & F.col(name).isNotNull(), "dropped")
        .when(is_expected & F.col("rule_fault").isNotNull(), "ambiguous")
        .when(is_expected & F.col(name).isNull(), "blank")
        .alias(name)
        for name, is_expected in expected_rules.items()
    ]
    id_columns = ["exposure_id", "menu_id", "slots", "active_slots"]
    return (
        with_display_rules(with_menu(placements, tables), tables)
        .unpivot(id_columns, problem_columns, "rule", "problem")
        .where(F.col("problem").isNotNull())
    )


def all_models_shortfall(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Find active slots flagged for all device models, and the models their links do not cover.

    The flag is only passed through to devices; the group links determine which devices get a slot.
    """
    tables = open_tables(spark, source)
    slots = select_active(tables["slot"], run).where(F.col("all_stb_mdl_yn") == "Y")
    # Models come from a small lookup table, which bounds the size of both collected sets.
    all_models = tables["stb_model"].agg(F.sort_array(F.collect_set("model"))).scalar()
    return (
        join_models(slots.join(group_links(slots, tables), "slot_id"), tables)
        .groupBy("slot_id", "apply_user_id")
        .agg(F.collect_set("stb_model").alias("linked"))
        .select(
            "slot_id",
            "apply_user_id",
            F.size("linked").alias("linked_models"),
            F.array_except(all_models, "linked").alias("missed_models"),
        )
        .where(F.size("missed_models") > 0)
    )
