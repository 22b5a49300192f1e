"""Single-valued lookups: the configured colours and the display timings of a placement.

No matching row gives null. Several matching rows are an error, but only once a result uses them,
because placements nobody schedules may well be ambiguous. Lookups therefore only mark the slot, in
``text_fault`` or ``rule_fault``, and :func:`fail_on_fault` raises for the rows that are kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.text import manual_text, render_template_parts
from slotcast.sources import Tables

# Names of the two colours in the settings table.
BASE_COLOR = "base_color"
ACCENT_COLOR = "acc_color"


@dataclass(frozen=True)
class DisplayRule:
    """The timing row that a placement's rule reads, and the numbers it takes from it."""

    exposure_id: str
    nudge_id: str
    numbers: tuple[str, ...]


# The placements with rules of their own. The slot's message kind plays no part in choosing a row.
PLACEMENT_RULES = {
    "zapping_policy": DisplayRule("2", "2", ("try_cnt", "time_cnt")),
    "display_epg_policy": DisplayRule("2", "2", ("show_time",)),
    "display_breaktime_policy": DisplayRule("1", "1", ("show_time", "roll_time")),
    "display_specific_policy": DisplayRule("1", "14", ("show_time",)),
}
# Every other placement has this rule, read from its only timing row.
GENERAL_RULE = "display_general_policy"
GENERAL_NUMBERS = ("show_time", "roll_time")

RULE_COLUMNS = (*PLACEMENT_RULES, GENERAL_RULE)


def _get_color_settings(settings: DataFrame) -> Column:
    def setting(name: str) -> Column:
        return F.max(F.when(F.col("name") == name, F.col("value")))

    matches = [F.count_if(F.col("name") == name) for name in (BASE_COLOR, ACCENT_COLOR)]
    colors = F.struct(
        setting(BASE_COLOR).alias("base"),
        setting(ACCENT_COLOR).alias("accent"),
        (F.greatest(*matches) > 1).alias("ambiguous"),
    )
    return settings.agg(colors).scalar()


def with_text(slots: DataFrame, tables: Tables) -> DataFrame:
    """Add ``txt``, the coloured wording, the ``halves`` of its template, and ``text_fault``.

    A slot that names a template never falls back on its manual text, even if the template is gone.
    """
    base = F.col("colors.base")
    accent = F.col("colors.accent")
    halves = render_template_parts(
        F.col("front_text"), F.col("back_text"), base, accent
    )
    wording = F.coalesce(
        F.to_json("halves"), manual_text(F.col("manual_text"), base, accent)
    )
    fault = F.when(
        F.col("colors.ambiguous"), "system_setting has several rows for one colour"
    )
    # Slots with manual text go by their own id, or a shuffle would send them all to one task.
    matches = (F.coalesce("text_id", "slot_id") == F.col("template")) & F.col(
        "text_id"
    ).isNotNull()
    return (
        slots.join(
            tables["nudge_text"].withColumnRenamed("text_id", "template"),
            matches,
            "left",
        )
        .withColumn("colors", _get_color_settings(tables["system_setting"]))
        .withColumn("halves", F.when(F.col("text_id").isNotNull(), halves))
        .withColumns({"txt": wording, "text_fault": fault})
        .drop("colors", "template", "front_text", "back_text")
    )


def _join_with_commas(numbers: tuple[str, ...]) -> Column:
    return reduce(
        lambda left, right: F.concat(left, F.lit(","), right), map(F.col, numbers)
    )


def with_display_rules(slots: DataFrame, tables: Tables) -> DataFrame:
    """Add the five display rules and ``rule_fault``. This never multiplies rows."""
    exposure_id = F.col("exposure_id")
    nudge_id = F.col("nudge_id")
    rules = {
        name: (
            (exposure_id == rule.exposure_id) & (nudge_id == rule.nudge_id),
            rule.numbers,
        )
        for name, rule in PLACEMENT_RULES.items()
    }
    with_own_rules = sorted({rule.exposure_id for rule in PLACEMENT_RULES.values()})
    rules[GENERAL_RULE] = (~exposure_id.isin(with_own_rules), GENERAL_NUMBERS)

    values = [
        F.max(F.when(is_its_row, _join_with_commas(numbers))).alias(name)
        for name, (is_its_row, numbers) in rules.items()
    ]
    most_matches = F.greatest(
        *(F.count_if(is_its_row) for is_its_row, _ in rules.values())
    )
    message = F.concat(
        F.lit("exposure_slot_attr has several rows for placement "), exposure_id
    )
    fault = F.when(most_matches > 1, message).alias("rule_fault")
    per_placement = (
        tables["exposure_slot_attr"].groupBy("exposure_id").agg(*values, fault)
    )
    return slots.join(per_placement, "exposure_id", "left")


def raise_on_error(rows: DataFrame, fault: str, identity: list[str]) -> DataFrame:
    """Fail the job at the first row with a ``fault``, naming it by its ``identity`` columns.

    The check cannot move below the joins that supply those columns, so rows which the joins drop
    never trigger it.
    """
    row = F.to_json(F.struct(*identity))
    message = F.concat(
        F.lit("ambiguous lookup: "), F.col(fault), F.lit(", used by "), row
    )
    return rows.where(F.assert_true(F.col(fault).isNull(), message).isNull()).drop(
        fault
    )
