"""Reports on the schedule over time, for choosing build times and finding coverage gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.schedule import (
    DAY_END_TIME,
    DAY_START_TIME,
    span_covers_day,
    first_build_time,
    is_active,
    is_timed,
    may_be_active,
)
from slotcast.functions.times import format_time, parse_time
from slotcast.operators.groups import merge_group
from slotcast.operators.ordered import before, scan_groups
from slotcast.plans.slots import (
    get_live_segments,
    only_live,
    explode_active_days,
    join_distinct_segments,
    with_valid_periods,
    with_epoch_seconds,
    with_active_spans,
)
from slotcast.run import EXAMPLE_RUN, Run, days_between
from slotcast.sources import Source, open_tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With KLL sketches of this size, the rank error of a quantile is at most about 1 in 2,500.
QUANTILE_SKETCH_SIZE = 8_192


def history_daily_churn(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Count the slots added, retained and dropped per placement and day of the run's month."""
    first_day, last_day = run.target_month()
    days = days_between(first_day - timedelta(days=1), last_day)
    day_pairs = F.arrays_zip(F.lit(days[:-1]), F.lit(days[1:]))
    was_active, now_active = (
        span_covers_day(F.col("span"), F.col(day))
        for day in ("day_before", "save_date")
    )
    return (
        with_active_spans(open_tables(spark, source)["slot"], days, run.clock)
        .select("*", F.inline(day_pairs).alias("day_before", "save_date"))
        .where(was_active | now_active)
        .groupBy("save_date", F.coalesce("exposure_id", F.lit("")).alias("exposure_id"))
        .agg(
            F.count_if(now_active & ~was_active).alias("entered"),
            F.count_if(now_active & was_active).alias("stayed"),
            F.count_if(~now_active & was_active).alias("dropped"),
        )
    )


def schedule_calendar(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN, days: int = 28
) -> DataFrame:
    """Count each live segment's slots in each of the next ``days`` builds, including empty days."""
    tables = open_tables(spark, source)
    upcoming_days = run.coming_days(days)
    slots = with_active_spans(tables["slot"], upcoming_days, run.clock)
    links = join_distinct_segments(slots, tables, "span", "nudge_id", "exposure_id")
    daily_counts = (
        explode_active_days(links, upcoming_days, "target_day")
        .groupBy("target_day", "seg_id")
        .agg(
            F.count("*").alias("slots"),
            F.count_if(is_timed()).alias("timed_slots"),
            F.count_distinct("exposure_id").alias("placements"),
        )
    )
    calendar = get_live_segments(tables).select(
        F.explode(F.lit(upcoming_days)).alias("target_day"), "seg_id"
    )
    return calendar.join(daily_counts, ["target_day", "seg_id"], "left").fillna(0)


def slots_missed_by_builds(
    spark: SparkSession, source: Source, clock: str = EXAMPLE_RUN.clock
) -> DataFrame:
    """Find slots that the daily build at ``clock`` excludes on their first day.

    These slots were either saved after that build ran, or have ended by the build's time of day.
    """
    slots = with_valid_periods(open_tables(spark, source)["slot"])
    first_day = F.substring("start_dt", 1, 8)
    is_late = F.col("delay") > 0
    return (
        with_epoch_seconds(slots, saved=F.col("apply_dt"))
        .withColumn("delay", F.col("saved") - first_build_time(F.col("starts"), clock))
        .select(
            "slot_id",
            first_day.alias("first_day"),
            is_late.eqNullSafe(True).alias("saved_late"),
            (~is_active(first_day, clock)).alias("ends_by_noon"),
            F.when(is_late, F.col("delay")).alias("late_seconds"),
        )
        .where(F.col("saved_late") | F.col("ends_by_noon"))
    )


def build_hour_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per day and hour, the slots starting that day that a build on that hour would miss.

    A build applies its own time of day to the target day, so the later it runs, the more short
    slots it treats as expired.
    """
    build_times = F.lit([f"{hour:02d}0000" for hour in range(24)])
    is_missed = ~is_active(F.col("target_day"), F.col("clock"))
    return (
        with_valid_periods(open_tables(spark, source)["slot"])
        .withColumn("target_day", F.substring("start_dt", 1, 8))
        .select("*", F.posexplode(build_times).alias("build_hour", "clock"))
        .groupBy("target_day", "build_hour")
        .agg(
            F.count("*").alias("starting_slots"),
            F.count_if(is_missed).alias("lost_slots"),
        )
    )


def segment_coverage_gaps(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Find the intervals of the run's month, to the second, when a live segment has no message."""
    tables = open_tables(spark, source)
    days = days_between(*run.target_month())
    month_start = parse_time(F.lit(days[0] + DAY_START_TIME))
    month_end = parse_time(F.lit(days[-1] + DAY_END_TIME))
    periods = (
        with_valid_periods(tables["slot"].where(may_be_active(days[0], days[-1])))
        .join(tables["slot_seg"], "slot_id")
        .groupBy("seg_id", F.greatest("starts", month_start).alias("starts"))
        .agg(F.max("ends").alias("ends"))
        .transform(only_live, tables)
    )
    # A sentinel period just after the month closes the last gap, even for segments with no slots.
    sentinel_periods = get_live_segments(tables).select(
        "seg_id", (month_end + 1).alias("starts"), (month_end + 1).alias("ends")
    )
    running_coverage = scan_groups(
        periods.unionByName(sentinel_periods),
        keys=["seg_id"],
        order=["starts"],
        covered=before("max", F.col("ends")),
    )
    gap_start = F.coalesce(F.col("covered") + 1, month_start)
    return running_coverage.where(gap_start < F.col("starts")).select(
        "seg_id",
        format_time(gap_start).alias("gap_start"),
        format_time(F.col("starts") - 1).alias("gap_end"),
        (F.col("starts") - gap_start).alias("gap_seconds"),
    )


def channel_timed_lineup(spark: SparkSession, source: Source) -> DataFrame:
    """Number timed messages per channel and day, with the seconds since the previous message."""
    slots = open_tables(spark, source)["slot"].where(is_timed())
    timed_slots = (
        with_epoch_seconds(slots, starts=F.col("start_dt"))
        .dropna(subset=["service_id", "starts"])
        .withColumn("target_day", F.substring("start_dt", 1, 8))
        .select("slot_id", "service_id", "target_day", "start_dt", "starts")
    )
    lineup = scan_groups(
        timed_slots,
        keys=["service_id", "target_day"],
        order=["starts", "slot_id"],
        earlier=before("sum", F.lit(1)),
        previous=before("max", F.col("starts")),
    )
    return lineup.select(
        "slot_id",
        "service_id",
        "target_day",
        F.col("start_dt").alias("specific_time"),
        (F.col("earlier") + 1).alias("turn"),
        (F.col("starts") - F.col("previous")).alias("gap_seconds"),
    )


def approx_schedule_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of slot duration and lead time (save to start) per message type."""
    measures = with_valid_periods(open_tables(spark, source)["slot"]).select(
        F.coalesce("nudge_id", F.lit("")).alias("nudge_id"),
        (F.col("ends") - F.col("starts")).alias("duration"),
        (F.col("starts") - parse_time(F.col("apply_dt"))).alias("lead"),
    )
    partial_sketch = F.kll_sketch_agg_bigint("seconds", QUANTILE_SKETCH_SIZE)
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    quantiles = [
        F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        measures.unpivot("nudge_id", ["duration", "lead"], "measure", "seconds")
        .dropna(subset="seconds")
        .groupBy("nudge_id", "measure", merge_group(spark))
        .agg(F.count("*").alias("slots"), partial_sketch.alias("sketch"))
        .groupBy("nudge_id", "measure")
        .agg(F.sum("slots").alias("slots"), *quantiles)
    )
