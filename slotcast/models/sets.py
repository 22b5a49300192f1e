"""Helpers for training on distinct segment sets, with model parameters keyed by segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.operators.staging import materialize


def materialize_distinct_sets(devices: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate devices by ``segments`` array, assign a ``set_id`` and materialize the result."""
    segment_sets = devices.groupBy("segments").agg(*aggregates)
    return materialize(
        segment_sets.withColumn("set_id", F.monotonically_increasing_id())
    )


def aggregate_segment_parameters(
    segment_sets: DataFrame, parameters: DataFrame, aggregate: Column
) -> DataFrame:
    """Add a column that aggregates the parameters of each set's segments."""
    return (
        segment_sets.withColumn("seg_id", F.explode_outer("segments"))
        .join(parameters, "seg_id", "left")
        .groupBy(*segment_sets.drop("segments").columns)
        .agg(F.sort_array(F.collect_list("seg_id")).alias("segments"), aggregate)
    )


def explode_with_total_row(segment_sets: DataFrame) -> DataFrame:
    """Explode each set into one row per ``seg_id``, plus a null-id row for grand totals."""
    return segment_sets.withColumn(
        "seg_id", F.explode(F.concat("segments", F.array(F.lit(None))))
    )
