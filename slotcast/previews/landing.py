"""Dry runs of landing the source, with metrics for reconciling the copy against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.jobs.landing import extract_devices, land_snapshot
from slotcast.operators.staging import scratch_folder
from slotcast.reports.quality import column_profile
from slotcast.sources import Source


def source_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Land all twelve tables, and profile every column of the copy."""
    profile = column_profile(spark, land_snapshot(spark, source, scratch_folder(spark)))
    count_cols = ("row_count", "null_count", "empty_count", "distinct_count")
    return profile.select("table_name", "column_name", *count_cols)


def device_range_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the device reports by key range, and return counts and ``seq`` bounds per range."""
    reports = extract_devices(spark, source, f"{scratch_folder(spark)}/extract")
    return reports.groupBy("range_no").agg(
        F.count("*").alias("row_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count_distinct("stb_id").alias("devices"),
    )
