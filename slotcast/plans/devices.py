"""Device profiles built from the latest report of each device, normalised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.ids import split_ids
from slotcast.operators.groups import latest_per_key
from slotcast.run import Run

PROFILE_SCHEMA = (
    "stb_id string, seq bigint, seg_ids array<string>, exclude_menu_ids array<string>, "
    "exclude_all_yn string"
)
DEVICE_DOCUMENT_SCHEMA = (
    "stb_id string, exclude_all_yn string, service_day string, seg_ids array<string>, "
    "exclude_menu_ids array<string>"
)


def build_device_profiles(reports: DataFrame) -> DataFrame:
    """Build one profile per device from its latest report only, dropping null device ids."""
    latest_reports = latest_per_key(
        reports.where(F.col("stb_id").isNotNull()), ["stb_id"], "seq"
    )
    return latest_reports.select(
        "stb_id",
        "seq",
        split_ids(F.col("seg_ids")).alias("seg_ids"),
        split_ids(F.col("exclude_menu_ids")).alias("exclude_menu_ids"),
        F.coalesce("exclude_all_yn", F.lit("N")).alias("exclude_all_yn"),
    )


def build_device_documents(reports: DataFrame, run: Run) -> DataFrame:
    """Return ``(stb_id, document)`` with each profile as JSON, including the run's version."""
    fields = F.struct(
        "stb_id",
        "exclude_all_yn",
        F.lit(run.version).alias("service_day"),
        "seg_ids",
        "exclude_menu_ids",
    )
    return build_device_profiles(reports).select(
        "stb_id", F.to_json(fields).alias("document")
    )
