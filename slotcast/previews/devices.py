"""Dry runs of the device profile export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.jobs.devices import export_bulk_files, export_devices
from slotcast.operators.staging import scratch_folder
from slotcast.plans.devices import DEVICE_DOCUMENT_SCHEMA
from slotcast.plans.documents import with_document_fields
from slotcast.run import EXAMPLE_RUN, Run
from slotcast.sinks.bulk import read_bulk_files
from slotcast.sinks.versions import VersionStore
from slotcast.sources import Source


def device_profile_export(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Export and promote the device profiles, and return the published documents."""
    target = VersionStore(spark, scratch_folder(spark))
    export_devices(source, target, run)
    return with_document_fields(target.read(), DEVICE_DOCUMENT_SCHEMA).drop("document")


def device_bulk_actions(
    spark: SparkSession, source: Source, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Write the profiles as bulk-load files, and return each action with its document."""
    path = f"{scratch_folder(spark)}/bulk"
    export_bulk_files(spark, source, path, run)
    return with_document_fields(
        read_bulk_files(spark, path), DEVICE_DOCUMENT_SCHEMA
    ).drop("document")
