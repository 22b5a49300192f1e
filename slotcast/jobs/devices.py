"""Export one document per device, to a version store or as bulk-load files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from slotcast.plans.devices import build_device_documents
from slotcast.run import Run
from slotcast.sinks.bulk import write_bulk_files
from slotcast.sinks.versions import Version, VersionStore
from slotcast.sources import Source, open_tables

# Search alias that consumers query for devices. Each index is named ``<alias>-<version>``.
DEVICE_ALIAS = "index-nudge-stb-info"


def export_devices(
    source: Source, target: VersionStore, run: Run, promote: bool = True
) -> Version | None:
    """Write all device profiles as a new version, and make it current if ``promote`` is set.

    A failed export raises without committing a version, so it is safe to retry. If the run's version
    is already complete, it is reused and only promoted. Empty input is a no-op, and a newer current
    version is never replaced.
    """
    if version := target.versions().get(run.version):
        if promote:
            target.advance(version.name)
        return version
    documents_df = build_device_documents(
        open_tables(target.spark, source)["stb_info"], run
    )
    return target.publish(documents_df, run.version, promote)


def export_bulk_files(
    spark: SparkSession, source: Source, output_dir: str, run: Run
) -> None:
    """Write all device profiles to a new directory as bulk-load files for a search index."""
    documents_df = build_device_documents(open_tables(spark, source)["stb_info"], run)
    write_bulk_files(
        documents_df, f"{DEVICE_ALIAS}-{run.version}", "stb_id", output_dir
    )
