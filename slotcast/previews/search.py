"""End-to-end preview of the pipeline from the source to the search cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.jobs.daily import OnInvalid, PolicyTarget, publish_policy
from slotcast.jobs.devices import export_devices
from slotcast.jobs.search import get_current_loads, load_and_swap_aliases
from slotcast.operators.staging import scratch_folder
from slotcast.run import EXAMPLE_RUN, Run
from slotcast.sinks.bulk import read_bulk_files, write_bulk_files
from slotcast.sinks.files import DOCUMENT_COMPRESSION
from slotcast.sinks.search import SearchCluster
from slotcast.sinks.versions import VersionStore
from slotcast.sources import Source, open_tables


def search_index_load(
    spark: SparkSession,
    source: Source,
    run: Run = EXAMPLE_RUN,
    cluster: SearchCluster | None = None,
) -> DataFrame:
    """Build the policy and device indexes, and return one row per alias.

    If a ``cluster`` is given, such as staging, the indexes are loaded there and go ``live``.
    Otherwise nothing is sent: the same bulk requests are written to files and counted.
    """
    tables = open_tables(spark, source)
    scratch_dir = scratch_folder(spark)
    target = PolicyTarget(spark, scratch_dir)
    device_store = VersionStore(spark, f"{scratch_dir}/devices")
    publish_policy(tables, target, run, OnInvalid.QUARANTINE)
    export_devices(tables, device_store, run)
    loads = get_current_loads(target.policy, device_store)

    if cluster:
        indexes = load_and_swap_aliases(cluster, loads)
        rows = [
            (load.alias, indexes[load.alias], load.version.documents, True)
            for load in loads
        ]
    else:
        rows = []
        for load in loads:
            path = f"{scratch_dir}/{load.index}"
            write_bulk_files(
                load.documents,
                load.index,
                "doc_id",
                path,
                compression=DOCUMENT_COMPRESSION,
            )
            rows.append(
                (load.alias, load.index, read_bulk_files(spark, path).count(), False)
            )
    return spark.createDataFrame(
        rows, "alias string, index_name string, documents bigint, live boolean"
    )
