"""Snapshot the source to Parquet, giving a run a consistent view and reducing database load."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.staging import scratch_folder, scratch_scope
from slotcast.session import concurrently
from slotcast.sinks.files import PARQUET_COMPRESSION
from slotcast.sources import (
    SCHEMAS,
    ChangingTables,
    ParquetSource,
    Source,
    Tables,
    open_tables,
)
from slotcast.sources.ranges import KeyRanges

DEVICE_RANGES = 16


class SourceChangedError(RuntimeError):
    """The source was modified while its tables were being copied. The job can be retried."""


def land_snapshot(
    spark: SparkSession,
    source: Source,
    folder: str,
    names: Collection[str] = tuple(SCHEMAS),
) -> ParquetSource:
    """Copy the tables to a new folder and return the snapshot as a source.

    All schemas are validated before any rows are copied. Parallel connections cannot share a
    transaction, so a mutable source is checked for concurrent writes after the last table is
    copied: by revision if available, otherwise by comparing its checksums with the snapshot's.
    """
    is_mutable = isinstance(source, ChangingTables)
    revision = source.revision() if is_mutable else None
    scan = source.scan if is_mutable else open_tables(spark, source).__getitem__
    tables = dict(zip(names, concurrently(spark, scan, names)))
    snapshot = ParquetSource(spark, folder)

    def copy_table(name: str) -> None:
        tables[name].write.parquet(
            snapshot.location(name), compression=PARQUET_COMPRESSION
        )

    def has_checksum_mismatch(name: str) -> bool:
        return _checksum(snapshot[name]) != _checksum(scan(name))

    concurrently(spark, copy_table, names)
    if revision is not None:
        has_changed = source.revision() != revision
    else:
        has_changed = is_mutable and any(
            concurrently(spark, has_checksum_mismatch, names)
        )
    if has_changed:
        raise SourceChangedError(f"the source changed while it was copied to {folder}")
    return snapshot


@contextmanager
def fixed_state(
    spark: SparkSession, source: Source, names: Collection[str]
) -> Iterator[Tables]:
    """Yield a point-in-time view of the tables that stays consistent across repeated scans.

    A mutable source is copied to scratch space for the duration of the context. Parquet sources
    need no copy: Spark lists the files when a table is opened and fails if one is replaced.
    """
    with scratch_scope():
        if isinstance(source, ChangingTables):
            source = land_snapshot(spark, source, scratch_folder(spark), names)
        yield open_tables(spark, source, names)


def _checksum(rows: DataFrame) -> tuple:
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)")
    return rows.agg(F.count("*"), F.sum(row_hash)).first()


def extract_devices(
    spark: SparkSession, source: Source, folder: str, ranges: int = DEVICE_RANGES
) -> DataFrame:
    """Copy the device reports to a new folder in equal ranges of ``seq`` and return the copy.

    A single parallel job writes each range to its own ``range_no`` partition.
    """
    reports_df = open_tables(spark, source)["stb_info"]
    ranged_df = reports_df.withColumn(
        "range_no", KeyRanges.covering(reports_df, "seq", ranges).number()
    )
    ranged_df.write.partitionBy("range_no").parquet(folder)
    return spark.read.schema(ranged_df.schema).parquet(folder)
