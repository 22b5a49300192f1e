"""Running aggregates over ordered groups of any size.

A plain window sends each group to one task. Here rows are first range-partitioned by (keys, order)
into evenly sized chunks, so a skewed group spans many chunks. Windows run within each chunk, and
the few groups that cross a chunk boundary are corrected using per-chunk totals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slotcast.operators.staging import materialize

Aggregate = Literal["sum", "min", "max"]

CHUNK_COLUMN = "_chunk"
_GROUP_COLUMN = "_group"


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS: dict[str, Callable[[Column, Column], Column]] = {
    "sum": _add,
    "min": F.least,
    "max": F.greatest,
}


@dataclass(frozen=True)
class Scan:
    """A window aggregate within a group. An empty frame gives 0 for sum and null for min or max."""

    aggregate: Aggregate
    value: Column
    rows: Literal["before", "after", "all"]

    def over(self, value: Column, window: WindowSpec, order: Sequence[str]) -> Column:
        if self.rows != "all":
            direction = F.asc if self.rows == "before" else F.desc
            window = window.orderBy(*map(direction, order)).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return _AGGREGATES[self.aggregate](value).over(window)

    def merge(self, chunk_result: Column, carryover: Column) -> Column:
        if self.rows == "all":
            return F.coalesce(carryover, chunk_result)
        return _MERGE_FUNCTIONS[self.aggregate](chunk_result, carryover)


def before(aggregate: Aggregate, value: Column) -> Scan:
    """Aggregate the preceding rows of the group."""
    return Scan(aggregate, value, "before")


def after(aggregate: Aggregate, value: Column) -> Scan:
    """Aggregate the following rows of the group."""
    return Scan(aggregate, value, "after")


def group_total(aggregate: Aggregate, value: Column) -> Scan:
    """Aggregate the whole group."""
    return Scan(aggregate, value, "all")


def scan_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed within each ``keys`` group in ascending ``order``."""
    return scan_chunks(assign_chunks(rows, keys, order), keys, order, **scans).drop(
        CHUNK_COLUMN
    )


def assign_chunks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows and add ``CHUNK_COLUMN``. Ties on keys and order share a chunk."""
    return rows.repartitionByRange(*keys, *order).withColumn(
        CHUNK_COLUMN, F.spark_partition_id()
    )


def scan_chunks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Like :func:`scan_groups`, but for already chunked rows, so that scans can be chained."""
    # Range boundaries are sampled, so materialize the chunks to keep them stable across reads.
    chunked = materialize(rows).withColumn(_GROUP_COLUMN, F.struct(*keys))
    chunk_window = Window.partitionBy(*keys, CHUNK_COLUMN)
    chunk_results = chunked.withColumns(
        {
            name: scan.over(scan.value, chunk_window, order)
            for name, scan in scans.items()
        }
    )
    merged_cols = [
        scan.merge(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, scan in scans.items()
    ]
    carryover = F.broadcast(_compute_chunk_carryover(chunked, scans))
    return chunk_results.join(carryover, [_GROUP_COLUMN, CHUNK_COLUMN], "left").select(
        *rows.columns, *merged_cols
    )


def _compute_chunk_carryover(
    chunked: DataFrame, scans: Mapping[str, Scan]
) -> DataFrame:
    """Compute the aggregates carried into each chunk from the same group's other chunks.

    Only a chunk's first and last groups can span a boundary. This limits both the result and the
    list of boundary groups to two rows per shuffle partition, so both are safe to broadcast.
    """
    first_and_last_group = F.explode(
        F.array(F.min(_GROUP_COLUMN), F.max(_GROUP_COLUMN))
    ).alias(_GROUP_COLUMN)
    boundary_groups = chunked.groupBy(CHUNK_COLUMN).agg(first_and_last_group)
    chunk_totals = (
        chunked.join(
            F.broadcast(boundary_groups), [_GROUP_COLUMN, CHUNK_COLUMN], "left_semi"
        )
        .groupBy(_GROUP_COLUMN, CHUNK_COLUMN)
        .agg(
            *(
                _AGGREGATES[scan.aggregate](scan.value).alias(name)
                for name, scan in scans.items()
            )
        )
    )
    group_window = Window.partitionBy(_GROUP_COLUMN)
    return chunk_totals.select(
        _GROUP_COLUMN,
        CHUNK_COLUMN,
        *(
            scan.over(F.col(name), group_window, [CHUNK_COLUMN]).alias(
                f"_carried_{name}"
            )
            for name, scan in scans.items()
        ),
    )
