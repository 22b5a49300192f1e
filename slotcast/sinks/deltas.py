"""Merge-on-read tables that accept incremental changes without a full rewrite."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotcast.operators.groups import union_all
from slotcast.sinks.partitions import Partition, PartitionedTables

Frames = Mapping[str, DataFrame]

DELTA_COLUMN = "delta"
MAX_DELTAS = 16


class DeltaTables:
    """Tables stored as numbered deltas that ``merge_fn`` merges at read time.

    ``merge_fn`` receives every table with a ``delta`` column that sorts in append order, and
    returns a single equivalent delta. An append writes only its own rows. Once there are more than
    ``max_deltas``, the latest deltas are compacted into one; large old ones are rarely rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        merge_fn: Callable[[Frames], Frames],
        max_deltas: int = MAX_DELTAS,
    ):
        parsed_schemas = {
            table: StructType.fromDDL(ddl) for table, ddl in schemas.items()
        }
        self._tables = PartitionedTables(spark, root, parsed_schemas, [DELTA_COLUMN])
        self._settle = merge_fn
        self._max_deltas = max_deltas

    def deltas(self) -> dict[str, DataFrame]:
        """Return the unmerged delta rows of every table."""
        return self._tables.read_all()

    def read(self) -> dict[str, DataFrame]:
        """Merge the deltas and return the current rows of every table."""
        merged_dfs = self._settle(self.deltas())
        schemas = self._tables.schemas
        return {
            table: merged_dfs[table].select(schema.names)
            for table, schema in schemas.items()
        }

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch was already appended and is being replayed."""
        return batch_id <= self._newest()[1]

    def append(self, dfs: Frames, batch: int | None = None) -> dict[str, int]:
        """Atomically append one delta to all tables and return the rows written per table."""
        row_counts = self._add(dfs, in_place_of=[], batch=batch)
        if len(self._tables.partitions()) > self._max_deltas:
            to_compact = self._worth_merging()
            self._add(
                self._settle(self._tables.read_all(to_compact)), in_place_of=to_compact
            )
        return row_counts

    def reset(self, dfs: Frames) -> dict[str, int]:
        """Replace all deltas with ``dfs`` and return the rows written per table."""
        return self._add(dfs, in_place_of=self._tables.partitions())

    def _newest(self) -> tuple[int, int]:
        """Parse the latest delta's name into its delta ID and last micro-batch ID (-1 if none)."""
        (name,) = max(self._tables.partitions(), default=("0",))
        delta_id, _, batch = name.partition("_")
        return int(delta_id), int(batch or -1)

    def _add(
        self, dfs: Frames, in_place_of: Sequence[Partition], batch: int | None = None
    ) -> dict[str, int]:
        if in_place_of:
            # Replaced files are only deleted at the next replacement, so slow readers can finish.
            self._tables.purge()
        delta_id, last_batch = self._newest()
        batch = last_batch if batch is None else batch
        name = f"{delta_id + 1:010d}" + (f"_{batch}" if batch >= 0 else "")
        return self._tables.replace([(name,)], dfs, drop=in_place_of)

    def _worth_merging(self) -> list[Partition]:
        """Select the deltas to compact.

        Starts with the latest two and adds older ones, stopping at the first that has more rows
        than the selected deltas combined.
        """
        deltas_df = union_all(df.select(DELTA_COLUMN) for df in self.deltas().values())
        row_counts = Counter(
            {
                (delta,): count
                for delta, count in deltas_df.groupBy(DELTA_COLUMN).count().collect()
            }
        )
        remaining = self._tables.partitions()
        selected = [remaining.pop(), remaining.pop()]
        while remaining and row_counts[remaining[-1]] <= sum(
            row_counts[delta] for delta in selected
        ):
            selected.append(remaining.pop())
        return selected
