"""Partitioned tables with atomic partition overwrites across tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from slotcast.paths import ManagedDirectory, StoragePath, generate_unique_name
from slotcast.session import concurrently
from slotcast.sinks.commits import CommitLog
from slotcast.sinks.files import get_file_format, create_empty_df, write_rows

Partition = tuple[str, ...]

_PARTITION_VALUE_PATTERN = re.compile(r"[A-Za-z0-9._-]+")


class PartitionedTables:
    """A group of tables partitioned by the same string columns, ``keys``.

    Files are stored under ``root/<table>/write_id=<id>/<key>=<value>``, and the commit log maps
    each partition to its write ID. Replaced files are retained so that in-flight reads can finish.
    :meth:`purge` deletes those written by this instance; :meth:`unreferenced` lists all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType],
        keys: Sequence[str],
    ):
        self.spark = spark
        self.schemas = dict(schemas)
        self._keys = list(keys)
        self._root = StoragePath(spark, root)
        self._log = CommitLog(self._root / "_commits")
        self._own_folders: dict[tuple[str, str], list[ManagedDirectory]] = {}

    def partitions(self) -> list[Partition]:
        """List the committed partitions, including empty ones."""
        names = sorted(self._log.state())
        return [
            tuple(segment.split("=")[1] for segment in name.split("/"))
            for name in names
        ]

    def read(
        self, table: str, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions, with the partition columns first."""
        return self._read(table, self._select(partitions))

    def read_all(
        self, partitions: Iterable[Partition] | None = None
    ) -> dict[str, DataFrame]:
        """Read a consistent snapshot of all tables from a single commit."""
        write_ids = self._select(partitions)
        return {table: self._read(table, write_ids) for table in self.schemas}

    def count(self, partitions: Iterable[Partition]) -> dict[str, int]:
        """Return each table's row count in the given partitions."""
        write_ids = self._select(partitions)
        if not write_ids:
            return dict.fromkeys(self.schemas, 0)
        dfs = [self._read(table, write_ids) for table in self.schemas]
        return dict(zip(self.schemas, concurrently(self.spark, DataFrame.count, dfs)))

    def replace(
        self,
        partitions: Sequence[Partition],
        dfs: Mapping[str, DataFrame],
        drop: Iterable[Partition] = (),
    ) -> dict[str, int]:
        """Overwrite ``partitions`` with ``dfs`` and return the rows written per table.

        A partition with no new rows becomes empty. The DataFrames need the partition columns only
        when writing multiple partitions. Partitions in ``drop`` are removed in the same commit.
        """
        write_id = generate_unique_name()
        names = [self._name(partition) for partition in partitions]
        write_dirs = {
            table: ManagedDirectory(self._root / table, f"write_id={write_id}")
            for table in self.schemas
        }
        try:
            row_counts = concurrently(
                self.spark,
                lambda table: self._write(table, dfs[table], write_dirs[table], names),
                self.schemas,
            )
        except Exception:
            for write_dir in write_dirs.values():
                write_dir.remove()
            raise
        self._commit(dict.fromkeys(names, write_id), drop)
        self._own_folders.update(
            {(name, write_id): list(write_dirs.values()) for name in names}
        )
        return dict(zip(self.schemas, row_counts))

    def drop(self, partitions: Iterable[Partition]) -> None:
        """Drop partitions from all tables, ignoring any that do not exist."""
        self._commit({}, partitions)

    def purge(self) -> None:
        """Delete files written by this instance that have since been replaced or dropped."""
        state = self._log.state()
        for name, write_id in self._own_folders.keys() - state.items():
            for write_dir in self._own_folders.pop((name, write_id)):
                if write_id in state.values():
                    write_dir.remove_part(name)
                else:
                    write_dir.remove()

    def unreferenced(self) -> list[str]:
        """List partition directories that the current commit does not reference.

        A retention job may delete them, but only while no other job is writing.
        """
        referenced = {
            f"write_id={write_id}/{name}"
            for name, write_id in self._log.state().items()
        }
        orphaned = []
        for table in self.schemas:
            table_dir = self._root / table
            paths = table_dir.children()
            for key in self._keys:
                paths = [
                    f"{path}/{child}"
                    for path in paths
                    for child in (table_dir / path).children()
                    if child.startswith(f"{key}=")
                ]
            orphaned += [
                f"{table_dir}/{path}" for path in paths if path not in referenced
            ]
        return orphaned

    def _name(self, partition: Partition) -> str:
        if not all(map(_PARTITION_VALUE_PATTERN.fullmatch, partition)):
            raise ValueError(f"{partition} cannot be used in a folder name")
        return "/".join(
            f"{key}={value}" for key, value in zip(self._keys, partition, strict=True)
        )

    def _select(self, partitions: Iterable[Partition] | None) -> dict[str, str]:
        state = self._log.state()
        names = state if partitions is None else map(self._name, partitions)
        return {name: state[name] for name in names if name in state}

    def _commit(self, added: Mapping[str, str], drop: Iterable[Partition]) -> None:
        dropped = set(map(self._name, drop))
        self._log.update(
            lambda state: {
                **{name: state[name] for name in state.keys() - dropped},
                **added,
            }
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        write_dir: ManagedDirectory,
        names: Sequence[str],
    ) -> int:
        if len(names) == 1:
            return write_rows(df, self.schemas[table], f"{write_dir}/{names[0]}")
        row_count = write_rows(df, self.schemas[table], str(write_dir), self._keys)
        for name in names:
            (write_dir / name).make_folder()
        return row_count

    def _read(self, table: str, write_ids: Mapping[str, str]) -> DataFrame:
        partition_fields = [StructField(key, StringType()) for key in self._keys]
        schema = StructType([*partition_fields, *self.schemas[table]])
        if not write_ids:
            return create_empty_df(self.spark, schema)
        table_dir = f"{self._root}/{table}"
        return self.spark.read.load(
            [
                f"{table_dir}/write_id={write_id}/{name}"
                for name, write_id in write_ids.items()
            ],
            format=get_file_format(self.schemas[table]),
            schema=StructType([*schema, StructField("write_id", StringType())]),
            basePath=table_dir,
        ).select(schema.names)
