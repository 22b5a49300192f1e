"""Table sources. A source is any mapping from table name to DataFrame, including a plain dict."""

from __future__ import annotations

from abc import abstractmethod
from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from slotcast.session import concurrently, configure_session
from slotcast.sources.schemas import SCHEMAS, validate_schema

Tables = Mapping[str, DataFrame]
Source = str | Tables


class LazyTables(Mapping[str, DataFrame]):
    """Base class for sources that open each table on first access, using its declared schema."""

    def __init__(self, spark: SparkSession):
        self.spark = configure_session(spark)
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def scan(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Raise if the stored schema is incompatible."""

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise KeyError(table)
        if table not in self._opened:
            self._opened[table] = self.scan(table)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


class ChangingTables(LazyTables):
    """Tables that editors may write to concurrently, so two scans can return different rows."""

    def revision(self) -> object | None:
        """Return a version token that changes on every write, or ``None`` if unsupported."""
        return None


class ParquetSource(LazyTables):
    """A directory that stores each table as a file or subdirectory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark)
        self.folder = base_path

    def location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def scan(self, table: str) -> DataFrame:
        path = self.location(table)
        # Validate first: reading with an explicit schema silently fills missing columns with nulls.
        validate_schema(table, self.spark.read.parquet(path).schema)
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)


def open_tables(
    spark: SparkSession, source: Source, required_tables: Iterable[str] = ()
) -> Tables:
    """Return the tables in a Parquet directory, or ``source`` itself if it is already a mapping.

    ``required_tables`` are opened and validated up front, in parallel; the rest load lazily.
    """
    tables = source if isinstance(source, Mapping) else ParquetSource(spark, source)
    concurrently(configure_session(spark), tables.__getitem__, required_tables)
    return tables


def overlay(tables: Tables, **overrides: DataFrame) -> Tables:
    """Return a view of ``tables`` with the given tables overridden."""
    return ChainMap(overrides, tables)
