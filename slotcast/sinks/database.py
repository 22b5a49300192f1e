"""A JDBC sink that replaces a day's rows across multiple tables in a single transaction."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from slotcast.paths import generate_unique_name
from slotcast.sources.jdbc import resolve_jdbc_connection, read_jdbc_partitioned


class Database:
    """A JDBC sink. ``names`` maps logical table names to physical ones where they differ."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        names: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        self._spark = spark
        self._url, self._properties = resolve_jdbc_connection(url, properties)
        self._names = dict(names or {})
        self._connections = connections

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a full table, range-partitioned on an integer column, and lowercase column names."""
        jdbc_args = (self._spark, self._url, self._properties)
        name = self._names.get(table, table)
        df = read_jdbc_partitioned(
            *jdbc_args, name, partition_column, self._connections
        )
        return df.toDF(*map(str.lower, df.columns))

    def replace_where(
        self, column: str, value: str, dfs: Mapping[str, DataFrame]
    ) -> dict[str, tuple[int, int]]:
        """Replace the rows where ``column`` equals ``value`` in each table with its DataFrame.

        Executors load staging tables in parallel, then the database applies the changes in a single
        transaction. A task retried after committing leaves duplicate staged rows, which fails the
        row count check and triggers a rollback. Each DataFrame is evaluated twice, so it should be
        backed by storage. Returns the ``(deleted, inserted)`` row counts per table.
        """
        targets = {table: self._names.get(table, table) for table in dfs}
        staging = {}
        try:
            for table, df in dfs.items():
                staging_table = f"{targets[table]}_{generate_unique_name()[:12]}"
                df.limit(0).write.jdbc(
                    self._url, staging_table, properties=self._properties
                )
                staging[table] = staging_table
                writer = df.repartition(self._connections).write
                writer.jdbc(self._url, staging_table, "append", self._properties)
            expected = {table: df.count() for table, df in dfs.items()}

            with self.transaction() as execute:
                deleted = {
                    table: execute(f"DELETE FROM {target} WHERE {column} = ?", value)
                    for table, target in targets.items()
                }
                for table, df in dfs.items():
                    columns, select_sql = (
                        ", ".join(df.columns),
                        f"SELECT * FROM {staging[table]}",
                    )
                    inserted = execute(
                        f"INSERT INTO {targets[table]} ({columns}) {select_sql}"
                    )
                    if inserted != expected[table]:
                        raise RuntimeError(
                            f"{table} got {inserted} rows instead of {expected[table]}"
                        )
            return {table: (deleted[table], expected[table]) for table in dfs}
        finally:
            with self.transaction() as execute:
                for staging_table in staging.values():
                    execute(f"DROP TABLE {staging_table}")

    @contextmanager
    def transaction(self) -> Iterator:
        """Open a transaction and yield ``execute(sql, *params)``.

        ``execute`` binds its parameters as strings and returns the number of affected rows.
        """
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.update(self._properties)
        connection = java.sql.DriverManager.getConnection(self._url, properties)

        def execute(sql: str, *params: str) -> int:
            statement = connection.prepareStatement(sql)
            for position, param in enumerate(params, start=1):
                statement.setString(position, param)
            return statement.executeLargeUpdate()

        try:
            connection.setAutoCommit(False)
            yield execute
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
