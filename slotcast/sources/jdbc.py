"""A JDBC source for the admin database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.sources.ranges import KeyRanges
from slotcast.sources.schemas import SCHEMAS, validate_schema
from slotcast.sources.tables import ChangingTables

# The integer column used to partition reads of each table that grows over time.
PARTITION_COLUMNS = {
    "slot": "slot_id",
    "slot_seg": "slot_id",
    "slot_stb_model": "slot_id",
    "seg": "seg_id",
    "nudge_text": "text_id",
    "stb_info": "seq",
}

FETCH_SIZE = 10_000
MAX_BROADCAST_ROWS = 10_000


def resolve_jdbc_connection(
    url: str, properties: Mapping[str, str] | None
) -> tuple[str, dict[str, str]]:
    """Return the JDBC URL and properties that make Spark use the correct SQL dialect.

    Spark does not recognize ``jdbc:mariadb:`` and would double-quote column names, which MariaDB
    parses as string literals. The MariaDB driver accepts MySQL URLs with ``permitMysqlScheme`` set.
    """
    if not url.startswith("jdbc:mariadb:"):
        return url, dict(properties or {})
    mysql_url = url.replace("jdbc:mariadb:", "jdbc:mysql:", 1)
    resolved_url = f"{mysql_url}{'&' if '?' in mysql_url else '?'}permitMysqlScheme"
    return resolved_url, {"driver": "org.mariadb.jdbc.Driver", **(properties or {})}


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    relation: str,
    key: str,
    num_partitions: int,
) -> DataFrame:
    """Read a table or subquery in parallel, range-partitioned on the integer column ``key``."""
    relation = f"{relation} source_rows"
    bounds_query = (
        f"(SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {relation}) bounds"
    )
    min_key, max_key = spark.read.jdbc(url, bounds_query, properties=properties).first()
    ranges = KeyRanges(key, int(min_key or 0), int(max_key or 0), num_partitions)
    properties = {"fetchsize": str(FETCH_SIZE), **properties}
    return spark.read.jdbc(
        url, relation, predicates=ranges.predicates(), properties=properties
    )


class JdbcSource(ChangingTables):
    """Reads tables over JDBC, splitting large tables into ``connections`` key ranges.

    ``names`` maps a logical table name to a qualified name or a parenthesized subquery.
    ``properties`` are passed to Spark's JDBC reader. Every Spark action queries the database again,
    so the daily job works from a snapshot. ``revision_query`` must return a single row that changes
    on every save; it lets the snapshot skip the second pass otherwise needed to verify consistency.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        names: Mapping[str, str] | None = None,
        connections: int = 16,
        revision_query: str | None = None,
    ):
        super().__init__(spark)
        self._url, self._properties = resolve_jdbc_connection(url, properties)
        self._revision_query = revision_query
        self._names = dict(names or {})
        self._connections = connections

    def scan(self, table: str) -> DataFrame:
        relation = self._names.get(table, table)
        partition_column = PARTITION_COLUMNS.get(table)
        if partition_column:
            jdbc_args = self.spark, self._url, self._properties
            df = read_jdbc_partitioned(
                *jdbc_args, relation, partition_column, self._connections
            )
        else:
            df = self._read(relation)
        validate_schema(table, df.schema)
        typed_df = df.select(
            [
                F.col(field.name).cast(field.dataType).alias(field.name)
                for field in SCHEMAS[table]
            ]
        )
        # Spark has no size estimates for JDBC tables, so broadcast small lookups to avoid a shuffle.
        is_small = (
            partition_column is None
            and df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
        )
        return F.broadcast(typed_df) if is_small else typed_df

    def revision(self) -> tuple | None:
        return (
            self._read(f"({self._revision_query})").first()
            if self._revision_query
            else None
        )

    def _read(self, relation: str) -> DataFrame:
        return self.spark.read.jdbc(
            self._url, f"{relation} source_rows", properties=self._properties
        )
