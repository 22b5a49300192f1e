"""Helpers for building small source directories and comparing results."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from random import Random
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from slotcast.plain_sql import load_sql
from slotcast.sources import SCHEMAS

# Default lookup table and segment rows, used unless a test overrides them.
DEFAULT_ROWS = {
    "seg": [
        (1, "all", "N", "Y"),
        (2, "kid", "N", "Y"),
        (8, "old", "Y", "Y"),
        (9, "off", "N", "N"),
    ],
    "nudge_text": [(1, "Hi", "now"), (2, "Hi", None)],
    "stb_model": [("G0", "m1"), ("G0", "m2"), ("G1", "m3")],
    "exposure": [
        ("1", "menu009", "N", "pill"),
        ("2", "menu001", "Y", "card"),
        ("3", "menu003", "N", "card"),
        ("4", "menu004", None, None),
        ("5", "menu005", "N", "card"),
        ("6", "menu001", "N", "card"),
        ("7", None, "N", "card"),
    ],
    "exposure_slot_attr": [
        ("1", "1", None, None, 10, 5),
        ("1", "14", None, None, 20, None),
        ("2", "2", 3, 60, 7, None),
        ("3", "3", None, None, 8, 4),
        ("4", "4", None, None, 9, None),
        ("6", "2", None, None, 2, 1),
    ],
    "nudge": [("1", "text"), ("2", None), ("14", "channel")],
    "suggest": [(1, "movie"), (2, None)],
    "system_setting": [("base_color", "#FFF"), ("acc_color", "#F00"), ("note", None)],
}

# Force small inputs to use the same plans as large ones: shuffle joins and many partitions.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def slot(slot_id: int, **columns) -> dict:
    """Build a slot row, active and decodable in the example run unless ``columns`` override it."""
    defaults = {
        "slot_idx": 1,
        "start_dt": "20240110000000",
        "end_dt": "20240120000000",
        "exposure_id": "3",
        "nudge_id": "1",
        "manual_text": '["hello"]',
    }
    return {"slot_id": slot_id, **defaults, **columns}


def report(stb_id: str | None, seq: int, seg_ids: str | None = None, **columns) -> dict:
    return {"stb_id": stb_id, "seq": seq, "seg_ids": seg_ids, **columns}


def make_arrow_table(table: str, rows: Iterable[dict | tuple]) -> pa.Table:
    names = SCHEMAS[table].names
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table]))


def write_source(source_dir: Path, **rows: Iterable[dict | tuple]) -> str:
    """Write every source table as Parquet. Omitted tables get their default rows, if any."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        arrow_table = make_arrow_table(
            table, rows.get(table, DEFAULT_ROWS.get(table, []))
        )
        pq.write_table(arrow_table, source_dir / f"{table}.parquet")
    return str(source_dir)


def write_stale_links(source_dir: Path) -> str:
    """Write one valid slot, one undecodable slot and 150,000 orphaned rows per link table."""
    slot_ids = [1, 2, *Random(0).sample(range(3, 2**62), 150_000)]
    return write_source(
        source_dir,
        slot=[slot(1), slot(2, ext_info="{")],
        slot_seg=[(slot_id, 1) for slot_id in slot_ids],
        slot_stb_model=[(slot_id, "G0") for slot_id in slot_ids],
    )


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value


def bag(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(source: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def run_reference_sql(source: str, query_name: str, where: str = "true") -> list[dict]:
    """Run the named reference SQL query against a source and return its rows."""
    return run_sql(source, f"{load_sql(query_name)} WHERE {where}").to_pylist()


def group_into_sets(
    rows: Iterable[dict], key_column: str, value_column: str
) -> dict[object, set]:
    groups = defaultdict(set)
    for row in rows:
        groups[row[key_column]].add(row[value_column])
    return groups


def assert_matches_sql(actual_df: DataFrame, source: str, query: str) -> None:
    expected_table = run_sql(source, query)
    assert actual_df.columns == expected_table.column_names
    actual = bag(actual_df)
    expected = bag(tuple(row.values()) for row in expected_table.to_pylist())
    assert (actual - expected, expected - actual) == (Counter(), Counter())


def inject_task_failure(rows: DataFrame, column: str, value) -> DataFrame:
    """Return the same rows, but fail any task that finds ``value`` in ``column``."""
    failing_col = F.when(F.col(column) == value, F.raise_error("task lost")).otherwise(
        F.col(column)
    )
    return rows.repartition(2).withColumn(column, failing_col)


def measure_shuffle_metric(rows: DataFrame, metric_name: str) -> int:
    """Execute the DataFrame and sum a metric over the shuffle exchanges in its plan."""
    rows.collect()
    nodes = [rows._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric_name).value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return total


@contextmanager
def shuffled_rows() -> Iterator[list[int]]:
    """Yield a list that collects the shuffled row count of each write in the block."""
    counts = []

    def with_shuffle_count(write):
        def wrapper(writer, *args, **options):
            counts.append(measure_shuffle_metric(writer._df, "shuffleRecordsWritten"))
            return write(writer, *args, **options)

        return wrapper

    patches = {
        name: with_shuffle_count(getattr(DataFrameWriter, name))
        for name in ("save", "parquet")
    }
    with patch.multiple(DataFrameWriter, **patches):
        yield counts


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
