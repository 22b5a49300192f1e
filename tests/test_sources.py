from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.jobs.landing import land_snapshot
from slotcast.sources import SCHEMAS, SchemaMismatch, open_tables
from slotcast.sources.ranges import KeyRanges
from tests.support import bag


def overwrite_table(source_dir: str, table_name: str, **columns) -> None:
    pq.write_table(pa.table(columns), f"{source_dir}/{table_name}.parquet")


def test_snapshot_fails_before_writing_on_schema_mismatch(spark, source_of, tmp_path):
    source_dir = source_of()
    overwrite_table(source_dir, "slot_seg", slot_id=["1"])
    with pytest.raises(
        SchemaMismatch, match="slot_id is string, not bigint; seg_id is missing"
    ):
        land_snapshot(spark, source_dir, f"{tmp_path}/copy")
    assert not Path(tmp_path, "copy").exists()


def test_open_tables_accepts_narrower_integers_and_extra_or_reordered_columns(
    spark, source_of
):
    source_dir = source_of()
    overwrite_table(
        source_dir,
        "slot_seg",
        note=["x"],
        SEG_ID=pa.array([2], pa.int32()),
        slot_id=[1],
    )
    links_df = open_tables(spark, source_dir)["slot_seg"]
    assert (links_df.schema, bag(links_df)) == (SCHEMAS["slot_seg"], bag([(1, 2)]))


def test_snapshot_matches_source_tables(spark, awkward_source, tmp_path):
    source_tables = open_tables(spark, awkward_source)
    for table_name, snapshot_df in land_snapshot(
        spark, source_tables, str(tmp_path)
    ).items():
        assert bag(snapshot_df) == bag(source_tables[table_name])


@settings(deadline=None, database=None, max_examples=30)
@given(st.integers(-50, 50), st.integers(0, 40), st.integers(1, 20))
def test_range_predicates_match_every_key_exactly_once(
    lower_bound, width, num_partitions
):
    predicates = KeyRanges(
        "k", lower_bound, lower_bound + width, num_partitions
    ).predicates()
    match_count_sql = " + ".join(
        f"coalesce(({predicate})::INT, 0)" for predicate in predicates
    )
    keys_sql = "(FROM range(-100, 100) UNION ALL SELECT NULL) keys(k)"
    assert duckdb.connect().execute(
        f"SELECT DISTINCT {match_count_sql} FROM {keys_sql}"
    ).fetchall() == [(1,)]
    assert len(predicates) == min(num_partitions, width + 1)
