import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotcast.paths import ManagedDirectory, StoragePath
from slotcast.sinks.bulk import read_bulk_files, write_bulk_files
from slotcast.sinks.commits import CommitLog
from slotcast.sinks.deltas import DeltaTables
from slotcast.sinks.partitions import PartitionedTables
from slotcast.sinks.versions import UnknownVersionError, VersionStore
from tests.support import bag, inject_task_failure, settings


def documents(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "document string")


def collect_documents(df):
    return sorted(row.document for row in df.collect())


def make_partitioned_tables(spark, root):
    schema = StructType.fromDDL("n bigint")
    return PartitionedTables(
        spark, str(root), {"left": schema, "right": schema}, ["day"]
    )


def make_table_frames(spark, *rows):
    return dict.fromkeys(
        ["left", "right"], spark.createDataFrame(rows, "day string, n bigint")
    )


def test_commit_log_returns_latest_state(spark, tmp_path):
    log = CommitLog(StoragePath(spark, tmp_path / "log"))
    assert log.state() == {}
    for commit_number in range(1, 19):
        log.update(lambda state: {"n": state.get("n", 0) + 1})
        assert log.state() == {"n": commit_number}


def test_conflicting_commit_is_retried_on_latest_state(spark, tmp_path):
    log = CommitLog(StoragePath(spark, tmp_path))

    def update_with_conflict(state):
        if not state:
            log.update(lambda _: {"winner": True})
        return {**state, "loser": True}

    log.update(update_with_conflict)
    assert log.state() == {"winner": True, "loser": True}


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        ManagedDirectory(StoragePath(spark, tmp_path), "theirs")


def test_version_store_reads_current_version_and_retains_older_versions(
    spark, tmp_path
):
    store = VersionStore(spark, str(tmp_path))
    assert store.current() is None and collect_documents(store.read()) == []
    store.publish(documents(spark, "a", "a"), "v1")
    store.publish(documents(spark, "b"), "v2")
    reader = VersionStore(spark, str(tmp_path))
    assert (collect_documents(reader.read()), collect_documents(reader.read("v1"))) == (
        ["b"],
        ["a", "a"],
    )
    store.promote("v1")
    assert collect_documents(reader.read()) == ["a", "a"]


def test_update_view_exposes_current_version_to_sql(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(UnknownVersionError):
        store.update_view("served")
    for version in ("v1", "v2"):
        store.publish(documents(spark, version), version)
        store.update_view("served")
        assert collect_documents(spark.sql("SELECT * FROM served")) == [version]


def test_empty_failed_and_unpromoted_writes_do_not_change_current_version(
    spark, tmp_path
):
    store = VersionStore(spark, str(tmp_path))
    store.publish(documents(spark, "a"), "v1")
    assert store.publish(documents(spark), "v2") is None
    with pytest.raises(Exception, match="task lost"):
        store.publish(
            inject_task_failure(documents(spark, "b", "c"), "document", "c"), "v3"
        )
    store.publish(documents(spark, "d"), "v4", promote=False)
    assert (list(store.versions()), collect_documents(store.read())) == (
        ["v1", "v4"],
        ["a"],
    )
    with pytest.raises(UnknownVersionError):
        store.promote("v3")


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    store.publish(documents(spark, "a"), "v1")
    with pytest.raises(FileExistsError):
        store.publish(documents(spark, "b"), "v1")


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    store = make_partitioned_tables(spark, tmp_path)
    frames = make_table_frames(spark, ("01", 1), ("01", 2), ("02", 3), ("03", 4))
    store.replace([("01",), ("02",), ("03",)], frames)
    assert store.replace([("01",), ("02",)], make_table_frames(spark, ("01", 5))) == {
        "left": 1,
        "right": 1,
    }
    assert bag(store.read("right")) == bag([("01", 5), ("03", 4)])
    store.replace([("03",)], make_table_frames(spark))
    assert bag(store.read("left")) == bag([("01", 5)])


def test_replace_is_atomic_across_tables(spark, tmp_path):
    store = make_partitioned_tables(spark, tmp_path)
    store.replace([("01",)], make_table_frames(spark, ("01", 1)))
    frames = make_table_frames(spark, ("01", 2), ("01", 3))
    with pytest.raises(Exception, match="task lost"):
        store.replace(
            [("01",)], {**frames, "right": inject_task_failure(frames["right"], "n", 3)}
        )
    assert [bag(df) for df in store.read_all().values()] == [bag([("01", 1)])] * 2


def test_purge_deletes_only_unreferenced_partitions_from_same_writer(spark, tmp_path):
    make_partitioned_tables(spark, tmp_path).replace(
        [("01",)], make_table_frames(spark, ("01", 1))
    )
    store = make_partitioned_tables(spark, tmp_path)
    store.replace([("02",), ("03",)], make_table_frames(spark, ("02", 2), ("03", 3)))
    store.drop([("01",), ("02",), ("99",)])
    store.purge()
    assert bag(store.read("left")) == bag([("03", 3)])
    assert {path.name for path in tmp_path.glob("*/*/day=*")} == {"day=01", "day=03"}
    assert [Path(directory).name for directory in store.unreferenced()] == [
        "day=01",
        "day=01",
    ]


def test_replace_rejects_path_traversal_in_partition_value(spark, tmp_path):
    with pytest.raises(ValueError, match="folder name"):
        make_partitioned_tables(spark, tmp_path).replace(
            [("../x",)], make_table_frames(spark)
        )


def summed(spark, root):
    def merge_deltas(deltas):
        return {"sums": deltas["sums"].groupBy("id").agg(F.sum("n").alias("n"))}

    return DeltaTables(
        spark, str(root), {"sums": "id bigint, n bigint"}, merge_deltas, max_deltas=2
    )


def test_compaction_preserves_read_results(spark, tmp_path):
    store = summed(spark, tmp_path)
    for append_count in range(1, 8):
        store.append({"sums": spark.range(5).selectExpr("0L AS id", "id AS n")})
        assert store.read()["sums"].first().n == 10 * append_count
    assert len(list(tmp_path.glob("sums/*/delta=*"))) <= 4


def test_compaction_merges_small_deltas_without_rewriting_large_delta(spark, tmp_path):
    store = summed(spark, tmp_path)
    for num_rows in (100, 1, 2, 1, 2):
        store.append({"sums": spark.range(num_rows).selectExpr("id", "1L AS n")})
    assert bag(store.read()["sums"].select("n")) == {(5,): 1, (3,): 1, (1,): 98}
    rows_per_delta = bag(store.deltas()["sums"].select("delta"))
    assert len(rows_per_delta) == 2 and rows_per_delta[("0000000001",)] == 100


def test_bulk_files_round_trip_with_small_files_small_splits_and_special_character_ids(
    spark, tmp_path
):
    ids = [f'{i}\n{{"index":{{"_index":가' for i in range(200)]
    rows = [(doc_id, json.dumps({"id": doc_id})) for doc_id in ids]
    output_dir = tmp_path / "bulk"
    df = spark.createDataFrame(rows, "id string, document string")
    write_bulk_files(df, "i", "id", str(output_dir), per_file=7)
    for part_file in output_dir.glob("part-*"):
        lines = [
            json.loads(line)
            for line in part_file.read_text(encoding="utf-8").splitlines()
        ]
        for action, source in zip(lines[::2], lines[1::2], strict=True):
            assert action == {"index": {"_index": "i", "_id": source["id"]}}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
        actual = bag(read_bulk_files(spark, str(output_dir)))
    assert actual == bag((doc_id, "i", document) for doc_id, document in rows)
