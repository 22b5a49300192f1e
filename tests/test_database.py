"""Tests for the JDBC source and sink, using in-memory Derby in Spark's JVM. No port is opened."""

import json

import pytest

from slotcast.cli import main
from slotcast.jobs import daily, landing
from slotcast.jobs.daily import OnInvalid, PolicyTarget, run_daily
from slotcast.jobs.history import HistoryStore, ReplacementCounts
from slotcast.jobs.landing import SourceChangedError, land_snapshot
from slotcast.plans.history import HISTORY_TABLES
from slotcast.reports.policy import policy_rows
from slotcast.run import EXAMPLE_RUN as RUN
from slotcast.sinks.database import Database
from slotcast.sources import SCHEMAS, JdbcSource, open_tables, overlay
from slotcast.sources.jdbc import resolve_jdbc_connection
from tests.support import bag, report, slot


def get_column_ddl(table: str) -> str:
    return SCHEMAS[table].toDDL().replace("STRING", "VARCHAR(200)")


def literal(value) -> str:
    if value is None:
        return "NULL"
    return f"'{value}'" if isinstance(value, str) else str(value)


@pytest.fixture
def url(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


@pytest.fixture
def files(spark, source_of):
    source = source_of(
        slot=[slot(slot_id, text_id=slot_id % 3 or None) for slot_id in range(20)],
        slot_seg=[(None, 1), *((slot_id, slot_id % 3) for slot_id in range(25))],
        slot_stb_model=[(1, "G0"), (12, None)],
        stb_info=[report("가", seq * seq, "1,2") for seq in range(-5, 30)],
    )
    return open_tables(spark, source)


@pytest.fixture
def names(spark, url, files):
    """Load the source files into the database and return the qualified table names."""
    with Database(spark, url).transaction() as execute:
        for table, df in files.items():
            execute(f"CREATE TABLE admin.{table} ({get_column_ddl(table)})")
            for row in df.collect():
                execute(
                    f"INSERT INTO admin.{table} VALUES ({', '.join(map(literal, row))})"
                )
    return {table: f"admin.{table}" for table in SCHEMAS}


@pytest.fixture
def database(spark, url):
    sink = Database(spark, url, connections=2)
    with sink.transaction() as execute:
        for table, source_table in HISTORY_TABLES.items():
            execute(
                f"CREATE TABLE {table} (save_date VARCHAR(8), {get_column_ddl(source_table)})"
            )
    return sink


def test_jdbc_source_matches_file_source(spark, url, files, names, tmp_path):
    names["stb_info"] = "(SELECT * FROM admin.stb_info)"
    jdbc_source = JdbcSource(spark, url, names=names, connections=4)

    for table, df in files.items():
        assert (jdbc_source[table].dtypes, bag(jdbc_source[table])) == (
            df.dtypes,
            bag(df),
        )
    assert jdbc_source["stb_info"].rdd.getNumPartitions() == 4
    assert (
        bag(policy_rows(spark, jdbc_source))
        == bag(policy_rows(spark, files))
        != bag([])
    )

    (tmp_path / "admin.json").write_text(json.dumps({"url": url, "names": names}))
    main(
        [
            "extract",
            "--source",
            f"{tmp_path}/admin.json",
            "--target",
            f"{tmp_path}/extract",
        ]
    )
    assert bag(spark.read.parquet(f"{tmp_path}/extract").drop("range_no")) == bag(
        files["stb_info"]
    )


def test_source_change_after_snapshot_does_not_affect_documents_or_history(
    spark, url, names, database, tmp_path, monkeypatch
):
    original_publish = daily.publish_policy

    def delete_slots_and_publish(*args):
        with database.transaction() as execute:
            execute("DELETE FROM admin.slot")
        return original_publish(*args)

    monkeypatch.setattr(daily, "publish_policy", delete_slots_and_publish)
    source = JdbcSource(spark, url, names=names, connections=2)
    target = PolicyTarget(spark, str(tmp_path))
    assert (
        run_daily(
            source, target, RUN, OnInvalid.QUARANTINE, database=database
        ).published
        == 8
    )
    assert database.read("slot_hist", "slot_id").count() == 20


@pytest.mark.parametrize(
    "revision_query", [None, "SELECT MAX(seg_id) AS saves FROM admin.slot_seg"]
)
def test_source_change_during_snapshot_raises(
    spark, url, names, tmp_path, monkeypatch, revision_query
):
    original_concurrently = landing.concurrently

    def update_source_after_each_step(*args):
        results = original_concurrently(*args)
        with Database(spark, url).transaction() as execute:
            execute("UPDATE admin.slot_seg SET seg_id = seg_id + 1 WHERE slot_id = 2")
        return results

    source = JdbcSource(
        spark, url, names=names, connections=2, revision_query=revision_query
    )
    assert (
        land_snapshot(spark, source, f"{tmp_path}/calm", ["slot_seg"])[
            "slot_seg"
        ].count()
        == 26
    )
    monkeypatch.setattr(landing, "concurrently", update_source_after_each_step)
    with pytest.raises(SourceChangedError):
        land_snapshot(spark, source, f"{tmp_path}/disturbed", ["slot_seg"])


def test_mariadb_url_uses_mysql_dialect_for_identifier_quoting(spark):
    url, properties = resolve_jdbc_connection(
        "jdbc:mariadb://db.example/admin?useSsl=true", {"user": "u"}
    )
    assert url == "jdbc:mysql://db.example/admin?useSsl=true&permitMysqlScheme"
    assert properties == {"user": "u", "driver": "org.mariadb.jdbc.Driver"}
    assert (
        spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier("a")
        == "`a`"
    )


def test_history_is_mirrored_atomically_per_day(spark, url, files, database, tmp_path):
    history = HistoryStore(spark, f"{tmp_path}/history")

    def read_mirrored_tables():
        return [bag(spark.read.jdbc(url, table)) for table in HISTORY_TABLES]

    history.replace_days(files, ["20240114", "20240115"], "120000")
    for day in history.days():
        history.mirror_day(day, database)
    initial_history = list(map(bag, history.read().values()))
    assert read_mirrored_tables() == initial_history

    filtered_tables = overlay(files, slot=files["slot"].where("slot_id < 5"))
    history.replace_days(filtered_tables, ["20240115"], "120000")
    with pytest.raises(Exception, match="does not exist"):
        history.mirror_day(
            "20240115", Database(spark, url, names={"slot_stb_model_hist": "gone"})
        )
    assert read_mirrored_tables() == initial_history

    assert history.mirror_day("20240115", database)["slot_hist"] == ReplacementCounts(
        20, 5
    )
    assert history.mirrors.state()["slot_hist"] == {"deleted": 20, "inserted": 5}
    history.delete_day("20240114")
    history.mirror_day("20240114", database)
    assert (
        read_mirrored_tables()
        == list(map(bag, history.read().values()))
        != initial_history
    )
    assert spark.read.jdbc(url, "SYS.SYSTABLES").where("TABLETYPE = 'T'").count() == 3
