"""Apply slot and segment edits to a stored policy incrementally, without a full rebuild."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.groups import latest_per_key
from slotcast.operators.staging import materialize, materialize_all, scratch_scope
from slotcast.plans.slots import fan_out, filter_tables_by_slots, select_active
from slotcast.run import Run
from slotcast.sinks.deltas import DELTA_COLUMN, MAX_DELTAS, DeltaTables, Frames
from slotcast.sinks.files import create_empty_df
from slotcast.sources import SCHEMAS, Tables, overlay

ROW_SCHEMA = (
    "slot_id bigint, seg_id bigint, stb_group string, stb_model string, start_dt string, "
    "end_dt string"
)

# Primary key of each editable table.
KEY_BY_TABLE = {"slot": "slot_id", "seg": "seg_id"}


@dataclass(frozen=True)
class ChangeBatch:
    """A batch of full-row upserts (one per id) and deleted ids. Deletes take precedence."""

    slots: DataFrame | None = None
    deleted_slots: DataFrame | None = None
    segments: DataFrame | None = None
    deleted_segments: DataFrame | None = None

    def edits(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return one row per affected id, with a ``deleted`` flag, for each editable table."""
        changes_by_table = {
            "slot": (self.slots, self.deleted_slots),
            "seg": (self.segments, self.deleted_segments),
        }
        edits = {}
        for table, key in KEY_BY_TABLE.items():
            empty_df = create_empty_df(spark, SCHEMAS[table])
            saved_df, deleted_df = (
                empty_df if df is None else df for df in changes_by_table[table]
            )
            tombstones_df = (
                deleted_df.select(key).distinct().withColumn("deleted", F.lit(True))
            )
            upserts_df = _exclude_ids(saved_df, tombstones_df, key).withColumn(
                "deleted", F.lit(False)
            )
            edits[table] = upserts_df.unionByName(
                tombstones_df, allowMissingColumns=True
            )
        return edits


def _exclude_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    return df.join(ids_df.select(key), key, "left_anti")


def _apply_edits(df: DataFrame, edits_df: DataFrame, key: str) -> DataFrame:
    return _exclude_ids(df, edits_df, key).unionByName(
        edits_df.where(~F.col("deleted")).drop("deleted")
    )


class IncrementalPolicyStore:
    """Slot targeting for the run date, stored as an initial build plus one delta per batch.

    A delta holds the batch's edits and the rebuilt rows of the edited slots and segments. An edit
    supersedes all earlier rows for its id; no other rows are rewritten. Because the edits are
    persisted, ``tables`` can remain the initial build's snapshot for every later batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Tables,
        run: Run,
        max_deltas: int = MAX_DELTAS,
    ):
        schemas = {
            table: f"{SCHEMAS[table].toDDL()}, deleted boolean"
            for table in KEY_BY_TABLE
        }
        self._store = DeltaTables(
            spark, root, {"rows": ROW_SCHEMA, **schemas}, self._settle, max_deltas
        )
        self._spark = spark
        self._tables = tables
        self._run = run

    @staticmethod
    def _settle(deltas: Frames) -> Frames:
        policy_df = deltas["rows"]
        for table, key in KEY_BY_TABLE.items():
            edits_df = (
                deltas[table].select(key, DELTA_COLUMN).toDF("edited_id", "edited_in")
            )
            is_superseded = (F.col(key) == F.col("edited_id")) & (
                F.col(DELTA_COLUMN) < F.col("edited_in")
            )
            policy_df = policy_df.join(edits_df, is_superseded, "left_anti")
        latest_edits = {
            name: latest_per_key(deltas[name], [key], DELTA_COLUMN)
            for name, key in KEY_BY_TABLE.items()
        }
        return {"rows": policy_df, **latest_edits}

    def read(self) -> DataFrame:
        """Return the current rows, which match a full rebuild from the edited tables."""
        return self._store.read()["rows"]

    def build(self) -> int:
        """Reset the store to a full build and return its row count."""
        empty_edits = ChangeBatch().edits(self._spark)
        return self._store.reset({"rows": self._rows(self._tables), **empty_edits})[
            "rows"
        ]

    def apply(self, changes: ChangeBatch) -> int:
        """Replace the rows of the changed slots and segments and return the inserted row count."""
        with scratch_scope():
            edits = changes.edits(self._spark)
            edits = dict(zip(edits, materialize_all(*edits.values())))
            rebuilt_df = self._rows(self._affected_tables(edits))
            return self._store.append({"rows": rebuilt_df, **edits})["rows"]

    def _affected_tables(self, edits: Frames) -> Tables:
        """Return the source with all edits applied, filtered to the links ``edits`` affect."""
        stored_tables = self._store.read()
        edited_tables = {
            table: _apply_edits(
                _apply_edits(self._tables[table], stored_tables[table], key),
                edits[table],
                key,
            )
            for table, key in KEY_BY_TABLE.items()
        }
        links_df = self._tables["slot_seg"]
        slot_links_df = links_df.join(edits["slot"], "slot_id", "left_semi")
        segment_links_df = links_df.join(edits["seg"], "seg_id", "left_semi")
        affected_df = materialize(
            slot_links_df.unionByName(
                _exclude_ids(segment_links_df, edits["slot"], "slot_id")
            )
        )
        return filter_tables_by_slots(
            overlay(self._tables, slot_seg=affected_df, **edited_tables), affected_df
        )

    def _rows(self, tables: Tables) -> DataFrame:
        return fan_out(select_active(tables["slot"], self._run), tables)
