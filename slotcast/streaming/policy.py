"""Render policy documents for newly saved slots without waiting for a rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from slotcast.operators.batches import BatchKeys
from slotcast.operators.staging import materialize_all, scratch_scope
from slotcast.plans.documents import (
    REJECTED_SCHEMA,
    RenderedPolicy,
    with_document_fields,
    render_policy,
)
from slotcast.plans.slots import select_active
from slotcast.run import Run
from slotcast.sinks.deltas import MAX_DELTAS, DeltaTables
from slotcast.sources import Tables, overlay
from slotcast.streaming.feeds import create_checkpointed_writer

_LINK_TABLES = ("slot_seg", "slot_stb_model")


class StreamingPolicy:
    """The documents and rejected rows produced from one day's stream of slots.

    Each micro-batch is committed together with its batch ID, so replays do not append duplicates.
    """

    def __init__(self, spark: SparkSession, root: str, max_deltas: int = MAX_DELTAS):
        schemas = {"documents": "document string", "rejected": REJECTED_SCHEMA}
        self._store = DeltaTables(
            spark, root, schemas, lambda deltas: deltas, max_deltas
        )
        self.root = root

    def read(self) -> RenderedPolicy:
        return RenderedPolicy(**self._store.read())

    def per_slot(self) -> DataFrame:
        """Count the stored ``documents`` and ``rejected`` rows for each slot that has output."""
        documents_df, rejected_df = self.read()
        slot_ids_df = with_document_fields(documents_df, "slot_id bigint")
        served_df = slot_ids_df.selectExpr("slot_id", "true AS served")
        return (
            served_df.union(rejected_df.selectExpr("slot_id", "false AS served"))
            .groupBy("slot_id")
            .agg(
                F.count_if("served").alias("documents"),
                F.count_if(~F.col("served")).alias("rejected"),
            )
        )

    def follow(self, slots_df: DataFrame, tables: Tables, run: Run) -> DataStreamWriter:
        """Return a writer that renders each micro-batch of slots against the static ``tables``.

        The link tables are sorted by ``slot_id`` once, so each batch scans only its own key range.
        """
        link_dfs = materialize_all(
            *(tables[name].orderBy("slot_id") for name in _LINK_TABLES)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._store.has_batch(batch_id):
                return
            with scratch_scope():
                active_keys = BatchKeys(select_active(batch_df, run), "slot_id")
                batch_links = dict(zip(_LINK_TABLES, map(active_keys.narrow, link_dfs)))
                rendered = render_policy(
                    overlay(tables, slot=batch_df, **batch_links), run
                )
                self._store.append(rendered._asdict(), batch=batch_id)

        return create_checkpointed_writer(slots_df, self.root).foreachBatch(
            process_batch
        )
