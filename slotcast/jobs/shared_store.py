"""Publish to a shared store partitioned by software version and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotcast.jobs.daily import OnInvalid, require_decodable
from slotcast.jobs.history import ReplacementCounts
from slotcast.operators.prefilter import prefiltered_joins
from slotcast.operators.staging import scratch_scope
from slotcast.plans.documents import REJECTED_SCHEMA, render_policy
from slotcast.run import Run
from slotcast.sinks.files import DOCUMENT_FILE_SCHEMA
from slotcast.sinks.partitions import PartitionedTables
from slotcast.sinks.run_log import RunLog
from slotcast.sources import Tables


class SharedPolicyStore:
    """Documents and rejected rows, partitioned by ``stb_ver`` and ``log_time``.

    This is the alternative to versioned publishing for readers that filter by day themselves.
    """

    def __init__(self, spark: SparkSession, root: str):
        schemas = {
            "documents": DOCUMENT_FILE_SCHEMA,
            "rejected": StructType.fromDDL(REJECTED_SCHEMA),
        }
        self.store = PartitionedTables(spark, root, schemas, ["stb_ver", "log_time"])
        self.runs = RunLog(spark, f"{root}/runs")

    def documents(self) -> DataFrame:
        return self.store.read("documents")

    def rejected(self) -> DataFrame:
        return self.store.read("rejected")

    def replace_day(
        self, tables: Tables, run: Run, on_invalid: str = OnInvalid.FAIL
    ) -> ReplacementCounts:
        """Overwrite the partition for the run's version and day, even if it has no documents."""
        partitions = [(run.stb_ver, run.log_time)]
        deleted_count = self.store.count(partitions)["documents"]
        with scratch_scope(), prefiltered_joins(self.store.spark):
            rendered = render_policy(tables, run)
            if OnInvalid(on_invalid) is OnInvalid.FAIL:
                require_decodable(rendered)
            written_counts = self.store.replace(partitions, rendered._asdict())
        counts = dict(
            deleted=deleted_count,
            written=written_counts["documents"],
            rejected=written_counts["rejected"],
        )
        self.runs.record(run, counts)
        return ReplacementCounts(deleted_count, written_counts["documents"])
