"""Daily job that builds, validates, publishes and delivers a day's policy, then writes history."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotcast.jobs.history import HistoryStore, ReplacementCounts
from slotcast.jobs.landing import fixed_state
from slotcast.jobs.search import SearchTarget, get_current_loads, load_and_swap_aliases
from slotcast.operators.groups import union_all
from slotcast.operators.prefilter import prefiltered_joins
from slotcast.operators.staging import scratch_scope
from slotcast.paths import StoragePath
from slotcast.plans.documents import (
    REJECTED_SCHEMA,
    RenderedPolicy,
    with_document_fields,
    render_policy,
)
from slotcast.plans.history import HISTORY_TABLES
from slotcast.plans.policy import POLICY_TABLES
from slotcast.run import Run
from slotcast.sinks.database import Database
from slotcast.sinks.partitions import PartitionedTables
from slotcast.sinks.run_log import RunLog
from slotcast.sinks.versions import VersionStore
from slotcast.sources import Source, Tables

log = logging.getLogger(__name__)

# Only the regular next-day build writes history; same-day rebuilds leave it unchanged.
HISTORY_DAY_OFFSET = 1


class OnInvalid(StrEnum):
    """How to handle policy rows whose text or extra data cannot be decoded."""

    FAIL = "fail"
    QUARANTINE = "quarantine"


class UndecodableRowsError(ValueError):
    """Raised when a strict build finds undecodable rows. Nothing is published."""

    def __init__(self, selected: int, undecodable_count: int, first_slot_id: int):
        super().__init__(
            f"{undecodable_count} of {selected} policy rows cannot be decoded, "
            f"starting with those of slot {first_slot_id}"
        )
        self.selected = selected
        self.undecodable = undecodable_count


@dataclass(frozen=True)
class RunCounts:
    """Row counts for a single run."""

    published: int
    rejected: int
    history: dict[str, ReplacementCounts] = field(default_factory=dict)

    @property
    def selected(self) -> int:
        return self.published + self.rejected

    def metrics(self) -> dict[str, int]:
        counts = {
            "selected": self.selected,
            "rejected": self.rejected,
            "published": self.published,
        }
        for table in HISTORY_TABLES:
            table_counts = self.history.get(table, ReplacementCounts())
            counts[f"{table}_deleted"] = table_counts.deleted
            counts[f"{table}_inserted"] = table_counts.inserted
        return counts


class PolicyTarget:
    """All outputs of the daily job, stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.policy = VersionStore(spark, f"{root}/policy")
        self.history = HistoryStore(spark, f"{root}/history")
        schemas = {"rejected": StructType.fromDDL(REJECTED_SCHEMA)}
        self.quarantine = PartitionedTables(
            spark, f"{root}/quarantine", schemas, ["version"]
        )
        self.runs = RunLog(spark, f"{root}/runs")
        self._deliveries = StoragePath(spark, f"{root}/deliveries")

    def deliver(self, version: str, search: SearchTarget) -> bool:
        """Idempotently load ``version`` into ``search``. Return False if it was superseded first."""
        marker_file = self._deliveries / version
        if not marker_file.exists() and self.policy.current().name == version:
            marker_file.create_text(
                "\n".join(
                    load_and_swap_aliases(
                        search, get_current_loads(self.policy, None)
                    ).values()
                )
            )
        return marker_file.exists()

    def roll_back(self, version: str, search: SearchTarget | None = None) -> None:
        """Make ``version`` current, including in ``search`` if given. Nothing else is modified.

        Raises ``UnknownVersionError`` if the version is incomplete or does not exist.
        """
        self.policy.promote(version)
        if search:
            load_and_swap_aliases(search, get_current_loads(self.policy, None))

    def rejected(self, version: str) -> DataFrame:
        """Return the rows quarantined by the run with this version name."""
        return self.quarantine.read("rejected", [(version,)])

    def inventory(self) -> DataFrame:
        """Count stored rows and distinct slots per day in the current policy and history tables."""
        policy_df = with_document_fields(
            self.policy.read(), "slot_id bigint, nudge_date string"
        )
        datasets = {
            "policy": policy_df.withColumn(
                "save_date", F.substring("nudge_date", 1, 8)
            ),
            **self.history.read(),
        }
        combined_df = union_all(
            df.select(F.lit(name).alias("dataset"), "save_date", "slot_id")
            for name, df in datasets.items()
        )
        return combined_df.groupBy(
            "dataset", F.col("save_date").alias("target_day")
        ).agg(
            F.count("*").alias("row_count"), F.count_distinct("slot_id").alias("slots")
        )

    def audit(self) -> DataFrame:
        """Reconcile each complete version with its day's history, returning one row per slot.

        A slot with documents is ``matched`` if it is in history and ``unrecorded`` otherwise. A slot
        in history with no documents is ``quarantined`` if that run rejected it and ``unpublished``
        otherwise.
        """
        version_days_df = self.list_versions().select(
            "version", F.translate("log_time", ".", "").alias("save_date")
        )
        datasets = {
            "document": with_document_fields(self.policy.read_all(), "slot_id bigint"),
            "rejected": self.quarantine.read("rejected"),
            # Safe to broadcast: one row per version, the same size as the commit log's version list.
            "recorded": self.history.read()["slot_hist"].join(
                F.broadcast(version_days_df), "save_date"
            ),
        }
        document_count, rejected_count, history_count = (
            F.count_if(F.col("trace") == name) for name in datasets
        )
        status = (
            F.when(
                document_count > 0,
                F.when(history_count > 0, "matched").otherwise("unrecorded"),
            )
            .when((history_count > 0) & (rejected_count > 0), "quarantined")
            .when(history_count > 0, "unpublished")
        )
        return (
            union_all(
                df.select("version", "slot_id", F.lit(name).alias("trace"))
                for name, df in datasets.items()
            )
            .groupBy("version", "slot_id")
            .agg(document_count.alias("documents"), status.alias("status"))
            .dropna(subset="status")
            .join(F.broadcast(version_days_df), "version")
            .select("version", "save_date", "slot_id", "documents", "status")
        )

    def list_versions(self) -> DataFrame:
        """List each policy version with its target day, document count and whether it is current."""
        current = self.policy.current()
        return self.spark.createDataFrame(
            [
                (
                    version.name,
                    version.notes["log_time"],
                    version.documents,
                    version == current,
                )
                for version in self.policy.versions().values()
            ],
            "version string, log_time string, documents bigint, is_current boolean",
        )


def require_decodable(rendered: RenderedPolicy) -> None:
    """Raise if any policy row is undecodable. Malformed slots with no policy rows are ignored."""
    undecodable_count, first_slot_id = rendered.rejected.selectExpr(
        "count(*)", "min(slot_id)"
    ).first()
    if undecodable_count:
        raise UndecodableRowsError(
            rendered.documents.count() + undecodable_count,
            undecodable_count,
            first_slot_id,
        )


def publish_policy(
    tables: Tables, target: PolicyTarget, run: Run, on_invalid: str = OnInvalid.FAIL
) -> RunCounts:
    """Write the run's documents as a new version and promote it, unless there are none.

    If an earlier attempt of this run already published the version, it is reused and the current
    version pointer is unchanged. The pointer is also unchanged if a newer policy is already current.
    """
    build_metadata = {"log_time": run.log_time, "stb_ver": run.stb_ver}
    if version := target.policy.versions().get(run.version):
        if not build_metadata.items() <= version.notes.items():
            raise FileExistsError(
                f"version {run.version} is another build: {version.notes}"
            )
        log.info("version %s is already published", run.version)
        return RunCounts(version.documents, version.notes["rejected"])

    strict = OnInvalid(on_invalid) is OnInvalid.FAIL
    with scratch_scope(), prefiltered_joins(target.spark):
        rendered = render_policy(tables, run)
        rejected_count = 0
        if strict:
            require_decodable(rendered)
        else:
            quarantine_dfs = {"rejected": rendered.rejected}
            rejected_count = target.quarantine.replace(
                [(run.version,)], quarantine_dfs
            )["rejected"]
        metadata = {**build_metadata, "rejected": rejected_count}
        version = target.policy.publish(rendered.documents, run.version, notes=metadata)
    return RunCounts(version.documents if version else 0, rejected_count)


def run_daily(
    source: Source,
    target: PolicyTarget,
    run: Run,
    on_invalid: str = OnInvalid.FAIL,
    search: SearchTarget | None = None,
    database: Database | None = None,
) -> RunCounts:
    """Publish the policy and, for a next-day build, overwrite that day in the history tables.

    All steps read one consistent snapshot of the source. If ``search`` is given, the policy is
    delivered there and history is written only after it is live. If ``database`` is given, the day's
    history is then mirrored to it. Errors propagate, and retrying with the same ``run`` completes
    the remaining steps.
    """
    with fixed_state(target.spark, source, POLICY_TABLES) as tables:
        counts = publish_policy(tables, target, run, on_invalid)
        if not counts.published:
            log.warning(
                "no documents for %s: the published policy and history stay", run.day
            )
        elif search and not target.deliver(run.version, search):
            log.warning(
                "version %s was displaced before it went live: history stays",
                run.version,
            )
        elif run.day_offset == HISTORY_DAY_OFFSET:
            history_counts = target.history.replace_days(tables, [run.day], run.clock)
            counts = RunCounts(counts.published, counts.rejected, history_counts)
            if database:
                target.history.mirror_day(run.day, database)
    target.runs.record(run, counts.metrics())
    return counts
