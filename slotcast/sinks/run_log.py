"""Row count metrics for completed runs, stored as a table for monitoring."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from slotcast.paths import StoragePath
from slotcast.run import Run

log = logging.getLogger(__name__)

_SCHEMA = (
    "version string, attempt int, stb_ver string, target_day string, metric string, "
    "row_count bigint"
)


class RunLog:
    """Stores one small JSON Lines file per completed run. A rerun increments ``attempt``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = StoragePath(spark, root)

    def record(self, run: Run, row_counts: Mapping[str, int]) -> None:
        log.info("run %s for %s: %s", run.version, run.day, row_counts)
        labels = {"version": run.version, "stb_ver": run.stb_ver, "target_day": run.day}
        for attempt in count(1):
            lines = "".join(
                json.dumps(
                    dict(labels, attempt=attempt, metric=metric, row_count=row_count)
                )
                + "\n"
                for metric, row_count in row_counts.items()
            )
            if (self._root / f"{run.version}-{run.stb_ver}-{attempt}.json").create_text(
                lines
            ):
                return

    def read(self) -> DataFrame:
        """Return one row per run attempt and metric."""
        return self._spark.read.json(
            [str(self._root)] if self._root.exists() else [], _SCHEMA
        )
