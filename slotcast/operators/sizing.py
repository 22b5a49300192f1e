"""Limit partition sizes for narrow rows that consist mostly of ids.

Spark sizes tasks by compressed bytes. Ids take a few bytes on disk but many times that in a hash
table or a sort, and more still once arrays of them are exploded. With Spark's default sizes and a
fixed number of shuffle partitions, memory per task would therefore grow with the tables.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from slotcast.operators.staging import scratch_scope
from slotcast.session import concurrently, get_shuffle_partitions

ROWS_PER_TASK = 200_000
BYTES_PER_TASK = 8 << 20

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`scratch_scope` that scales the partition count with the size of ``inputs``.

    The inputs are counted, so they should be read directly from storage. The session config is
    overridden for the duration of the block, except for settings that already give smaller tasks.
    """
    spark = inputs[0].sparkSession
    total_rows = sum(concurrently(spark, DataFrame.count, inputs))
    original_conf = {
        name: spark.conf.get(name)
        for name in (_SHUFFLE_PARTITIONS_SETTING, *_PARTITION_SIZE_SETTINGS)
    }
    try:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING,
            max(get_shuffle_partitions(spark), total_rows // ROWS_PER_TASK),
        )
        for name in _PARTITION_SIZE_SETTINGS:
            spark.conf.set(name, min(_parse_bytes(original_conf[name]), BYTES_PER_TASK))
        with scratch_scope() as materialize_result:
            yield materialize_result
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
