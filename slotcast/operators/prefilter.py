"""Use runtime Bloom filters to drop non-matching rows before a join's shuffle.

One day's slots are a small fraction of all slots, but still too many to broadcast. Joining them
would shuffle and sort the entire other table only to discard most of it. Spark can push a Bloom
filter of the join keys into that table's scan, but by default only for scans of at least 10 GB.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BLOOM_FILTER_PREFIX = "spark.sql.optimizer.runtime.bloomFilter."

# Each filter is fixed at 4 MB, so more keys mean more false positives for the join to drop.
_BLOOM_FILTER_SETTINGS = {
    _BLOOM_FILTER_PREFIX + "applicationSideScanSizeThreshold": "1m",
    _BLOOM_FILTER_PREFIX + "creationSideThreshold": "2g",
    _BLOOM_FILTER_PREFIX + "numBits": 32 << 20,
    _BLOOM_FILTER_PREFIX + "expectedNumItems": 12_000_000,
    _BLOOM_FILTER_PREFIX + "maxNumItems": 12_000_000,
}


@contextmanager
def prefiltered_joins(spark: SparkSession) -> Iterator[None]:
    """Enable Bloom filtering for shuffle joins where one side is filtered by a comparison.

    Results are unaffected. The session config is overridden for the duration of the block.
    """
    original_conf = {name: spark.conf.get(name) for name in _BLOOM_FILTER_SETTINGS}
    try:
        for name, value in _BLOOM_FILTER_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
