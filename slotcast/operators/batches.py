"""Look up a batch's keys in a large stored table without shuffling that table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.operators.staging import materialize

MAX_BROADCAST_KEYS = 250_000


class BatchKeys:
    """The distinct non-null values of a batch's ``key`` column, materialized in scratch storage."""

    def __init__(
        self, batch: DataFrame, key: str, max_broadcast_keys: int = MAX_BROADCAST_KEYS
    ):
        self._key = key
        self._keys = materialize(batch.select(key).dropna().distinct())
        num_keys, self._low, self._high = self._keys.agg(
            F.count("*"), F.min(key), F.max(key)
        ).first()
        self._is_small = num_keys <= max_broadcast_keys

    def sized(self, df: DataFrame) -> DataFrame:
        """Add a sort-merge join hint to a DataFrame with one row per key if the batch is large.

        Keys compress so well that Spark would otherwise broadcast millions of them.
        """
        return df if self._is_small else df.hint("merge")

    def narrow(self, stored_df: DataFrame) -> DataFrame:
        """Filter stored rows to the batch's keys, with rare false positives from hash collisions.

        The key range is pushed down to the scan, which enables data skipping on a sorted table.
        A broadcast semi join on 8-byte key hashes then filters the rows on the map side. A shuffle
        join is used only if the batch has too many keys to broadcast.
        """
        key_hashes = self._keys.select(F.xxhash64(self._key).alias("_wanted"))
        return stored_df.where(
            F.col(self._key).between(F.lit(self._low), F.lit(self._high))
        ).join(
            F.broadcast(key_hashes) if self._is_small else self.sized(key_hashes),
            F.xxhash64(self._key) == F.col("_wanted"),
            "left_semi",
        )
