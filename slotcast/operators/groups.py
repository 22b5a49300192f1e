"""Grouped operations that use map-side aggregation, so no task receives an entire skewed group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.staging import materialize
from slotcast.session import get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def merge_group(spark: SparkSession) -> Column:
    """Return a grouping key for merging sketches in two stages, so no task receives all of them."""
    return (F.spark_partition_id() % isqrt(get_shuffle_partitions(spark))).alias(
        "merge_group"
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_col``."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(df.columns)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto every row, avoiding a window's single task per group.

    ``df`` is read twice, so it should be cheap to compute or materialized. Keys must not be null.
    """
    return df.join(materialize(df.groupBy(*keys).agg(*aggregates)), list(keys))


def compute_set_digests(members: DataFrame, key: str, member: Column) -> DataFrame:
    """Return ``(key, size, digest)``, where keys with identical member sets share a digest.

    The digest is an order-independent XOR of 128 hash bits per member, so sets of any size can be
    compared without collecting them. Members must be non-null and unique within each key.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), member)) for seed in (1, 2)]
    size = F.count("*")
    digest = F.concat_ws(":", size, *hashes)
    return members.groupBy(key).agg(size.alias("size"), digest.alias("digest"))
