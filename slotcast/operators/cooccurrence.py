"""Count the sets in which each pair of items co-occurs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.session import get_shuffle_partitions

ITEMS_PER_BLOCK = 32


def count_cooccurrences(sets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``(a, b, together)`` with ``a < b`` from rows of ascending ``items`` and a ``weight``.

    Computes the sparse product of the incidence matrix with itself using stripes instead of a
    self-join. Large sets are split into stripes across tasks, identical stripes are merged, and
    pairs are aggregated on the map side, so only stripes and partial sums are shuffled.
    Counts are computed separately for each group in ``group_cols``.
    """
    last_start = F.size("items") - 1
    stripe_starts = F.explode(F.sequence(F.lit(1), last_start, F.lit(ITEMS_PER_BLOCK)))
    stripes = (
        sets.where(last_start > 0)
        .withColumn("start", stripe_starts)
        .groupBy(
            *group_cols, F.slice("items", "start", F.size("items")).alias("stripe")
        )
        .agg(F.sum("weight").alias("weight"))
        # Stripes are small but expensive to expand, so stop AQE from coalescing them by size.
        .repartition(get_shuffle_partitions(sets.sparkSession), *group_cols, "stripe")
    )
    item_a = F.posexplode(F.slice("stripe", 1, ITEMS_PER_BLOCK)).alias("position", "a")
    item_b = F.explode(F.slice("stripe", F.col("position") + 2, F.size("stripe")))
    return (
        stripes.select("*", item_a)
        .withColumn("b", item_b)
        .groupBy(*group_cols, "a", "b")
        .agg(F.sum("weight").alias("together"))
    )
