"""An exact Jaccard similarity join that avoids computing every pairwise overlap.

It uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): with members ordered by the
number of sets containing them, two similar sets must share one of their rarest members. Very
frequent members come last in that order, so they do not generate candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.operators.cooccurrence import count_cooccurrences
from slotcast.operators.groups import with_group_totals
from slotcast.operators.staging import materialize


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(a, b, size_a, size_b, shared)`` for sets ``a < b`` that meet the Jaccard threshold.

    ``members`` must contain distinct ``(set_id, member)`` rows and is read several times.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")

    def meets_threshold(intersection_size: Column) -> Column:
        union_size = F.col("size_a") + F.col("size_b") - intersection_size
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    members_with_freq = with_group_totals(
        members, ["member"], F.count("*").alias("spread")
    )
    prefixes = materialize(_compute_prefix_cutoffs(members_with_freq, threshold))
    inverted_index = (
        members_with_freq.join(prefixes, "set_id")
        .where(F.col("spread") <= F.col("cutoff"))
        .groupBy("member")
        .agg(
            F.sort_array(F.collect_list("set_id")).alias("items"),
            F.lit(1).alias("weight"),
        )
    )
    # The overlap is exact up to the lower cutoff. The rest is bounded by that set's suffix size.
    max_suffix_overlap = F.when(
        F.col("cutoff_a") <= F.col("cutoff_b"), F.col("skipped_a")
    ).otherwise(F.col("skipped_b"))
    candidates = materialize(
        count_cooccurrences(inverted_index)
        .join(prefixes.toDF("a", "size_a", "cutoff_a", "skipped_a"), "a")
        .join(prefixes.toDF("b", "size_b", "cutoff_b", "skipped_b"), "b")
        .where(
            meets_threshold(
                F.least(F.col("together") + max_suffix_overlap, "size_a", "size_b")
            )
        )
        .select("a", "b", "size_a", "size_b")
    )
    incidence = members.select("set_id", "member")
    return (
        candidates.join(incidence.toDF("a", "member"), "a")
        .join(incidence.toDF("b", "member"), ["b", "member"], "left_semi")
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .where(meets_threshold(F.col("shared")))
    )


def _compute_prefix_cutoffs(
    members_with_freq: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(set_id, size, cutoff, skipped)``, describing each set's prefix.

    The cutoff is the lowest member frequency above which too few members remain to meet the
    threshold. It comes from a frequency histogram, which avoids ranking a large set's members.
    """
    set_window = Window.partitionBy("set_id")
    set_size = F.sum("count").over(set_window)
    suffix_size = set_size - F.sum("count").over(set_window.orderBy("spread"))
    return (
        members_with_freq.groupBy("set_id", "spread")
        .count()
        .withColumns({"size": set_size, "skipped": suffix_size})
        .where(
            F.col("skipped") * threshold.denominator
            < F.col("size") * threshold.numerator
        )
        .groupBy("set_id", "size")
        .agg(F.min("spread").alias("cutoff"), F.max("skipped").alias("skipped"))
    )
