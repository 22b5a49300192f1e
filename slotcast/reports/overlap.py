"""Reports on segments with overlapping audiences, which cause duplicate messages for viewers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.components import connected_components
from slotcast.operators.cooccurrence import count_cooccurrences
from slotcast.operators.groups import compute_set_digests, with_group_totals
from slotcast.operators.similarity import find_similar_sets
from slotcast.operators.staging import frees_scratch, materialize
from slotcast.plans.audience import (
    get_current_devices,
    collect_segment_sets,
    count_segment_devices,
    materialize_memberships,
)
from slotcast.plans.slots import get_live_segments
from slotcast.sources import Source, open_tables

DEFAULT_JACCARD_THRESHOLD = Fraction(1, 2)


def _jaccard() -> Column:
    return F.col("shared") / (F.col("devices_a") + F.col("devices_b") - F.col("shared"))


def _build_weighted_sets(memberships: DataFrame) -> DataFrame:
    return collect_segment_sets(memberships).select(
        F.col("segments").alias("items"), F.lit(1).alias("weight")
    )


def _find_similar_segments(memberships: DataFrame, threshold: Fraction) -> DataFrame:
    return find_similar_sets(
        memberships.selectExpr("seg_id AS set_id", "stb_id AS member"), threshold
    )


def segment_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shared device count and Jaccard index of each overlapping live segment pair."""
    memberships = materialize_memberships(open_tables(spark, source))
    segment_sizes = materialize(count_segment_devices(memberships))
    return (
        count_cooccurrences(_build_weighted_sets(memberships))
        .toDF("seg_a", "seg_b", "shared")
        .join(segment_sizes.toDF("seg_a", "devices_a"), "seg_a")
        .join(segment_sizes.toDF("seg_b", "devices_b"), "seg_b")
        .select(
            "seg_a",
            "seg_b",
            "devices_a",
            "devices_b",
            "shared",
            _jaccard().alias("jaccard"),
        )
    )


@frees_scratch
def approx_similar_segments(
    spark: SparkSession, source: Source, threshold: Fraction = DEFAULT_JACCARD_THRESHOLD
) -> DataFrame:
    """Find segment pairs with near-duplicate audiences without computing every overlap.

    Candidate pairs come from a filter with no false negatives and are then verified, so the
    reported similarity is the exact Jaccard index.
    """
    similar_pairs = _find_similar_segments(
        materialize_memberships(open_tables(spark, source)), threshold
    )
    segment_pairs = similar_pairs.toDF(
        "seg_a", "seg_b", "devices_a", "devices_b", "shared"
    )
    return segment_pairs.withColumn("similarity", _jaccard()).drop("shared")


@frees_scratch
def segment_families(
    spark: SparkSession, source: Source, threshold: Fraction = DEFAULT_JACCARD_THRESHOLD
) -> DataFrame:
    """Cluster near-duplicate live segments transitively; ``keeper_id`` is a cluster's largest."""
    tables = open_tables(spark, source)
    memberships = materialize_memberships(tables)
    # Map exact duplicates to one canonical segment, since comparing them pairwise is quadratic.
    audience_digests = materialize(
        compute_set_digests(memberships, "seg_id", F.col("stb_id"))
    )
    exact_duplicates = materialize(
        with_group_totals(
            audience_digests, ["digest"], F.min("seg_id").alias("original")
        )
        .where(F.col("seg_id") != F.col("original"))
        .select("seg_id", "original")
    )
    similar_pairs = _find_similar_segments(
        memberships.join(exact_duplicates, "seg_id", "left_anti"), threshold
    )
    components = connected_components(
        similar_pairs.select("a", "b").union(exact_duplicates)
    )

    segments = (
        get_live_segments(tables)
        .join(audience_digests, "seg_id", "left")
        .join(components.toDF("seg_id", "component"), "seg_id", "left")
        .select(
            "seg_id",
            F.coalesce("size", F.lit(0)).alias("devices"),
            F.coalesce("component", "seg_id").alias("component"),
        )
    )
    return with_group_totals(
        materialize(segments),
        ["component"],
        F.min("seg_id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.min_by("seg_id", F.struct(-F.col("devices"), "seg_id")).alias("keeper_id"),
    ).drop("component")


@frees_scratch
def segment_rules(
    spark: SparkSession,
    source: Source,
    min_support: Fraction = Fraction(1, 200),
    min_confidence: Fraction = DEFAULT_JACCARD_THRESHOLD,
) -> DataFrame:
    """Mine association rules between segments (A => C, or A and B => C) to simplify targeting.

    Itemsets are counted level by level, Apriori-style, and only extended from frequent subsets.
    """
    tables = open_tables(spark, source)
    total_devices = get_current_devices(tables).count()
    is_frequent = (
        F.col("devices") * min_support.denominator
        >= total_devices * min_support.numerator
    )

    memberships = materialize_memberships(tables)
    frequent_segments = materialize(
        count_segment_devices(memberships).where(is_frequent)
    )
    baskets = materialize(
        _build_weighted_sets(memberships.join(frequent_segments, "seg_id", "left_semi"))
        .groupBy("items")
        .agg(F.sum("weight").alias("weight"))
    )
    frequent_pairs = materialize(
        count_cooccurrences(baskets).toDF("a", "b", "devices").where(is_frequent)
    )
    # At most (average set size / min_support) segments are frequent, which bounds these lists.
    frequent_extensions = materialize(
        frequent_pairs.groupBy(F.col("a").alias("first")).agg(
            F.collect_list("b").alias("companions")
        )
    )
    conditional_baskets = (
        baskets.withColumn("first", F.explode("items"))
        .join(frequent_extensions, "first")
        .withColumn("items", F.array_intersect("items", "companions"))
    )
    triple_counts = count_cooccurrences(conditional_baskets, ["first"]).toDF(
        "a", "b", "c", "devices"
    )
    frequent_triples = triple_counts.where(is_frequent)

    candidate_rules = frequent_pairs.selectExpr(
        "stack(2, array(a), b, array(b), a) AS (leading, then_seg)", "devices"
    ).union(
        frequent_triples.selectExpr(
            "stack(3, array(a, b), c, array(a, c), b, array(b, c), a)", "devices"
        )
    )
    antecedents = frequent_segments.selectExpr(
        "array(seg_id) AS leading", "devices AS leading_devices"
    ).union(frequent_pairs.selectExpr("array(a, b)", "devices"))
    rule_devices = F.col("devices")
    antecedent_devices = F.col("leading_devices")
    return (
        candidate_rules.join(antecedents, "leading")
        .join(frequent_segments.toDF("then_seg", "then_devices"), "then_seg")
        .where(
            rule_devices * min_confidence.denominator
            >= antecedent_devices * min_confidence.numerator
        )
        .select(
            F.concat_ws(",", "leading").alias("if_segs"),
            "then_seg",
            "devices",
            (rule_devices / antecedent_devices).alias("confidence"),
            (
                rule_devices
                / antecedent_devices
                * total_devices
                / F.col("then_devices")
            ).alias("lift"),
        )
    )
