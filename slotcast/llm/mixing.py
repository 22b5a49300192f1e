"""Resample sources to target weights with systematic sampling, using only DataFrame functions.

Each source gets a target word count, which determines the expected number of copies of each of its
documents. The cumulative sum of these expectations is shifted by one random offset per source, and
a document is emitted once for every integer in its interval. Because documents are sorted by size,
a source deviates from its target by less than the size of its largest document.

Cumulative sums use ``scan_groups``, so neither a very large source nor a very large number of
sources ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.frames import (
    WORD_PATTERN,
    AnnotatedFrame,
    document_key,
    join_results,
    temp_column_name,
    text_or_empty,
    workspace,
)
from slotcast.operators.ordered import before, group_total, scan_groups
from slotcast.operators.staging import materialize

# Decimal sums are exact, so the result does not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(18, 12)"


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for allocating ``budget`` times the corpus word count across sources.

    ``weights`` is either a mapping from source name to weight, where unlisted sources get zero, or
    a sequence assigned round-robin to the sources in code point order, nulls last. Each source is
    capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not self.weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add ``size`` (word count), the per-source ``source_size`` and ``target``, and ``copies``.

    A null ``source`` is treated as its own source, and a source with no words gets no copies. Rows
    with the same id, text and source are sampled together as one larger document. Ties in size are
    broken by id.
    """
    return _join_mix_plan(docs, mixture).with_columns(
        "size", "source_size", "target", "copies"
    )


def resample_sources(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each row, unchanged, ``copies`` times as computed by :func:`plan_mix`."""
    planned = _join_mix_plan(docs, mixture)
    copy_col = temp_column_name()
    repeats = F.explode(F.array_repeat(F.lit(0), planned["copies"].cast("int")))
    return planned.with_columns(**{copy_col: repeats}).drop(copy_col)


def _join_mix_plan(docs: DataFrame, mixture: MixtureConfig) -> AnnotatedFrame:
    key = document_key(
        F.struct(F.col("source").cast("string").alias("name")).alias("source")
    )
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    with workspace(docs.sparkSession) as persist_result:
        doc_sizes = materialize(
            docs.groupBy(key.alias("key"), size.alias("size"))
            .count()
            .select(
                "key",
                "key.source",
                "size",
                (F.col("size") * F.col("count")).alias("words"),
            )
        )
        sources = doc_sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
        expected_copies = F.coalesce(
            F.try_divide("target", "source_size"), F.lit(0)
        ).cast(_DECIMAL_TYPE)
        cumulative = scan_groups(
            doc_sizes.join(_compute_source_targets(sources, mixture), "source"),
            ["source"],
            ["words", "key"],
            passed=before("sum", expected_copies),
        )
        offset = (
            F.pmod(F.xxhash64(F.lit(mixture.seed), "source"), 10**9) / 10**9
        ).cast(_DECIMAL_TYPE)
        start = offset + F.col("passed")
        copies = (
            (F.floor(start + expected_copies) - F.floor(start))
            .cast("long")
            .alias("copies")
        )
        plan = persist_result(
            cumulative.select("key", "size", "source_size", "target", copies)
        )
    return join_results(docs, key, plan)


def _compute_source_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each source's target word count by closed-form water-filling.

    A target is the source's weight times a common water level, capped at ``max_epochs`` times its
    size. Sources saturate in order of cap divided by weight. Assuming that all sources before a
    given one are saturated yields a lower bound on the level, which is exact for the first
    unsaturated source.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    weighted = _with_weights(sources.withColumn("all", F.lit(0)), mixture.weights)
    cumulative = scan_groups(
        weighted.withColumn("room", F.try_divide(size, weight)),
        ["all"],
        ["room", "source"],
        total_size=group_total("sum", size),
        total_weight=group_total("sum", weight),
        full_size=before("sum", F.when(weight > 0, size)),
        full_weight=before("sum", weight),
    )
    budget = float(mixture.budget)
    max_epochs = float(mixture.max_epochs)
    remaining_budget = F.col("total_size") * budget - F.col("full_size") * max_epochs
    level = F.when(
        weight > 0, remaining_budget / (F.col("total_weight") - F.col("full_weight"))
    )
    max_level = cumulative.agg(F.max(level)).first()[0] or 0.0
    target = F.least(size * max_epochs, weight * max_level)
    return materialize(
        cumulative.select("source", "source_size", target.alias("target"))
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    name = F.col("source.name")

    def to_decimal(weight: float) -> Column:
        return F.lit(float(weight)).cast("decimal(27, 12)")

    if isinstance(weights, Mapping):
        map_args = [
            arg
            for k, v in weights.items()
            if k is not None
            for arg in (F.lit(k), to_decimal(v))
        ]
        mapped_weight = (
            F.try_element_at(F.create_map(*map_args), name) if map_args else F.lit(None)
        )
        weight = F.when(name.isNull(), to_decimal(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", F.coalesce(weight, to_decimal(0)))
    ranked = scan_groups(
        sources.withColumn("unnamed", name.isNull()),
        ["all"],
        ["unnamed", "source"],
        place=before("sum", F.lit(1)),
    )
    weight_index = (F.col("place") % len(weights)).cast("int")
    return ranked.withColumn("weight", F.array(*map(to_decimal, weights))[weight_index])
