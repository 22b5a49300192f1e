"""Predict the probability that a device opts out of all messages from its segments alone.

The model is a logistic regression with one weight per segment. The number of segments grows with
the data, so the weights are a DataFrame that each iteration joins to the distinct segment sets.
"""

from __future__ import annotations

import logging
import math
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.models.holdout import is_held_out
from slotcast.models.sets import (
    materialize_distinct_sets,
    aggregate_segment_parameters,
    explode_with_total_row,
)
from slotcast.operators.staging import frees_scratch, materialize
from slotcast.plans.audience import (
    get_current_devices,
    build_memberships,
    collect_segment_sets,
)
from slotcast.sources import Source, open_tables

log = logging.getLogger(__name__)

# L2 penalty, independent of dataset size. It shrinks small segments toward the base rate.
PRIOR_STRENGTH = 20.0
TOLERANCE = 1e-4


@frees_scratch
def opt_out_propensity(
    spark: SparkSession, source: Source, tolerance: float = TOLERANCE
) -> DataFrame:
    """Score each device's probability of a full opt-out with a logistic regression on its segments.

    Held-out devices are scored but excluded from training, so they can be used for evaluation.
    Training stops once a step's estimated loss reduction per device is at most ``tolerance``.
    """
    tables = open_tables(spark, source)
    devices = get_current_devices(tables)
    examples = materialize(
        devices.join(
            collect_segment_sets(build_memberships(devices, tables)), "stb_id", "left"
        ).select(
            "stb_id",
            F.col("refuses_all").cast("int").alias("label"),
            is_held_out().alias("held_out"),
            F.coalesce("segments", F.array()).alias("segments"),
        )
    )
    is_training = ~F.col("held_out")
    opt_out_count = F.count_if(is_training & (F.col("label") == 1)).alias("refusing")
    segment_sets = materialize_distinct_sets(
        examples, F.count_if(is_training).alias("devices"), opt_out_count
    )
    scores = materialize(
        _with_scores(segment_sets, *_fit(segment_sets, tolerance)).select(
            "segments", "score"
        )
    )
    return examples.join(scores, "segments").select(
        "stb_id", "label", "held_out", "score"
    )


def _with_scores(
    segment_sets: DataFrame, weights: DataFrame, intercept: float
) -> DataFrame:
    log_odds = F.coalesce(F.sum("weight"), F.lit(0.0)) + intercept
    return aggregate_segment_parameters(
        segment_sets, weights, (1 / (1 + F.exp(-log_odds))).alias("score")
    )


def _fit(segment_sets: DataFrame, tolerance: float) -> tuple[DataFrame, float]:
    """Fit the weights and intercept using Nesterov's method with per-weight step sizes.

    The row with a null id holds the intercept's offset from the base log odds. All weights of a set
    are updated simultaneously, so the set's curvature is scaled by its number of weights.
    """
    num_devices, num_opt_outs = (
        total or 0
        for total in segment_sets.agg(F.sum("devices"), F.sum("refusing")).first()
    )
    base_log_odds = intercept = math.log(
        (num_opt_outs + 1) / (num_devices - num_opt_outs + 1)
    )
    weights = segment_sets.sparkSession.range(0).selectExpr(
        "id AS seg_id", "0D AS weight", "0D AS settled"
    )

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0.0))

    score = F.col("score")
    momentum_steps = 0
    prev_gain = math.inf
    derivatives = {
        "slope": F.col("devices") * score - F.col("refusing"),
        "curvature": F.col("devices") * score * (1 - score) * (F.size("segments") + 1),
    }
    gradient = sum_or_zero("slope") + PRIOR_STRENGTH * sum_or_zero("weight")
    step = F.tanh(gradient / (sum_or_zero("curvature") + PRIOR_STRENGTH))
    updated_weight = sum_or_zero("weight") - step
    for iteration in count(1):
        lookahead = updated_weight + momentum_steps / (momentum_steps + 3) * (
            updated_weight - sum_or_zero("settled")
        )
        weights = materialize(
            explode_with_total_row(
                _with_scores(segment_sets, weights, intercept).withColumns(derivatives)
            )
            .unionByName(weights, allowMissingColumns=True)
            .groupBy("seg_id")
            .agg(
                lookahead.alias("weight"),
                updated_weight.alias("settled"),
                (gradient * step / 2).alias("gain"),
            )
        )
        offset = F.max(F.when(F.col("seg_id").isNull(), F.col("weight")))
        gain, offset = (
            value or 0.0 for value in weights.agg(F.sum("gain"), offset).first()
        )
        momentum_steps = momentum_steps + 1 if gain < prev_gain else 0
        prev_gain = gain
        intercept = base_log_odds + offset
        log.info("step %d promises to lower the loss by %.3g", iteration, gain)
        if gain <= tolerance * num_devices:
            return weights, intercept
