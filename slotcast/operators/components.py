"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes randomly and merges every node into the lowest-ranked node it is
known to be connected to. The graph shrinks by a constant factor on average, so even long chains
take a logarithmic number of iterations, and a giant component is never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.operators.staging import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for bigint ``(a, b)`` edges, labelled by a member node's id."""
    edges = materialize(edges.select("a", "b"))
    mappings = [_find_representatives(edges, seed=0)]
    while not (edges := _contract(edges, mappings[-1])).isEmpty():
        mappings.append(_find_representatives(edges, seed=len(mappings)))

    labels = mappings.pop()
    while mappings:
        joined = mappings.pop().join(labels.toDF("leader", "next"), "leader", "left")
        labels = joined.select("node", F.coalesce("next", "leader"))
    return labels.toDF("node", "component")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, leader)``, running union-find within each Arrow batch to save iterations."""

    def rank(node_col: str) -> Column:
        # This hash is a bijection on bigints, so ranks never tie.
        return F.xxhash64(F.lit(seed), node_col)

    def find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = np.concatenate([batch["rank_a"], batch["rank_b"]])
            _, first_indices, endpoints = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes = np.concatenate([batch["a"], batch["b"]])[first_indices]
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "offer": nodes[root]})

    ranked_edges = edges.withColumns({"rank_a": rank("a"), "rank_b": rank("b")})
    local_roots = ranked_edges.mapInArrow(find_local_roots, "node bigint, offer bigint")
    representative = F.min_by("offer", rank("offer")).alias("leader")
    return materialize(local_roots.groupBy("node").agg(representative))


def _contract(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return materialize(
        edges.join(representatives.toDF("a", "new_a"), "a")
        .join(representatives.toDF("b", "new_b"), "b")
        .where(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
