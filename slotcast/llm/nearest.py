"""Exact top-k inner product search, with one KD-tree per shard of the vectors.

Shards are searched in rounds. Each query starts at the shard its id hashes to, and each round
covers several times as many shards as all previous rounds combined. A query's kth best score so far
is the pruning threshold for later trees, so a round returns only a small multiple of k matches per
query regardless of how many shards it covers.

Bounding-box pruning is effective when the vectors are clustered or have low intrinsic dimension.
For uniformly distributed high-dimensional vectors nearly every leaf is scored, as with any exact
method.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.frames import workspace
from slotcast.llm.kernels.arrays import slice_by_keys, combine_chunks
from slotcast.llm.kernels.kd_tree import HIGHEST, LOWEST, KdTree
from slotcast.operators.staging import materialize, materialize_all
from slotcast.session import get_shuffle_partitions

SHARD_VALUES = 1 << 22

_MIN_SHARD_ROWS = 4096
_QUERIES_PER_SEARCH = 512
_WAVE_GROWTH = 16
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``.

    The result is null if the vector is null, contains a null or non-finite value, or has a norm so
    large that its inner products could overflow 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    return F.when(
        squared_norm < float(HIGHEST), F.transform(scaled, lambda x: F.floor(x))
    )


def find_top_k(
    queries: DataFrame, vectors: DataFrame, k: int, shard_values: int = SHARD_VALUES
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need a ``vec_id`` and an integer array ``vector``, as produced by :func:`quantize`.
    Ties are broken by the smaller id, and a query never matches its own id. Rows with a null id or
    vector are dropped, and duplicate ids keep the greatest vector. Shorter vectors are zero-padded.
    ``shard_values`` is the approximate maximum number of vector components per shard.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    with workspace(spark) as persist_result:
        queries, vectors = materialize_all(
            _deduplicate_vectors(queries), _deduplicate_vectors(vectors)
        )
        max_length = F.greatest(F.max(F.size("vector")), F.lit(1))
        num_rows, width = vectors.agg(F.count("*"), max_length).first()
        parallelism = min(get_shuffle_partitions(spark), num_rows // _MIN_SHARD_ROWS)
        num_shards = max(1, parallelism, ceil(num_rows * width / shard_values))
        shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
        points = vectors.withColumns({"shard": shard_id, "asks": F.lit(False)})

        top_k, num_searched = spark.createDataFrame([], _RESULT_SCHEMA).limit(0), 0
        while num_searched < num_shards:
            offsets = range(
                num_searched, min(num_shards, max(1, num_searched * _WAVE_GROWTH))
            )
            thresholds = (
                top_k.where(F.col("rank") == k)
                .drop("rank")
                .toDF("vec_id", "kth_id", "kth_score")
            )
            probes = (
                queries.join(thresholds, "vec_id", "left")
                .withColumn(
                    "shard",
                    F.explode(
                        F.sequence(shard_id + offsets[0], shard_id + offsets[-1])
                    ),
                )
                .withColumns(
                    {"shard": F.col("shard") % num_shards, "asks": F.lit(True)}
                )
            )
            matches = _search_shards(
                points.unionByName(probes, allowMissingColumns=True),
                num_shards,
                width,
                k,
            )
            num_searched = offsets.stop
            materialize_fn = (
                persist_result if num_searched == num_shards else materialize
            )
            top_k = materialize_fn(
                _rank_matches(matches.unionByName(top_k.drop("rank")), k)
            )
        return top_k


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.dropna().groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _search_shards(rows: DataFrame, num_shards: int, width: int, k: int) -> DataFrame:
    """Build a KD-tree from each shard's points, then stream the shard's queries against it."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[int, KdTree] = {}
        for (shard, is_query), group in groupby(
            slice_by_keys(batches, "shard", "asks"), lambda s: s[0]
        ):
            group_batches = (batch for _, batch in group)
            if not is_query:
                points = pa.Table.from_batches(group_batches)
                trees = {
                    shard: KdTree(
                        points["vec_id"].to_numpy(),
                        _to_padded_matrix(points["vector"], width),
                    )
                }
            elif shard in trees:
                for batch in group_batches:
                    for start in range(0, len(batch), _QUERIES_PER_SEARCH):
                        yield _query_tree(
                            trees[shard],
                            batch.slice(start, _QUERIES_PER_SEARCH),
                            width,
                            k,
                        )

    partitioned = rows.repartitionById(num_shards, F.col("shard").cast("int"))
    return partitioned.sortWithinPartitions("shard", "asks").mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )


def _query_tree(
    tree: KdTree, queries: pa.RecordBatch, width: int, k: int
) -> pa.RecordBatch:
    ids = queries["vec_id"].to_numpy()
    kth_score = queries["kth_score"].fill_null(LOWEST).to_numpy()
    kth_id = queries["kth_id"].fill_null(HIGHEST).to_numpy()
    matches = tree.search(
        ids, _to_padded_matrix(queries["vector"], width), k, kth_score, kth_id
    )
    return pa.record_batch(
        {"query_id": ids[matches.query], "vec_id": matches.id, "score": matches.score}
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Zero-pad or truncate to ``width``. Truncated components would only be multiplied by zero."""
    vectors = combine_chunks(vectors)
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        vectors.flatten().fill_null(0).to_numpy()
    )
    return matrix[:, :width]
