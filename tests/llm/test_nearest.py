from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotcast.llm import nearest
from slotcast.llm.kernels.kd_tree import HIGHEST, LOWEST, KdTree
from slotcast.llm.nearest import quantize, find_top_k
from slotcast.llm.queries import nearest_vectors, read_table
from tests.llm import plain


def make_df(spark, rows):
    rows = spark.createDataFrame(list(rows), "vec_id long, vector array<long>")
    return rows.withColumns(dict.fromkeys(["shard", "rank", "score"], F.lit("own")))


def search(tree, queries, k, floor=LOWEST):
    ids = np.array(list(queries))
    vectors = np.array(list(queries.values()))
    matches = tree.search(
        ids, vectors, k, np.full(len(ids), floor), np.full(len(ids), HIGHEST)
    )
    return list(zip(ids[matches.query], matches.id, matches.score, strict=True))


@pytest.mark.parametrize(
    "spread", [1, 50, 2**30], ids=["ties", "usual", "beyond_doubles"]
)
@pytest.mark.parametrize(
    ("points", "leaf_points"), [(1, 2), (3, 2), (257, 2), (400, 16)]
)
def test_kd_tree_search_matches_brute_force(spread, points, leaf_points):
    vectors = np.random.default_rng(points).integers(-spread, spread + 1, (points, 4))
    vectors_by_id = dict(enumerate(vectors.tolist()))
    queries = {
        vec_id: vector for vec_id, vector in vectors_by_id.items() if vec_id % 7 == 0
    }
    actual = search(KdTree(np.arange(points), vectors, leaf_points), queries, 9)
    assert actual == [
        (query, match, score)
        for query, _, match, score in plain.top_k(queries, vectors_by_id, 9)
    ]


def test_bounding_boxes_and_score_lower_bound_prune_most_leaves():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (4096, 3))
    queries = dict(enumerate(vectors[:50].tolist()))
    unbounded_tree, bounded_tree = (
        KdTree(np.arange(4096), vectors, 16) for _ in range(2)
    )
    search(unbounded_tree, queries, 5)
    assert 0 < unbounded_tree.leaf_visits < 0.05 * 50 * 256
    assert (
        search(bounded_tree, queries, 5, floor=3_000_000) == []
        and bounded_tree.leaf_visits == 0
    )


def test_multi_round_sharded_search_is_exact_on_skewed_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_WAVE_GROWTH", 3)
    random = Random(1)
    vectors = {
        vec_id: (
            [9, 9, 9]
            if vec_id % 3 == 0
            else [random.randint(-9, 9) for _ in range(random.randint(0, 3))]
        )
        for vec_id in range(-100, 140)
    }
    queries = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 5 == 0
    } | {999: [1, -2, 3, 4]}
    result_df = find_top_k(
        make_df(spark, queries.items()),
        make_df(spark, vectors.items()),
        7,
        shard_values=150,
    )
    assert sorted(result_df.collect()) == plain.top_k(queries, vectors, 7)


def test_ignores_nulls_and_deduplicates_ids(spark):
    df = make_df(
        spark,
        [(1, [1]), (2, [2]), (2, [2]), (3, [1]), (3, [5]), (None, [9]), (4, None)],
    )
    expected = {1: [1], 2: [2], 3: [5]}
    assert sorted(find_top_k(df, df, 20).collect()) == plain.top_k(
        expected, expected, 20
    )
    assert (
        find_top_k(df, df.limit(0), 3).isEmpty()
        and find_top_k(df.limit(0), df.limit(0), 3).isEmpty()
    )


def test_quantize_returns_null_for_invalid_or_overflowing_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")], [1e30]]
    df = spark.createDataFrame(
        [(v,) for v in [[0.5, -0.01], [], *invalid_vectors]], "v array<float>"
    )
    assert [row[0] for row in df.select(quantize(F.col("v"), 64)).collect()] == [
        [32, -1],
        [],
        *[None] * 5,
    ]


def test_sample_table_matches_brute_force(spark, sample_source):
    rows = read_table(spark, sample_source, "embeddings").collect()
    vectors = {row.vec_id: plain.quantized(row.embedding) for row in rows}
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    assert sorted(nearest_vectors(spark, sample_source).collect()) == plain.top_k(
        queries, vectors, 20
    )
