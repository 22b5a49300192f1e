from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from slotcast.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from slotcast.llm.kernels import signature_tree
from slotcast.llm.queries import near_duplicate_groups
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_ROWS, documents, in_order, prose

TOKENS = np.random.default_rng(0).integers(2**64, size=40_000, dtype=np.uint64)


def make_near_duplicates():
    """Generate rows with one large cluster of exact and near duplicates, plus chains of edits.

    Every text ends with the same suffix.
    """
    random = Random(1)
    texts = [prose(seed, 50).split() for seed in range(6)]
    for i in range(200):
        words = list(random.choice([texts[0], texts[-1], random.choice(texts)]))
        for _ in range(random.choice([0, 1, 1, 2])):
            words[random.randrange(50)] = f"edit{i % 30}"
        texts.append(words)
    ids = random.sample(range(1000), len(texts))
    return [
        (n, " ".join(words) + " " + prose(9, 10))
        for n, words in zip(ids, texts, strict=True)
    ]


def collect_results(clustered_df):
    return [
        (row.n_shingles, row.component_id, row.n_links)
        for row in in_order(clustered_df)
    ]


@pytest.mark.parametrize("bits", [64, 1 << 14], ids=["crowded", "wide"])
@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)], ids=str
)
def test_dual_tree_traversal_finds_each_similar_pair_once(bits, threshold):
    random = Random(2)
    starts = [random.randrange(0, 900, 3) for _ in range(200)]
    sets = [
        np.sort(TOKENS[start : start + random.choice([1, 9, 12, 100])])
        for start in starts
    ]
    tree = signature_tree.build(sets, range(len(sets)), bits, leaf_sets=3)
    actual = [
        tuple(sorted((left.members[a], right.members[b])))
        for left, right, match_mask in signature_tree.join(tree, tree, threshold)
        for a, b in zip(*np.nonzero(match_mask), strict=True)
    ]
    pairs = combinations(enumerate(map(set, sets)), 2)
    assert sorted(actual) == [
        (a, b)
        for (a, x), (b, y) in pairs
        if Fraction(len(x & y), len(x | y)) >= threshold
    ]


def test_prunes_nodes_by_bitmap_and_set_size():
    def build_tree(offset, size):
        sets = [np.sort(TOKENS[offset + n : offset + n + size]) for n in range(100)]
        return signature_tree.build(sets, range(100), 1 << 14, leaf_sets=4)

    may_match = [
        signature_tree.may_reach_threshold(
            build_tree(0, 100), build_tree(*other), Fraction(3, 4)
        )
        for other in ((5, 100), (900, 100), (0, 200))
    ]
    assert may_match == [True, False, False]


def test_clustering_handles_threshold_short_texts_casing_and_edge_cases(spark):
    words = prose(7, 9, vocabulary=10**6).split()
    rows = [
        (20, " ".join(words[:7])),
        (21, " ".join(words[:8])),
        (19, " ".join(words[:9])),
        (22, " ".join(words[:6])),
    ]
    rows += [
        (30, "One  TWO"),
        (31, "one\ntwo"),
        (32, "one two two"),
        (33, "É"),
        (34, "é"),
        (35, prose(4, 29_000)),
    ]
    rows += EDGE_CASE_ROWS
    actual = collect_results(
        cluster_near_duplicates(documents(spark, rows, component_id=[""] * len(rows)))
    )
    assert actual[:4] == [(3, 19, 1), (4, 19, 2), (5, 19, 1), (2, 22, 0)]
    assert actual == plain.links(rows)
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_tiling_candidate_groups_does_not_drop_or_duplicate_links(spark, at_scale):
    rows = make_near_duplicates()
    clustered_df = cluster_near_duplicates(
        documents(spark, rows),
        SimilarityConfig(words=3, threshold=0.8, part_bytes=4000),
    )
    assert collect_results(clustered_df) == plain.links(rows, 3, Fraction(4, 5))


def test_keeps_one_row_per_cluster_when_skipping_resolved_members(spark):
    rows = make_near_duplicates()
    deduplicated = in_order(
        drop_near_duplicates(documents(spark, rows), SimilarityConfig(part_bytes=1000))
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {component_id for _, component_id, _ in plain.links(rows)}
    )


def test_removes_duplicate_rows_and_keeps_all_rows_without_words(spark):
    deduplicated = in_order(drop_near_duplicates(documents(spark, EDGE_CASE_ROWS)))
    assert [row.position for row in deduplicated] == [
        n for n in range(len(EDGE_CASE_ROWS)) if n not in (4, 7)
    ]


def test_sample_table_matches_brute_force(spark, sample_source, sample_documents):
    actual = [
        row[1:] for row in sorted(near_duplicate_groups(spark, sample_source).collect())
    ]
    assert actual == plain.links([(doc.doc_id, doc.text) for doc in sample_documents])
