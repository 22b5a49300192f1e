"""Test the skew-safe operators against brute-force implementations."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from random import Random
from unittest.mock import MagicMock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from slotcast.operators.components import connected_components
from slotcast.operators.cooccurrence import count_cooccurrences
from slotcast.operators.groups import compute_set_digests
from slotcast.operators.ordered import after, before, group_total, scan_groups
from slotcast.operators.similarity import find_similar_sets
from slotcast.operators.staging import materialize_all, scratch_folder, scratch_scope
from slotcast.reports.conflicts import slot_conflict_groups
from slotcast.reports.overlap import segment_families
from tests.support import bag, settings

pytestmark = pytest.mark.usefixtures("at_scale")


def test_scans_match_window_functions_when_groups_span_chunks(spark):
    rng = Random(1)
    keys = ["hot"] * 10 + [None] * 5 + list("abcdefghijklmnop")
    df = spark.createDataFrame(
        [
            (rng.choice(keys), i, rng.choice([None, rng.randint(-99, 99)]))
            for i in range(900)
        ],
        "key string, at int, value bigint",
    )
    window = Window.partitionBy("key")
    preceding = window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    following = window.orderBy("at").rowsBetween(1, Window.unboundedFollowing)
    value = F.col("value")
    scanned_df = scan_groups(
        df,
        ["key"],
        ["at"],
        running=before("sum", value),
        highest=before("max", value),
        lowest_left=after("min", value),
        total=group_total("sum", value),
    )
    assert bag(scanned_df) == bag(
        df.select(
            "*",
            F.coalesce(F.sum(value).over(preceding), F.lit(0)),
            F.max(value).over(preceding),
            F.min(value).over(following),
            F.sum(value).over(window),
        )
    )


@pytest.mark.parametrize("batch_rows", ["1", "50", "10000"])
def test_connected_components_handle_chain_star_cycle_and_self_loop(spark, batch_rows):
    chain, star = range(600), range(1000, 1300)
    edges = [(node, node + 1) for node in chain[:-1]] + [(node, 1000) for node in star]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (2000, 2000)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        labelled = connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    components = defaultdict(set)
    for node, label in labelled:
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        {-1, -2, -3},
        set(chain),
        set(star),
        {2000},
    ]
    assert all(label in nodes for label, nodes in components.items())


def test_cooccurrence_counts_across_stripe_boundaries(spark):
    rng = Random(2)
    sizes = [0, 1, 2, 31, 32, 33, 34, 64, 65, 100, *[3] * 50]
    sets = [
        (sorted(rng.sample(range(100), size)), rng.randint(1, 3)) for size in sizes
    ] * 2
    expected = Counter()
    for items, weight in sets:
        expected.update(dict.fromkeys(combinations(items, 2), weight))
    counts_df = count_cooccurrences(
        spark.createDataFrame(sets, "items array<int>, weight int")
    )
    assert bag(counts_df) == bag((*pair, count) for pair, count in expected.items())


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = Random(3)
    sets = [
        {int(rng.expovariate(0.15)) for _ in range(rng.randint(1, 12))}
        for _ in range(150)
    ]
    sets += sets[:5]
    members = [
        (set_id, member) for set_id, items in enumerate(sets) for member in items
    ]
    pairs_df = find_similar_sets(
        spark.createDataFrame(members, "set_id int, member int"), threshold
    )
    assert bag(pairs_df) == bag(
        (a, b, len(left), len(right), len(left & right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if Fraction(len(left & right), len(left | right)) >= threshold
    )


def test_set_digests_match_only_for_equal_sets(spark):
    sets = [["a", "b"], ["b", "a"], ["ab"], ["a"], ["a", ""], [""], ["a", "b", "c"]]
    members = [(key, member) for key, items in enumerate(sets) for member in items]
    df = spark.createDataFrame(members, "key int, member string")
    digests = dict(
        compute_set_digests(df, "key", F.col("member")).drop("size").collect()
    )
    assert digests[0] == digests[1] and len(set(digests.values())) == len(sets) - 1


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_dir = Path(scratch_folder(spark))
    existing = set(checkpoint_dir.iterdir())
    with scratch_scope():
        materialize_all(spark.range(3), spark.range(4))
        assert len(set(checkpoint_dir.iterdir()) - existing) == 2
    assert set(checkpoint_dir.iterdir()) == existing and unscoped_dir in existing


@pytest.mark.parametrize("staged_report", [slot_conflict_groups, segment_families])
def test_report_keeps_only_staged_files_read_by_its_result(
    spark, awkward_source, staged_report
):
    checkpoint_dir = Path(scratch_folder(spark)).parent
    existing = set(checkpoint_dir.rglob("*.parquet"))
    input_files = staged_report(spark, awkward_source).inputFiles()
    assert {
        file.as_uri() for file in set(checkpoint_dir.rglob("*.parquet")) - existing
    } == set(input_files)


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session)
