from collections import Counter, defaultdict
from itertools import islice
from statistics import mean

import pytest
from pyspark.ml.feature import HashingTF

from slotcast.models.clusters import device_clusters
from slotcast.models.lookalikes import segment_lookalikes
from slotcast.models.propensity import opt_out_propensity
from tests.support import bag, report, group_into_sets, run_reference_sql


def is_held_out(stb_id: str) -> bool:
    return stb_id.endswith(tuple("0123"))


def get_device_segments(source: str) -> dict[str, set]:
    return group_into_sets(run_reference_sql(source, "membership"), "stb_id", "seg_id")


def test_propensity_auc_and_calibration_on_holdout_set(spark, sample_source):
    scored = opt_out_propensity(spark, sample_source).toPandas()
    held_out = scored[scored.held_out]
    positives = (held_out.label == 1).sum()
    negatives = (held_out.label == 0).sum()
    rank_sum = held_out.score.rank()[held_out.label == 1].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) >= 0.7
    assert held_out.score.mean() == pytest.approx(held_out.label.mean(), abs=0.02)


def test_every_device_is_scored_using_only_its_segments(spark, any_source):
    segments = get_device_segments(any_source)
    scores = {}
    rows = opt_out_propensity(spark, any_source).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (
            device["stb_id"],
            device["exclude_all_yn"] == "Y",
            is_held_out(device["stb_id"]),
        )
        for device in run_reference_sql(any_source, "device")
    )
    for row in rows:
        assert 0 <= row.score <= 1
        expected_score = scores.setdefault(frozenset(segments[row.stb_id]), row.score)
        assert row.score == pytest.approx(expected_score)


def test_holdout_labels_do_not_leak_into_scores(spark, source_of):
    def compute_scores(held_out_flag: str) -> dict:
        flags = [held_out_flag if i % 10 < 4 else "YNN"[i % 3] for i in range(60)]
        reports = [
            report(f"d{i}", i, str(i % 3), exclude_all_yn=flag)
            for i, flag in enumerate(flags)
        ]
        scored_df = opt_out_propensity(spark, source_of(stb_info=reports))
        return dict(scored_df.select("stb_id", "score").collect())

    assert compute_scores("Y") == pytest.approx(compute_scores("N"))


def squared_distances(sets: list[set]) -> list[float]:
    means = {
        item: count / len(sets)
        for item, count in Counter(i for s in sets for i in s).items()
    }
    squared_norm = sum(value**2 for value in means.values())
    deltas = {item: (1 - value) ** 2 - value**2 for item, value in means.items()}
    return [squared_norm + sum(deltas[item] for item in items) for items in sets]


def test_cluster_distances_are_exact_and_identical_devices_share_a_cluster(
    spark, any_source
):
    segments = get_device_segments(any_source)
    clusters = defaultdict(list)
    labels = {}
    rows = device_clusters(spark, any_source).collect()
    assert bag(row[:2] for row in rows) == bag(
        (key, len(items)) for key, items in segments.items()
    )
    for row in rows:
        clusters[row.cluster_id].append(row)
        assert (
            labels.setdefault(frozenset(segments[row.stb_id]), row.cluster_id)
            == row.cluster_id
        )
    assert clusters.keys() <= set(range(8))
    for members in clusters.values():
        expected = squared_distances([segments[row.stb_id] for row in members])
        assert [row.distance for row in members] == pytest.approx(expected, abs=1e-9)


def test_clustering_cost_never_increases_and_beats_single_centroid(
    spark, sample_source, caplog
):
    caplog.set_level("INFO", "slotcast.models.clusters")
    baseline_cost = sum(
        squared_distances(list(get_device_segments(sample_source).values()))
    )
    final_cost = sum(
        row.distance for row in device_clusters(spark, sample_source).collect()
    )
    costs = [
        record.args[0] for record in caplog.records if record.name.endswith("clusters")
    ]
    assert costs == sorted(costs, reverse=True) and costs[-1] == pytest.approx(
        final_cost
    )
    assert final_cost <= 0.88 * baseline_cost


@pytest.mark.parametrize("lists", [["1,2"], ["1", "2", "1,2"]])
def test_fit_is_exact_with_fewer_distinct_segment_sets_than_clusters(
    spark, source_of, lists
):
    reports = [report(f"d{i}", i, seg_ids) for i, seg_ids in enumerate(lists * 5)]
    rows = device_clusters(spark, source_of(stb_info=reports)).collect()
    assert {(row.cluster_id, row.distance) for row in rows} == {
        (n, 0) for n in range(len(lists))
    }


def test_models_distinguish_segments_with_colliding_feature_hashes(spark, source_of):
    hashing_tf = HashingTF(inputCol="ids", outputCol="bucket", numFeatures=2**16)
    hashed = hashing_tf.transform(
        spark.range(1, 2000).selectExpr("id", "array(id) AS ids")
    ).collect()
    by_bucket = group_into_sets(
        ({"at": row.bucket.indices[0], "id": row.id} for row in hashed), "at", "id"
    )
    colliding_ids = sorted(max(by_bucket.values(), key=len))[:2]
    source = source_of(
        seg=[(seg_id, "twin", "N", "Y") for seg_id in colliding_ids],
        stb_info=[
            report(f"d{n}x", n, str(colliding_ids[n % 2]), exclude_all_yn="NY"[n % 2])
            for n in range(1000)
        ],
    )
    assert bag(device_clusters(spark, source).select("cluster_id", "distance")) == {
        (0, 0): 500,
        (1, 0): 500,
    }
    assert all(
        abs(row.score - row.label) < 0.12
        for row in opt_out_propensity(spark, source).collect()
    )


def split_holdout(source: str) -> tuple[dict, dict]:
    train = dict(get_device_segments(source))
    holdout = {}
    for device in run_reference_sql(source, "device"):
        stb_id = device["stb_id"]
        items = sorted(train.get(device["stb_id"], []))
        if len(items) > 1 and is_held_out(stb_id):
            holdout[stb_id] = items[device["seq"] % len(items)]
            train[stb_id].remove(holdout[stb_id])
    return train, holdout


def collect_suggestions(spark, source: str) -> dict[str, list]:
    suggestions = defaultdict(list)
    for row in sorted(segment_lookalikes(spark, source).collect()):
        suggestions[row.stb_id].append(row.seg_id)
        assert row.suggestion_no == len(suggestions[row.stb_id])
    return suggestions


def test_lookalikes_match_brute_force_top_five(spark, awkward_source, at_scale):
    train, _ = split_holdout(awkward_source)
    sizes = Counter(item for items in train.values() for item in items)
    group = {
        key: min((sizes[item], item) for item in items) for key, items in train.items()
    }
    votes = Counter(
        (group[key], item) for key, items in train.items() for item in items
    )
    expected = {
        key: sorted(
            sizes.keys() - items, key=lambda i: (-votes[group[key], i], -sizes[i], i)
        )[:5]
        for key, items in train.items()
    }
    actual = collect_suggestions(spark, awkward_source)
    assert actual == {key: top_five for key, top_five in expected.items() if top_five}


def test_lookalikes_return_fewer_results_when_candidates_are_exhausted(
    spark, source_of, empty_source
):
    source = source_of(
        stb_info=[report("a", 1, "1"), report("b", 2, "2"), report("c", 3, "1,2")]
    )
    assert collect_suggestions(spark, source) == {"a": [2], "b": [1]}
    assert collect_suggestions(spark, empty_source) == {}


def test_lookalike_hit_rate_beats_popularity_baseline(spark, sample_source):
    train, holdout = split_holdout(sample_source)
    sizes = Counter(item for items in train.values() for item in items)
    popular = [item for item, _ in sizes.most_common()]
    suggestions = collect_suggestions(spark, sample_source)
    model_hit_rate = mean(item in suggestions[key] for key, item in holdout.items())
    baseline_hit_rate = mean(
        item
        in islice(
            (candidate for candidate in popular if candidate not in train[key]), 5
        )
        for key, item in holdout.items()
    )
    assert model_hit_rate >= 1.8 * baseline_hit_rate
