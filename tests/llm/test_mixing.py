from collections import Counter, defaultdict
from random import Random

import pytest

from slotcast.llm.mixing import MixtureConfig, resample_sources, plan_mix
from slotcast.llm.queries import TRAINING_MIXTURE, source_mix
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_ROWS, documents, in_order, uses_python_udf


def assert_meets_targets(rows, sources):
    by_source = defaultdict(list)
    for row, source in zip(rows, sources, strict=True):
        by_source[source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in plain.compute_source_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in source_rows
        )
        assert all(
            abs(row.copies * sizes[source] - target) < max(sizes[source], 1)
            for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_skewed_sources_meet_targets_regardless_of_partitioning(spark, at_scale):
    random = Random(1)
    names = ["hot"] * 6 + [None, "", "B", "a", "é", "￿", "😀", *map(str, range(5))]
    rows = [(n, "w " * int(random.paretovariate(1.2))) for n in range(1500)] + [
        (1500, None)
    ]
    sources = [*random.choices(names, k=1500), "wordless"]
    docs = documents(spark, rows, source=sources, size=[""] * len(rows))
    plan_df = plan_mix(docs, TRAINING_MIXTURE)
    assert not uses_python_udf(plan_df)
    assert_meets_targets(in_order(plan_df), sources)
    assert in_order(plan_mix(docs.repartition(5), TRAINING_MIXTURE)) == in_order(
        plan_df
    )


def test_named_weights_redistribute_excess_and_preserve_input_columns(spark):
    sources = ["small"] * 10 + ["large"] * 100 + [None] * 40 + ["unlisted"] * 50
    docs = documents(
        spark,
        [(n, "one two") for n in range(200)],
        source=sources,
        copies=["own"] * 200,
    )
    resampled = in_order(
        resample_sources(
            docs, MixtureConfig({"small": 5, "large": 1, None: 1}, budget=0.6)
        )
    )
    assert Counter(row.source for row in resampled) == {
        "small": 20,
        "large": 50,
        None: 50,
    }
    assert resampled[0].copies == "own"
    # With equal sizes and a sampling rate of 0.5, exactly every other document is sampled.
    assert len({row.doc_id % 2 for row in resampled if row.source == "large"}) == 1


def test_plan_covers_edge_cases_and_gives_duplicate_rows_equal_copies(spark):
    rows = in_order(
        plan_mix(
            documents(spark, EDGE_CASE_ROWS, source=[None] * len(EDGE_CASE_ROWS)),
            TRAINING_MIXTURE,
        )
    )
    assert [row.size for row in rows] == [
        len(plain.split_words(text)) for _, text in EDGE_CASE_ROWS
    ]
    assert {row.copies for row in rows} == {1, 2} and rows[6].copies == rows[7].copies
    assert resample_sources(documents(spark, [], source=[]), TRAINING_MIXTURE).isEmpty()


@pytest.mark.parametrize("weights", [(), (1, -1), {}])
def test_mixture_config_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="needs weights"):
        MixtureConfig(weights)


def test_sample_table_meets_targets(spark, sample_source, sample_documents):
    rows = sorted(source_mix(spark, sample_source).collect())
    assert [row.size for row in rows] == [
        len(plain.split_words(doc.text)) for doc in sample_documents
    ]
    assert all(row.taken == row.size * row.copies <= 2 * row.size for row in rows)
    assert_meets_targets(rows, [doc.source for doc in sample_documents])
