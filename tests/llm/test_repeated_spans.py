from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm import repeated_spans
from slotcast.llm.kernels.prefix_free import parse_text, suffix_array
from slotcast.llm.queries import repeated_bytes
from slotcast.llm.repeated_spans import mark_repeats, remove_repeats
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_ROWS, documents, in_order, prose


def assert_spans_match_brute_force(spark, rows, min_bytes=50, **options):
    marked_df = mark_repeats(
        documents(spark, rows, kept=[""] * len(rows)), min_bytes, **options
    )
    assert [
        (row.spans, row.kept) for row in in_order(marked_df)
    ] == plain.find_repeated_spans(rows, min_bytes)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"abc", b"a" * 40, b"the quick fox"]),
        min_size=1,
    ),
    st.integers(1, 8),
    st.integers(1, 16),
)
def test_prefix_free_suffix_array_matches_naive_sort(fragments, window, period):
    text = b"".join(fragments)
    order = suffix_array(np.frombuffer(text, np.uint8), window, period)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


def test_repetitive_text_has_small_dictionary():
    text = np.frombuffer(prose(1, 500).encode() * 100, np.uint8)
    dictionary, _, parse = parse_text(text)
    assert len(dictionary) + len(parse) < len(text) / 10


@pytest.mark.parametrize("copies", [0, 1])
def test_skips_suffix_sort_for_passages_sharing_only_an_anchor(monkeypatch, copies):
    texts = [f"{i:012d}{'-' * 36}{i:012d}".encode() for i in range(200)]
    texts += texts[:copies]
    keys = [{"doc_id": doc_id, "text_hash": 0} for doc_id in range(len(texts))]
    shard = pa.Table.from_pylist(
        [
            dict(key=key, start=0, text=text, spread=False)
            for key, text in zip(keys, texts)
        ]
    )
    input_sizes = []

    def suffix_array_spy(text):
        input_sizes.append(len(text))
        return suffix_array(text)

    monkeypatch.setattr(repeated_spans, "suffix_array", suffix_array_spy)
    actual = [
        row
        for batch in repeated_spans._search_shard(shard, 50)
        for row in batch.to_pylist()
    ]
    assert actual == [dict(key=keys[-1], start=0, text=None, stop=60)] * copies
    assert sum(input_sizes) == 120 * copies


def test_matches_only_earlier_documents_without_crossing_boundaries(spark):
    text = prose(1, 100).replace("é", "u")
    rows = [
        (5, text[:200]),
        (9, f"#{text[:49]}#{text[60:110]}#"),
        (1, text[100:160]),
        (7, text[250:310] * 2),
    ]
    rows += [(2, text[320:350]), (3, text[350:380]), (8, text[320:380])]
    spans = [row.spans for row in in_order(mark_repeats(documents(spark, rows)))]
    assert spans == [[(100, 160)], [(51, 101)], [], [], [], [], []]


def test_handles_edge_cases_and_multi_chunk_texts(spark):
    rows = [*EDGE_CASE_ROWS, (8, prose(4, 30_000)[20_000:90_000]), (0, "z" * 50)]
    assert_spans_match_brute_force(spark, rows)
    assert_spans_match_brute_force(spark, [])


@pytest.mark.parametrize("min_bytes", [3, 50])
def test_spans_are_exact_when_passages_overflow_shards(spark, at_scale, min_bytes):
    random = Random(2)
    shared = [prose(seed, 25) for seed in range(3)]

    def make_text(seed):
        parts = [
            prose(seed % 40, 4),
            random.choice(shared)[random.randrange(30) :],
            prose(seed, 3),
        ]
        return (
            shared[0]
            if seed % 3 == 0
            else " ".join(parts) + "ab" * random.randrange(40)
        )

    rows = [
        (random.choice([None, *range(200)]), make_text(seed)) for seed in range(300)
    ]
    assert_spans_match_brute_force(spark, rows, min_bytes, shard_bytes=3000)


def test_remove_repeats_keeps_valid_utf8_and_drops_only_emptied_documents(spark):
    shared = prose(1, 30)
    rows = [
        (1, f"Ä{shared}ä"),
        (2, f"own Ą{shared}ö end"),
        (3, shared),
        (4, None),
        (5, ""),
    ]
    result_df = remove_repeats(documents(spark, rows))
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("EvalPython")
        == 1
    )
    actual = in_order(result_df)
    assert [(row.doc_id, row.text) for row in actual] == [
        rows[0],
        (2, "own  end"),
        *rows[3:],
    ]


def test_sample_table_matches_brute_force(spark, sample_source, sample_documents):
    expected = plain.find_repeated_spans(
        [(doc.doc_id, doc.text) for doc in sample_documents]
    )
    actual = sorted(repeated_bytes(spark, sample_source).collect())
    for row, doc, (spans, remaining) in zip(
        actual, sample_documents, expected, strict=True
    ):
        size = len(doc.text.encode())
        assert row == (
            doc.doc_id,
            size,
            size - len(remaining),
            len(spans),
            plain.sha256(remaining),
        )
