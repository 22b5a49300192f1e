import tracemalloc
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotcast.llm import word_model
from slotcast.llm.kernels.attention import (
    NO_TOKEN,
    STRIDE,
    AttentionModel,
    ContextWindows,
    build_windows,
)
from slotcast.llm.language_model import (
    TrainingConfig,
    fit_and_score,
    fit_language_model,
    score_with_baseline,
)
from slotcast.llm.queries import language_model_scores
from slotcast.llm.vocabulary import Vocabulary
from slotcast.llm.word_model import score_words
from tests.llm import plain
from tests.llm.gradients import assert_gradient_matches
from tests.llm.rows import EDGE_CASE_ROWS, documents, in_order
from tests.support import bag, settings, shuffled_rows

BYTE_VOCABULARY = Vocabulary({bytes([byte]): byte for byte in range(256)})
TWO_REPLICA_TRAINING = TrainingConfig(stages=2, tokens_per_copy=300_000)
END = 9


def generate_skip_dependency_text(seed, n_words, faithful=True):
    """Generate three-letter words whose first letter determines the last.

    The dependency skips a position, so the model needs attention to learn it.
    With ``faithful=False``, the last letter is random instead.
    """
    random = Random(seed)
    words = random.choices(["axe", "bxf", "cxg", "dxh"], k=n_words)
    return " ".join(
        word if faithful else word[:2] + random.choice("efgh") for word in words
    )


@pytest.fixture
def small():
    model = AttentionModel.random(
        END + 1, np.full(END + 1, 0.1), width=4, dtype=np.float64
    )
    model.matrix += np.random.default_rng(1).normal(0, 0.4, model.matrix.shape)
    return model


@pytest.fixture(scope="module")
def trained(spark):
    docs = documents(
        spark,
        [(doc_id, generate_skip_dependency_text(doc_id, 500)) for doc_id in range(400)],
    )
    return fit_language_model(docs, BYTE_VOCABULARY, TWO_REPLICA_TRAINING)


def test_windows_overlap_and_predict_every_token_once():
    lengths = [0, 1, STRIDE - 1, STRIDE, 3 * STRIDE + 2]
    texts = [np.arange(length) % END for length in lengths]
    (inputs, targets), offsets = build_windows(
        np.concatenate(texts), np.cumsum([0, *lengths]), END
    )
    for text, start, stop in zip(texts, offsets, offsets[1:], strict=False):
        token_mask = targets[start:stop] != NO_TOKEN
        assert targets[start:stop][token_mask].tolist() == [*text, END]
        assert inputs[start:stop, STRIDE:][token_mask].tolist() == [END, *text]
        assert (inputs[start, :STRIDE] == NO_TOKEN).all()
        assert (
            inputs[start + 1 : stop, :STRIDE] == inputs[start : stop - 1, STRIDE:]
        ).all()


def test_batched_attention_matches_per_token_reference(small):
    ids = np.random.default_rng(2).integers(END, size=30)
    windows, _ = build_windows(ids, np.array([0, 30]), END)
    actual = small.log_probabilities(windows).ravel()
    embedded = small.embeddings[[END, *ids]]
    for pos, target in enumerate([*ids, END]):
        start = max(0, (pos // STRIDE - 1) * STRIDE)
        context = embedded[start : pos + 1]
        weights = np.exp(
            context @ (embedded[pos] @ small._query)
            + small._by_distance[pos - start :: -1]
        )
        state = embedded[pos] + weights @ context / weights.sum() @ small._value
        logits = np.append(state, 1) @ small._output
        assert actual[pos] == pytest.approx(
            logits[target] - np.log(np.exp(logits).sum())
        )


def test_gradients_match_finite_differences(small):
    ids = np.random.default_rng(3).integers(END, size=25)
    windows, _ = build_windows(ids, np.array([0, 5, 25]), END)
    dense_grad, input_grad = small.gradients(windows)
    embedding_grad = np.zeros_like(small.embeddings)
    np.add.at(embedding_grad, windows.inputs, input_grad)
    for parameter, gradient in (
        (small.dense, dense_grad),
        (small.embeddings, embedding_grad),
    ):
        assert_gradient_matches(
            lambda: -small.log_probabilities(windows).sum(), parameter, gradient, 200
        )


@pytest.mark.parametrize(
    "method", [AttentionModel.gradients, AttentionModel.log_probabilities]
)
def test_second_pass_reuses_buffers(method):
    model = AttentionModel.random(END + 1, np.full(48, 1 / 48), width=16)
    windows, _ = build_windows(np.arange(1999) % END, np.array([0, 1999]), END)
    method(model, windows)
    tracemalloc.start()
    try:
        method(model, windows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < model.embeddings[windows.inputs].nbytes


def test_no_state_leaks_between_passes(small):
    rng = np.random.default_rng(4)
    for lengths in ([30], [3, 20], [0], [30]):
        ids = rng.integers(END, size=sum(lengths))
        windows, _ = build_windows(ids, np.cumsum([0, *lengths]), END)
        for method in (AttentionModel.gradients, AttentionModel.log_probabilities):
            np.testing.assert_equal(
                method(small, windows), method(small.copy(), windows)
            )


def test_next_token_probabilities_sum_to_one(trained):
    ids = np.arange(257)
    inputs = np.tile([*b"axe bxf cxg dxh "], (257, 1))
    class_log_probs = trained.attention.log_probabilities(
        ContextWindows(inputs, trained.class_of[ids, None].repeat(STRIDE, 1))
    )
    assert np.exp(
        class_log_probs[:, -1] + trained.log_shares[trained.class_of[32]]
    ).sum() == pytest.approx(1, abs=1e-4)


def test_attention_learns_skip_dependency(spark, trained):
    rows = [
        (1, generate_skip_dependency_text(-1000, 200)),
        (2, generate_skip_dependency_text(-1000, 200, faithful=False)),
    ]
    pattern_score, random_score = (
        row.score / 200 for row in in_order(trained.score(documents(spark, rows)))
    )
    # Without attention, each word would score about 2 * log10(1/4) instead of log10(1/4),
    # because its last letter would be as unpredictable as its first.
    assert random_score < 2 * np.log10(1 / 4) and pattern_score > 1.2 * np.log10(1 / 4)


def test_score_ignores_case_and_whitespace(spark, trained):
    rows = [*EDGE_CASE_ROWS, (8, "AXYA \n bxyb"), (9, "axya bxyb ")]
    scored = in_order(trained.score(documents(spark, rows, score=[""] * len(rows))))
    for row, (_, text) in zip(scored, rows, strict=True):
        assert (
            row.n_subwords
            == sum(len(word.encode()) + 1 for word in plain.split_words(text)) + 1
        )
        assert -np.inf < row.score < 0
    assert scored[-1].score == pytest.approx(scored[-2].score)
    assert scored[0].score == pytest.approx(scored[2].score)


def test_held_out_rows_and_partitioning_do_not_affect_model(spark):
    config = TrainingConfig(stages=1)
    docs = documents(spark, EDGE_CASE_ROWS)
    combined_rows = in_order(
        fit_and_score(docs, F.col("doc_id") < 6, BYTE_VOCABULARY, config)
    )
    separate_df = fit_language_model(
        docs.where("doc_id < 6").repartition(3), BYTE_VOCABULARY, config
    ).score(docs)
    assert [row.score for row in combined_rows] == pytest.approx(
        [row.score for row in in_order(separate_df)]
    )


def test_empty_training_set_gives_near_uniform_distribution(spark):
    (row,) = in_order(
        fit_and_score(documents(spark, [(1, "abc")]), F.lit(False), BYTE_VOCABULARY)
    )
    assert row.score == pytest.approx(5 * np.log10(1 / 257), rel=0.05)
    assert score_words(
        fit_and_score(documents(spark, []), F.lit(True), BYTE_VOCABULARY), F.lit(True)
    ).isEmpty()


@pytest.mark.parametrize("broadcast_words", [0, 40, 10**6])
def test_word_scores_are_exact_for_any_broadcast_limit(spark, broadcast_words):
    scored_df = score_words(
        documents(spark, EDGE_CASE_ROWS),
        F.col("doc_id") != 6,
        max_broadcast_words=broadcast_words,
    )
    train_texts = [text for doc_id, text in EDGE_CASE_ROWS if doc_id not in (None, 6)]
    expected = plain.compute_word_scores(
        [text for _, text in EDGE_CASE_ROWS], train_texts
    )
    for row, expected_row in zip(in_order(scored_df), expected, strict=True):
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == pytest.approx(expected_row)


@pytest.mark.parametrize("broadcast_words", [0, 10**6])
def test_word_counts_are_merged_across_batches_and_buckets(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(word_model, "BUCKET_BYTES", 20_000)
    # Synthetic word lists whose indices need one, two and three bytes, plus two very long words.
    texts = [
        " ".join(f"w{word}" for word in range(size))
        for size in (0, 3, 255, 256, 70_000, 9)
    ]
    texts += ["x" * 999, f"w1 {'X' * 999}", "x" * 998 + "y", "unseen w1"]
    docs = documents(spark, list(enumerate(texts))).repartition(2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        scored = in_order(score_words(docs, F.col("doc_id") < 7, 0.1, broadcast_words))
    for row, expected_row in zip(
        scored, plain.compute_word_scores(texts, texts[:7]), strict=True
    ):
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == pytest.approx(expected_row)


def test_does_not_shuffle_one_row_per_word(spark, at_scale):
    docs = documents(
        spark, [(1, " ".join(f"w{word}" for word in range(5000))), (2, "w1 new")]
    )
    with shuffled_rows() as counts:
        scored_df = score_words(docs, F.col("doc_id") == 1, max_broadcast_words=0)
    assert [row.n_known for row in in_order(scored_df)] == [5001, 2]
    assert 0 < sum(counts) < 100


def test_sample_table_has_exact_baselines_and_beats_subword_unigram_model(
    spark, sample_source, sample_documents, vocabulary
):
    rows = sorted(language_model_scores(spark, sample_source).collect())
    texts = [doc.text for doc in sample_documents]
    held_out = np.array(
        [crc32(b"%d" % doc.doc_id) % 10 == 0 for doc in sample_documents]
    )
    expected = plain.compute_word_scores(
        texts,
        [t for t, is_held_out in zip(texts, held_out, strict=True) if not is_held_out],
    )
    assert [row.held_out for row in rows] == held_out.tolist()
    assert np.allclose([row[2:6] for row in rows], expected, rtol=1e-10)

    encode = plain.build_tokenizer(vocabulary)
    ids = [
        encode("".join(f" {word}" for word in plain.lowered_words(text)))
        for text in texts
    ]
    held_out_mask = np.repeat(held_out, list(map(len, ids)))
    ids = np.concatenate(ids)
    counts = np.bincount(ids[~held_out_mask], minlength=len(vocabulary.ranks)) + 0.01
    unigram_score = np.log10(counts / counts.sum())[ids[held_out_mask]].sum()
    assert sum(row.score for row in rows if row.held_out) > 0.8 * unigram_score


def test_score_with_baseline_matches_sequential_scoring(spark):
    conflicting_columns = dict.fromkeys(
        ("given", "key", "ids", "number", "gain", "score"), F.lit("own")
    )
    docs = documents(spark, [*EDGE_CASE_ROWS, *EDGE_CASE_ROWS[:3]]).withColumns(
        conflicting_columns
    )
    train_filter = F.col("doc_id") % 2 == 0
    config = TrainingConfig(stages=1)
    combined_df = score_with_baseline(docs, train_filter, BYTE_VOCABULARY, config)
    sequential_df = fit_and_score(
        score_words(docs, train_filter), train_filter, BYTE_VOCABULARY, config
    ).drop("text")
    assert combined_df.dtypes == sequential_df.dtypes
    assert bag(combined_df.drop("score")) == bag(sequential_df.drop("score"))
    scores = [
        sorted(row.score for row in df.collect()) for df in (combined_df, sequential_df)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_score_with_baseline_handles_empty_input(spark):
    assert score_with_baseline(
        documents(spark, []), F.lit(True), BYTE_VOCABULARY
    ).isEmpty()
