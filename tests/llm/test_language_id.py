from random import Random

import numpy as np
import pytest

from slotcast.llm.kernels import gru
from slotcast.llm.language_id import SEGMENT_BYTES, fit_identifier
from slotcast.llm.queries import predicted_languages
from tests.llm.gradients import assert_gradient_matches
from tests.llm.rows import EDGE_CASE_ROWS, documents, in_order

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"up": ["abc", "def", "ghé"], "down": ["cba", "fed", "éhg"]}


def generate_text(language, seed, n_words):
    random = Random(seed)
    return " ".join(
        "".join(random.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    languages = ["up"] * 50 + ["down"] * 5
    rows = [
        (doc_id, generate_text(language, doc_id, 60))
        for doc_id, language in enumerate(languages)
    ]
    docs = documents(
        spark,
        [*rows, (1, "unlabelled"), (2, None), (3, "12")],
        lang=[*languages, None, "x", "y"],
    )
    return fit_identifier(docs, max_segments=100, steps=60)


@pytest.fixture
def network():
    return gru.BidirectionalGru.random(3, 2, np.random.default_rng(1), np.float64)


def test_backprop_through_time_matches_finite_differences(network):
    segments = gru.split_segments([b"abcabcab", b"cab", b"b"], 8)[0]
    labels = np.array([0, 1, 1])

    def loss():
        label_probs = network.probabilities(segments)[labels, :, np.arange(3)]
        return -np.log(label_probs[segments != gru.PAD]).mean()

    for parameter, gradient in zip(
        network, network.gradients(segments, labels), strict=True
    ):
        assert_gradient_matches(loss, parameter, gradient)


def test_predictions_use_bidirectional_context_and_ignore_padding(network):
    def predict_middle(text, width):
        return network.probabilities(gru.split_segments([text], width)[0])[0, 2, 0]

    assert predict_middle(b"abcde", 5) == pytest.approx(
        predict_middle(b"abcde", 64), abs=1e-10
    )
    assert (
        len({predict_middle(text, 5) for text in (b"abcde", b"xbcde", b"abcdx")}) == 3
    )


def test_classifies_unseen_texts_using_all_bytes(spark, identifier):
    texts = [
        generate_text("up", -1, 5),
        generate_text("down", -1, 5),
        f"{generate_text('up', -2, 3000)} {generate_text('down', -2, 9000)}",
    ]
    rows = in_order(identifier.identify(documents(spark, list(enumerate(texts)))))
    assert identifier.languages == ("down", "up")
    assert [row.lang_pred for row in rows] == ["up", "down", "down"]
    assert [row.score for row in rows] == pytest.approx([1, 1, 0.75], abs=0.05)


def test_find_spans_detects_language_switch(spark, identifier):
    first = generate_text("up", -1, 100)
    second = generate_text("down", -1, 100)
    docs = documents(spark, [(1, None), (2, f"{first} {second}"), (3, "")])
    null_spans, mixed_spans, empty_spans = (
        row.spans for row in in_order(identifier.find_spans(docs))
    )
    labels = [span.lang for span in mixed_spans for _ in range(span.start, span.stop)]
    expected = ["up"] * len(first.encode()) + ["down"] * len(f" {second}".encode())
    assert (
        null_spans == empty_spans == [] and np.mean(np.array(labels) == expected) > 0.95
    )
    # Only the segment containing the language switch may have misclassified bytes.
    assert len(set(np.flatnonzero(np.array(labels) != expected) // SEGMENT_BYTES)) <= 1


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*EDGE_CASE_ROWS, (8, "12 !?"), (9, "漢")]
    for row in in_order(
        identifier.identify(documents(spark, rows, score=[""] * len(rows)))
    ):
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in identifier.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identifier.identify(documents(spark, [])).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    untrained = fit_identifier(documents(spark, [], lang=[]))
    docs = documents(spark, [(1, "abc")])
    (row,) = in_order(untrained.find_spans(untrained.identify(docs)))
    assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_held_out_accuracy_on_sample_table(spark, sample_source, sample_documents):
    rows = zip(
        sorted(predicted_languages(spark, sample_source).collect()),
        sample_documents,
        strict=True,
    )
    assert (
        np.mean([row.lang_pred == doc.lang for row, doc in rows if row.held_out])
        >= 0.98
    )
