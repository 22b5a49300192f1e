"""Toxicity scoring tests. All insults and their obfuscated variants are synthetic test data."""

from math import exp
from zlib import crc32

import pytest

from slotcast.llm.kernels.folding import normalize_words
from slotcast.llm.queries import read_table, toxicity_scores
from slotcast.llm.toxicity import (
    ENGLISH_LEXICON,
    Lexicon,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from tests.llm.rows import EDGE_CASE_ROWS, documents, in_order, prose


def score_texts(spark, texts, lexicon=ENGLISH_LEXICON):
    return in_order(score_toxicity(documents(spark, list(enumerate(texts))), lexicon))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "disguised",
    [
        "STUPID, Loser!",
        "5tup1d l0s3r",
        "$tup!d 1oser$$$",
        "ѕtuрid lοsеr",
        "ｓｔｕｐｉｄ 𝐥𝐨𝐬𝐞𝐫",
        "stü​píd @lo­ser",
    ],
)
def test_normalizes_obfuscated_words(disguised):
    assert normalize_words(disguised) == normalize_words("stupid loser")


def test_numbers_and_punctuation_are_not_normalized_to_words():
    assert normalize_words("455 | $5 !! go!") == ["455", "$5", "go"]


def test_lexicon_supports_words_stems_phrases_and_exceptions(spark):
    lexicon = Lexicon(
        {"rat": 1, "grub*": 1, "get lost": 1}, exceptions=("rat race", "grubby hands")
    )
    texts = [
        "rat rat, RAT",
        "rate brat",
        "grub grubs",
        "Get\nlost!",
        "a rat race, rat",
        "grubby hands",
    ]
    assert [row.matches for row in score_texts(spark, texts, lexicon)] == [
        {"rat": 3},
        {},
        {"grub*": 2},
        {"get lost": 1},
        {"rat": 1},
        {},
    ]


def test_score_is_normalized_by_text_length(spark):
    short, long = score_texts(
        spark, [f"you idiot, you m0ron {prose(1, n_words)}" for n_words in (96, 1496)]
    )
    assert (
        short.score == pytest.approx(1 / (1 + exp(4 - 8 / 2**0.5)))
        and short.predicted == 1
    )
    assert (
        long.score == pytest.approx(1 / (1 + exp(4 - 8 / 16**0.5)))
        and long.predicted == 0
    )


def test_edge_cases_get_bias_only_score_and_long_texts_are_not_truncated(spark):
    rows = [*EDGE_CASE_ROWS, (9, prose(5, 30_000) + " scum" * 40)]
    docs = documents(spark, rows, score=["own"] * len(rows))
    *clean, toxic = in_order(score_toxicity(docs))
    assert [row.score for row in clean] == pytest.approx(
        [1 / (1 + exp(4))] * len(EDGE_CASE_ROWS)
    )
    assert toxic.predicted == 1
    assert [
        (row.doc_id, row.text, row.score) for row in in_order(drop_toxic(docs))
    ] == [(*row, "own") for row in EDGE_CASE_ROWS]
    assert (
        score_texts(spark, []) == []
        and score_texts(spark, ["scum"], Lexicon({}))[0].predicted == 0
    )


def test_fit_lexicon_learns_new_words_and_stems_from_labels(spark):
    def make_text(doc_id):
        insults = f"blarg snorf{'aeiou'[doc_id % 5]}" if doc_id % 6 == 0 else ""
        return f"{prose(doc_id, 40)} {insults}"

    docs = documents(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(10, 250)] + EDGE_CASE_ROWS,
    )
    label_rows = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(10, 250)]
    lexicon = fit_lexicon(
        docs,
        labels(spark, label_rows + [(12, 1), (1, 0), (5, None), (None, 1), (999, 1)]),
    )
    insults = ("BL4RG snorfy", "snorfed snorfing blarg", "you cretin, you fool", "")
    unseen_texts = [f"{prose(-1, 40)} {insult}" for insult in insults]
    assert [row.predicted for row in score_texts(spark, unseen_texts, lexicon)] == [
        1,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize(
    "known", [[], [(1, 0), (4, 0)], [(1, 0), (2, 1)]], ids=["none", "clean", "blank"]
)
def test_uninformative_labels_leave_lexicon_unchanged(spark, known):
    assert (
        fit_lexicon(documents(spark, EDGE_CASE_ROWS), labels(spark, known)).weights
        == ENGLISH_LEXICON.weights
    )


def test_held_out_recall_and_false_positive_rate_on_sample_table(spark, sample_source):
    rows = toxicity_scores(spark, sample_source).join(
        read_table(spark, sample_source, "labels"), "doc_id"
    )
    rows = rows.collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows)
    toxic_preds, clean_preds = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.8 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.02 * len(clean_preds)
