from contextlib import closing
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotcast.llm import bpe
from slotcast.llm.kernels import merges
from slotcast.llm.kernels.merges import MergeDatabase, build_merge_table
from slotcast.llm.queries import token_round_trip
from slotcast.llm.vocabulary import Vocabulary
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_ROWS, documents, in_order

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def encode_to_lists(ranks, words):
    with closing(MergeDatabase(ranks, build_merge_table(ranks))) as database:
        encoded = database.encode(words)
    return [np.frombuffer(encoded[word], np.int32).tolist() for word in words]


def test_merges_leftmost_lowest_rank_pair_first():
    ranks = BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    words = [b"abc", b"aaa", b"xyz", b"xyzx"]
    assert encode_to_lists(ranks, words) == [[97, 256], [258, 97], [259], [*b"xyzx"]]


def test_chunked_encoding_of_long_words_matches_tiktoken(vocabulary):
    rng = Random(1)
    words = [
        "".join(rng.choices(alphabet, k=3000))
        for alphabet in ("ab", "etaoinshr", "日本語", "-=*.")
    ]
    words += [
        " " + "a" * 5001,
        "xy" + "the" * 700,
        "0" * 999,
        "!" + "-" * 1000,
        "_" * 193,
    ]
    assert encode_to_lists(vocabulary.ranks, [w.encode() for w in words]) == list(
        map(plain.build_tokenizer(vocabulary), words)
    )


def test_decode_concatenates_sequences_spanning_multiple_queries(monkeypatch):
    monkeypatch.setattr(merges, "_ROWS_PER_QUERY", 4)
    with closing(MergeDatabase(BYTE_RANKS, build_merge_table(BYTE_RANKS))) as database:
        texts, is_valid = database.decode(
            np.array([*b"abcdefghijk"], np.int32), np.array([0, 0, 1, 10, 11, 11])
        )
    assert texts.to_pylist() == [b"", b"a", b"bcdefghij", b"k", b""] and is_valid.all()


def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = Random(2)
    fragments = [
        *"   \n\t\r\x1c\x85\xa0 'sStdé漢1²!.😀\0",
        "'ll",
        "<|endoftext|>",
        " the",
        "é",
    ]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 12)))) for n in range(3000)
    ]
    encoded_df = bpe.encode(documents(spark, rows, ids=[""] * len(rows)), vocabulary)
    tokenize = plain.build_tokenizer(vocabulary)
    for row, (_, text) in zip(
        in_order(bpe.decode(encoded_df, vocabulary)), rows, strict=True
    ):
        assert (row.ids, row.decoded) == (tokenize(text or ""), (text or "").encode())


def test_invalid_utf8_round_trips_and_empty_input_returns_no_rows(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.range(1).select(F.lit(b"a\xff \xc3").cast("string").alias("text"))
    assert (
        bpe.encode(docs_df, vocabulary, decode_again=True).first().decoded
        == b"a\xff \xc3"
    )
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_unknown_or_null_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [256], [-5], [10**6]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    assert [
        row.decoded for row in bpe.decode(df, Vocabulary(BYTE_RANKS)).collect()
    ] == [b"hi", b"", *[None] * 5]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_sample_table_matches_tiktoken(
    spark, sample_source, sample_documents, vocabulary
):
    tokenize = plain.build_tokenizer(vocabulary)
    for row, doc in zip(
        sorted(token_round_trip(spark, sample_source).collect()),
        sample_documents,
        strict=True,
    ):
        ids = tokenize(doc.text)
        digests = plain.sha256(" ".join(map(str, ids)).encode()), plain.sha256(
            doc.text.encode()
        )
        assert row == (doc.doc_id, len(ids), *digests)
