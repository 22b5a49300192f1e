"""A smoothed word-level unigram model, used as a baseline for evaluating language models.

Word counts grow with the corpus, so they are kept in a DataFrame. Each slice of texts is tokenized
once and dictionary-encoded as a list of distinct words plus each text's indices into that list.
The lists are hash-partitioned into buckets of bounded size to aggregate the counts, which are then
sent back to their slices. Words are shuffled packed many to a row, and only once per slice, so
frequent words do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from math import log10
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.frames import (
    WORD_SLICE_BYTES,
    annotate,
    document_key,
    join_results,
    text_bytes,
    workspace,
)
from slotcast.llm.kernels import arrays
from slotcast.llm.kernels.memory import releases_memory
from slotcast.operators.staging import frees_scratch, materialize

SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 300_000
BUCKET_BYTES = 2 << 20
WORD_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")

# A slice's first row stores its word list: the space-terminated ``words`` and their ``counts``.
# ``places`` holds each text's packed indices into that list.
_SPLIT_COLUMNS = {
    "row": "long",
    "places": "binary",
    "words": "binary",
    "counts": "binary",
}
_BUCKETED_SCHEMA = "bucket long, slice long, places binary, words binary, counts binary"
_TOTALS_SCHEMA = "slice long, places binary, counts binary, types long, tokens long"
_GAINS_SCHEMA = "number long, n_tokens long, n_known long, gain double"
_MAX_LISTED_WORD_BYTES = 256
# ``monotonically_increasing_id`` stores the partition id above this many low-order bits.
_ROW_BITS = 33


def score_words(
    docs: DataFrame,
    train_condition: Column,
    smoothing: float = SMOOTHING,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    A text's tokens are its ASCII-lowercased words plus an end-of-text token; a null or empty text
    has only the latter. The score is the sum of ``log10((c + s) / (N + s * (V + 1)))`` over the
    tokens, where ``c`` is the token's count in the rows matching ``train_condition``, ``N`` the
    total count, ``V`` the vocabulary size and ``s`` the smoothing. A token is known if ``c > 0``.
    Duplicate rows are counted each time.
    """
    with workspace(docs.sparkSession) as persist_result:
        keyed_docs = docs.select(
            document_key().alias("key"), train_condition.alias("learn"), "text"
        )
        split = materialize(split_texts(keyed_docs))
        scores = split.join(
            score_split(split, smoothing, max_broadcast_words), "number", "left"
        )
        scores = scores.select("key", *WORD_COLUMNS)
        scored = join_results(
            docs, document_key(), persist_result(scores.dropDuplicates(["key"]))
        )
    return scored.with_columns(*WORD_COLUMNS)


def split_texts(
    rows: DataFrame,
    **encoder_factories: Callable[[], Callable[[arrays.EncodedWords], pa.Array]],
) -> DataFrame:
    """Replace ``text`` with the tokenized columns that :func:`score_split` expects.

    Only rows where ``learn`` is true contribute to the counts. Each of ``encoder_factories`` is
    called once per task, and its encoder adds a binary column computed from the same words.
    """
    columns = _SPLIT_COLUMNS | dict.fromkeys(encoder_factories, "binary")
    schema = ", ".join(f"{name}: {data_type}" for name, data_type in columns.items())

    @F.arrow_udf(f"struct<{schema}>")
    @releases_memory
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = {name: factory() for name, factory in encoder_factories.items()}
        for batch in batches:
            texts, train_mask = batch.flatten()
            for row_slice in arrays.slice_by_bytes(texts, WORD_SLICE_BYTES):
                words = arrays.lower_case_words(texts[row_slice])
                encoded = {name: encode(words) for name, encode in encoders.items()}
                word_list = _build_word_list(
                    words, train_mask[row_slice].to_numpy(zero_copy_only=False)
                )
                yield pa.record_batch(word_list | encoded).to_struct_array()

    results = annotate(
        rows, tokenize(F.struct(text_bytes(), F.col("learn").eqNullSafe(True)))
    )
    return results.with_columns(*columns, number=F.monotonically_increasing_id()).drop(
        "text"
    )


@frees_scratch
def score_split(
    split: DataFrame,
    smoothing: float = SMOOTHING,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return ``number`` and ``WORD_COLUMNS`` for each materialized row of :func:`split_texts`.

    If the word lists total at most ``max_broadcast_words`` words, they are broadcast to avoid
    shuffling the texts.
    """
    split = split.withColumn("slice", F.col("number") - F.col("row"))
    word_lists = split.where("row = 0").select("slice", "words", "counts")
    size_exprs = (
        F.sum(F.octet_length("words")),
        F.sum(F.octet_length("counts") / 4),
        F.max("slice"),
    )
    total_bytes, num_words, max_slice = (
        value or 0 for value in word_lists.agg(*size_exprs).first()
    )
    bucketed = word_lists.mapInArrow(
        lambda batches: _split_into_buckets(batches, total_bytes // BUCKET_BYTES + 1),
        _BUCKETED_SCHEMA,
    )
    totals = materialize(
        bucketed.groupBy("bucket").applyInArrow(_sum_word_counts, _TOTALS_SCHEMA)
    )
    vocab_size, num_tokens = (
        value or 0 for value in totals.agg(F.sum("types"), F.sum("tokens")).first()
    )

    texts = split.select("slice", "number", "places")
    counts = totals.drop("types", "tokens")
    if num_words <= max_broadcast_words:
        gains = _compute_gains_by_broadcast(texts, counts, smoothing)
    else:
        gains = _compute_gains_by_shuffle(
            texts, counts, smoothing, (max_slice >> _ROW_BITS) + 1
        )
    oov_log_prob = log10(smoothing / (num_tokens + smoothing * (vocab_size + 1)))
    score_columns = {
        "train_tokens": F.lit(num_tokens).cast("long"),
        "base_score": F.col("n_tokens") * oov_log_prob + F.col("gain"),
    }
    return gains.withColumns(score_columns).drop("gain")


def _tokens(words: arrays.EncodedWords) -> arrays.EncodedWords:
    """Append the end-of-text token, represented by the empty word, to each text."""
    vocab, word_ids, offsets = words
    return arrays.EncodedWords(
        pa.concat_arrays([vocab, pa.array([b""])]),
        np.insert(word_ids, offsets[1:], len(vocab)),
        offsets + np.arange(len(offsets)),
    )


def _build_word_list(words: arrays.EncodedWords, train_mask: np.ndarray) -> dict:
    vocab, word_ids, offsets = _tokens(words)
    counts = np.bincount(
        word_ids[train_mask.repeat(np.diff(offsets))], minlength=len(vocab)
    )
    word_bytes, word_offsets = arrays.unpack_binary(_hash_long_words(vocab))
    delimited = np.insert(word_bytes, word_offsets[1:], 0x20)
    first_row_offsets = np.arange(len(offsets)) > 0
    width = _index_width_bytes(len(vocab))
    id_bytes = word_ids.astype("<u4").view(np.uint8)
    packed_ids = np.stack([id_bytes[i::4] for i in range(width)], axis=1)
    return {
        "row": np.arange(len(train_mask)),
        "places": arrays.pack_binary(packed_ids.ravel(), offsets * width),
        "words": arrays.pack_binary(delimited, first_row_offsets * len(delimited)),
        "counts": arrays.pack_binary(
            counts.astype(np.int32), first_row_offsets * len(counts)
        ),
    }


def _index_width_bytes(num_words: int) -> int:
    """Return the number of bytes used per index into a list of ``num_words`` words."""
    return (num_words.bit_length() + 7) // 8


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace very long words with a digest so that they do not skew bucket sizes.

    The digest is prefixed with a tab, which no real word contains, to avoid collisions.
    """
    is_too_long = pc.greater(pc.binary_length(words), _MAX_LISTED_WORD_BYTES)
    digests = [
        f"\t{sha256(word).hexdigest()}"
        for word in arrays.to_object_list(words.filter(is_too_long))
    ]
    return (
        pc.replace_with_mask(words, is_too_long, pa.array(digests, pa.binary()))
        if digests
        else words
    )


def _split_word_lists(word_lists: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Split packed word lists into individual words, keeping each word's trailing space."""
    word_bytes = arrays.unpack_binary(word_lists)[0]
    return arrays.pack_binary(
        word_bytes, np.append(0, np.flatnonzero(word_bytes == 0x20) + 1)
    )


def _split_into_buckets(
    batches: Iterable[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each word list into one row per bucket, recording the original indices."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        words = _split_word_lists(row["words"])
        bucket_ids = (
            np.fromiter(map(crc32, arrays.to_object_list(words)), np.int64, len(words))
            % num_buckets
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        starts = arrays.runs(bucket_ids[order])[0]
        boundaries, (word_bytes, offsets) = np.append(
            starts, len(order)
        ), arrays.unpack_binary(words.take(order))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]],
                "slice": pa.repeat(row["slice"][0], len(starts)),
                "places": arrays.pack_binary(order.astype(np.int32), boundaries),
                "words": arrays.pack_binary(word_bytes, offsets[boundaries]),
                "counts": arrays.pack_binary(
                    arrays.unpack_binary(row["counts"], np.int32)[0][order], boundaries
                ),
            }
        )


def _sum_word_counts(bucket: pa.Table) -> pa.Table:
    """Replace per-slice word counts with corpus-wide counts.

    The bucket's ``types`` (distinct words) and ``tokens`` totals are stored in its first row only.
    """
    word_ids = _split_word_lists(bucket["words"]).dictionary_encode().indices.to_numpy()
    counts, offsets = arrays.unpack_binary(bucket["counts"], np.int32)
    totals = np.bincount(word_ids, counts).astype(np.int64)
    is_first = np.arange(len(bucket)) == 0
    return pa.table(
        {
            "slice": bucket["slice"],
            "places": bucket["places"],
            "counts": arrays.pack_binary(totals.take(word_ids), offsets),
            "types": is_first * np.count_nonzero(totals),
            "tokens": is_first * totals.sum(),
        }
    )


def _compute_gains_by_broadcast(
    texts: DataFrame, counts: DataFrame, smoothing: float
) -> DataFrame:
    counts_by_slice = _group_batches(
        counts.toArrow().sort_by("slice").to_batches(), "slice"
    )
    gains = {key: _compute_word_gains(rows, smoothing) for key, rows in counts_by_slice}
    broadcast_gains = texts.sparkSession.sparkContext.broadcast(gains)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in arrays.slice_by_keys(batches, "slice"):
            yield _compute_text_gains(rows, broadcast_gains.value[key])

    return texts.mapInArrow(score_batches, _GAINS_SCHEMA)


def _compute_gains_by_shuffle(
    texts: DataFrame, counts: DataFrame, smoothing: float, num_partitions: int
) -> DataFrame:
    @releases_memory
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = None
        for (_, is_text), parts in _group_batches(batches, "slice", "is_text"):
            if is_text:
                yield from (_compute_text_gains(rows, gains) for rows in parts)
            else:
                gains = _compute_word_gains(parts, smoothing)

    combined = texts.unionByName(counts, True).withColumn(
        "is_text", F.col("counts").isNull()
    )
    # There are too few slices to hash-partition evenly, so reuse their original partition ids.
    partitioned = combined.repartitionById(
        num_partitions, F.shiftright("slice", _ROW_BITS).cast("int")
    )
    return partitioned.sortWithinPartitions("slice", "is_text").mapInArrow(
        score_batches, _GAINS_SCHEMA
    )


def _group_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator]]:
    for key, parts in groupby(arrays.slice_by_keys(batches, *keys), itemgetter(0)):
        yield key, map(itemgetter(1), parts)


def _compute_word_gains(
    parts: Iterable[pa.RecordBatch], smoothing: float
) -> np.ndarray:
    """Return the log10 probability gain over an unseen word for each word in a slice's list."""
    rows = pa.Table.from_batches(parts)
    word_ids = arrays.unpack_binary(rows["places"], np.int32)[0]
    gains = np.empty(len(word_ids))
    gains[word_ids] = np.log10(
        arrays.unpack_binary(rows["counts"], np.int64)[0] / smoothing + 1
    )
    return gains


def _compute_text_gains(
    texts: pa.RecordBatch, word_gains: np.ndarray
) -> pa.RecordBatch:
    (id_bytes, offsets), width = arrays.unpack_binary(
        texts["places"]
    ), _index_width_bytes(len(word_gains))
    word_ids = np.zeros(len(id_bytes) // width, "<u4")
    offsets = offsets // width
    for i in range(width):
        word_ids.view(np.uint8)[i::4] = id_bytes[i::width]
    token_gains = word_gains[word_ids]
    cumulative_oov = np.searchsorted(np.flatnonzero(token_gains == 0), offsets)
    return pa.record_batch(
        {
            "number": texts["number"],
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets - cumulative_oov),
            "gain": np.add.reduceat(token_gains, offsets[:-1]),
        }
    )
