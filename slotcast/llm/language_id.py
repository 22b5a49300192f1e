"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled segments. Inference runs on every byte of
every text inside the Spark tasks, without a shuffle, and the per-byte probabilities are averaged
for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.frames import map_texts, text_bytes, text_or_empty
from slotcast.llm.kernels import arrays, gru

UNDETERMINED = "und"
SEGMENT_BYTES = 64
MAX_SEGMENTS = 40_000

_SEGMENTS_PER_PASS = 1024
_BATCH_SEGMENTS = 96
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model. ``languages`` is in label order; ``network`` is None if it is empty."""

    languages: tuple[str, ...]
    network: gru.BidirectionalGru | None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score``, the mean probability over all the text's bytes.

        Ties go to the first language by code point. The prediction is ``und`` with score 0 for a
        text that is null or has no letter, and for all texts if no language was learned.
        """
        if self.network is None:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )

        def predict_languages(batches: Iterator[pa.Array]) -> Iterator[dict]:
            for texts in batches:
                segments, offsets = gru.split_segments(
                    arrays.to_object_list(texts), SEGMENT_BYTES
                )
                text_indices = arrays.offsets_to_row_indices(offsets)
                totals = np.zeros((len(texts), len(self.languages)))
                for chunk, probabilities in self._labelled(segments):
                    np.add.at(totals, text_indices[chunk], probabilities.sum(axis=1).T)
                yield {
                    "language": pa.array(self.languages).take(totals.argmax(axis=1)),
                    "score": totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9),
                }

        predictions = map_texts(
            docs, predict_languages, "language: string, score: double"
        )
        return predictions.with_columns(
            lang_pred=F.when(_has_letter(), predictions["language"]).otherwise(
                UNDETERMINED
            ),
            score=F.when(_has_letter(), predictions["score"]).otherwise(0.0),
        )

    def find_spans(self, docs: DataFrame) -> DataFrame:
        """Add ``spans``, the maximal ``[start, stop)`` byte ranges with a single ``lang``.

        Each byte is assigned its most likely language, so boundaries are accurate to within one
        segment. ``spans`` is empty for null and empty texts, and for all texts if no language was
        learned.
        """
        spans_type = "array<struct<start: long, stop: long, lang: string>>"
        if self.network is None:
            return docs.withColumn("spans", F.array().cast(spans_type))

        def predict_spans(batches: Iterator[pa.Array]) -> Iterator[dict]:
            for texts in batches:
                segments, segment_offsets = gru.split_segments(
                    arrays.to_object_list(texts), SEGMENT_BYTES
                )
                labels = np.empty(segments.shape, np.int32)
                offsets = arrays.unpack_binary(texts)[1]
                for chunk, probabilities in self._labelled(segments):
                    labels[chunk] = probabilities.argmax(axis=0).T
                labels = labels.take(
                    arrays.ranges(
                        segment_offsets[:-1] * SEGMENT_BYTES, np.diff(offsets)
                    )
                )
                text_indices = arrays.offsets_to_row_indices(offsets)
                starts, lengths = arrays.runs(text_indices, labels)
                local_starts = starts - offsets[text_indices[starts]]
                span_langs = pa.array(self.languages).take(labels[starts])
                spans = pa.record_batch(
                    {
                        "start": local_starts,
                        "stop": local_starts + lengths,
                        "lang": span_langs,
                    }
                )
                span_offsets = np.searchsorted(starts, offsets).astype(np.int32)
                yield {
                    "spans": pa.ListArray.from_arrays(
                        span_offsets, spans.to_struct_array()
                    )
                }

        return map_texts(docs, predict_spans, f"spans: {spans_type}").with_columns(
            "spans"
        )

    def _labelled(self, segments: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(segments), _SEGMENTS_PER_PASS):
            chunk = slice(start, start + _SEGMENTS_PER_PASS)
            yield chunk, self.network.probabilities(segments[chunk])


def fit_identifier(
    labelled_df: DataFrame,
    max_segments: int = MAX_SEGMENTS,
    hidden_size: int = 8,
    steps: int = 300,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` of rows that have a language and at least one letter.

    Collects at most ``max_segments`` segments, roughly balanced across languages and sampled by
    hash from anywhere in the texts. Duplicates count once. ``hidden_size`` is the state size per
    direction; increase it and ``steps`` for more than a handful of languages.
    """
    sample = _sample_segments(labelled_df, max_segments).toArrow()
    if not sample.num_rows:
        return LanguageIdentifier((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    segments = gru.split_segments(
        arrays.to_object_list(sample["segment"]), SEGMENT_BYTES
    )[0]
    network = gru.train(
        segments, labels, hidden_size, steps, _BATCH_SEGMENTS, _LEARNING_RATE
    )
    return LanguageIdentifier(tuple(languages), network)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_segments(labelled_df: DataFrame, max_segments: int) -> DataFrame:
    texts_df = labelled_df.where(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        text_bytes().alias("text"),
        F.xxhash64(text_bytes()).alias("seed"),
        F.ceil(F.octet_length(text_bytes()) / SEGMENT_BYTES)
        .cast("int")
        .alias("segments"),
    )
    # Learning a language takes at least one segment, so the sample size bounds this table.
    lang_counts_df = (
        texts_df.groupBy("lang")
        .agg(F.sum("segments").alias("available"))
        .orderBy(F.desc("available"), "lang")
        .limit(max_segments)
    )
    # Stratified sampling: in each language, about n segments get a sample key below n.
    sample_key = F.pmod(F.xxhash64("seed", "number"), "available")
    segment = F.substring("text", F.col("number") * SEGMENT_BYTES + 1, SEGMENT_BYTES)
    return (
        texts_df.join(F.broadcast(lang_counts_df), "lang")
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)))
        .where(sample_key < max_segments)
        .select(sample_key.alias("ticket"), "lang", segment.alias("segment"))
        .distinct()
        .orderBy("ticket", "lang", "segment")
        .limit(max_segments)
    )
