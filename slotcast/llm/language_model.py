"""Score documents with a causal self-attention model trained on the corpus itself.

Each text is split into lowercase words, each prefixed with a space, and encoded as byte-level
subword ids followed by an end-of-sequence (EOS) token. A token's probability is the product of its
class probability, which the attention layer predicts from the preceding tokens, and its probability
within that class given the previous class, which is estimated from corpus counts.

Training makes one pass over every token of every training document. It runs in stages: in each,
many tasks train model replicas on their own partitions, and Spark averages the replicas. Only the
model and the counts are collected from the executors, and the vocabulary size bounds both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.frames import (
    WORD_SLICE_BYTES,
    AnnotatedFrame,
    annotate,
    document_key,
    join_results,
    map_texts,
    temp_column_name,
    workspace,
)
from slotcast.llm.kernels import arrays
from slotcast.llm.kernels.attention import (
    NO_TOKEN,
    STRIDE,
    AttentionModel,
    Trainer,
    ContextWindows,
    build_windows,
)
from slotcast.llm.vocabulary import Vocabulary
from slotcast.llm.word_model import WORD_COLUMNS, score_split, split_texts
from slotcast.operators.staging import materialize

# Avoid powers of two, which would make all attention rows compete for the same cache lines.
_WINDOWS_PER_STEP = 250
_WINDOWS_PER_PASS = 502
_SLICE_BYTES = 2 << 20
# BPE merging is quadratic in word length, so very long words are split into chunks.
_PRETOKENIZE_PATTERN = " ?[^ ]{1,256}"
_TOKEN_SMOOTHING, _CONTEXT_SMOOTHING = 0.01, 20.0
_DENSE_RATE, _EMBEDDING_RATE = 0.02, 0.3
_SCORES = "score: double, n_subwords: long"
_SCORE_COLUMNS = ("score", "n_subwords")


@dataclass(frozen=True)
class TrainingConfig:
    """The model size, the number of averaging stages, and the tokens per replica in each stage."""

    width: int = 16
    classes: int = 48
    stages: int = 3
    tokens_per_copy: int = 2_000_000


DEFAULT_TRAINING_CONFIG = TrainingConfig()


class SubwordTokenizer:
    """Encodes texts as token ids. The EOS id is one past the vocabulary's largest id."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks
        self.end = max(vocabulary.ranks.values()) + 1
        self.dtype = np.dtype(np.uint16 if self.end < 1 << 16 else np.uint32)
        self._opens_word = np.zeros(self.end, bool)
        self._opens_word[
            [rank for token, rank in self.ranks.items() if token[0] == 0x20]
        ] = True

    def encoder(self) -> Callable[[arrays.EncodedWords], pa.Array]:
        """Return a function that encodes each text's words as packed token ids, without EOS."""
        # tiktoken needs at least one special token to search for. Words never contain a newline.
        special_tokens = {"\n": self.end}
        encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

        def encode(words: arrays.EncodedWords) -> pa.Array:
            distinct_words, word_indices, offsets = words
            word_bytes, starts = arrays.unpack_binary(distinct_words)
            joined_words = (
                np.insert(word_bytes, starts[:-1], 0x20)
                .tobytes()
                .decode(errors="replace")
            )
            ids = encoding.encode_to_numpy(joined_words, disallowed_special=()).astype(
                self.dtype
            )
            ids_per_word = arrays.pack_binary(
                ids, np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
            )
            ids, starts = arrays.unpack_binary(
                ids_per_word.take(word_indices), self.dtype
            )
            return arrays.pack_binary(ids, starts[offsets])

        return encode

    def windows(
        self, packed_ids: pa.Array
    ) -> Iterator[tuple[ContextWindows, np.ndarray]]:
        """Yield the result of :func:`build_windows` for each size-bounded chunk of packed ids."""
        for chunk in arrays.slice_by_bytes(packed_ids, _SLICE_BYTES):
            yield build_windows(
                *arrays.unpack_binary(packed_ids[chunk], self.dtype), self.end
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained class-based language model.

    ``class_of`` maps token ids, including ``NO_TOKEN``, to classes. ``log_shares`` holds the
    within-class log probabilities, indexed by previous class and token id.
    """

    subwords: SubwordTokenizer
    class_of: np.ndarray
    log_shares: np.ndarray
    attention: AttentionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of the text, and ``n_subwords``, including EOS.

        A text that is null or has no words is scored as EOS alone. No shuffle is required.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def score_texts(batches: Iterator[pa.Array]) -> Iterator[dict]:
            words = map(arrays.lower_case_words, batches)
            for packed_ids in map(model_bc.value.subwords.encoder(), words):
                yield from model_bc.value.score_ids(packed_ids)

        scored = map_texts(docs, score_texts, _SCORES, WORD_SLICE_BYTES)
        return scored.with_columns(*_SCORE_COLUMNS)

    def score_ids(self, packed_ids: pa.Array) -> Iterator[dict]:
        """Yield the columns that :meth:`score` adds, for consecutive chunks of packed ids."""
        attention = self.attention.copy()
        for (inputs, targets), window_offsets in self.subwords.windows(packed_ids):
            windows = ContextWindows(inputs, self.class_of.take(targets))
            prev_classes = self.class_of.take(inputs[:, STRIDE:])
            log_probs = self.log_shares.take(
                prev_classes * self.log_shares.shape[1] + targets
            )
            token_mask = targets != NO_TOKEN
            log_probs *= token_mask
            for start in range(0, len(log_probs), _WINDOWS_PER_PASS):
                chunk = slice(start, start + _WINDOWS_PER_PASS)
                log_probs[chunk] += attention.log_probabilities(windows.take(chunk))
            starts = window_offsets[:-1] * STRIDE
            yield {
                "score": np.add.reduceat(log_probs.ravel(), starts, dtype=np.float64)
                / np.log(10),
                "n_subwords": np.add.reduceat(
                    token_mask.ravel(), starts, dtype=np.int64
                ),
            }


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> LanguageModel:
    """Train on all documents. Empty input gives a roughly uniform distribution over tokens."""
    with workspace(docs.sparkSession):
        tokenizer = SubwordTokenizer(vocabulary)
        return _fit_encoded(
            _encode_documents(docs, F.lit(True), tokenizer), tokenizer, config
        )


def fit_and_score(
    docs: DataFrame,
    train_filter: Column,
    vocabulary: Vocabulary,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train on rows matching ``train_filter``, then score all rows like :meth:`LanguageModel.score`.

    Texts are tokenized only once for both steps. Duplicate rows each count towards training, and
    the result does not depend on row order or partitioning.
    """
    with workspace(docs.sparkSession) as materialize_result:
        tokenizer = SubwordTokenizer(vocabulary)
        scored_df = _fit_and_score_encoded(
            _encode_documents(docs, train_filter, tokenizer), tokenizer, config
        )
        scores_df = materialize_result(
            scored_df.select("key", *_SCORE_COLUMNS).dropDuplicates(["key"])
        )
    return join_results(docs, document_key(), scores_df).with_columns(*_SCORE_COLUMNS)


def score_with_baseline(
    docs: DataFrame,
    train_filter: Column,
    vocabulary: Vocabulary,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Replace ``text`` with the columns that ``score_words`` and :func:`fit_and_score` would add.

    Both models share one word-splitting pass, and the other columns are carried along with the
    token ids to avoid joining results back to the documents. Returns one row per input row.
    """
    with workspace(docs.sparkSession) as materialize_result:
        tokenizer = SubwordTokenizer(vocabulary)
        tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
        texts_df = _select_model_inputs(
            docs, train_filter, F.struct("*").dropFields("text").alias("given")
        )
        split_df = _materialize_token_ids(
            split_texts(texts_df, ids=lambda: tokenizer_bc.value.encoder()), tokenizer
        )
        baseline_df = score_split(split_df)
        scored_df = _fit_and_score_encoded(split_df, tokenizer, config).join(
            baseline_df, "number", "left"
        )
        output_cols = (*WORD_COLUMNS, *_SCORE_COLUMNS)
        temp_col = temp_column_name()
        result_df = scored_df.select("given.*", F.struct(*output_cols).alias(temp_col))
        return materialize_result(
            AnnotatedFrame(result_df, temp_col).with_columns(*output_cols)
        )


def _select_model_inputs(
    docs: DataFrame, train_filter: Column, *extra_cols: Column
) -> DataFrame:
    """Select ``key``, ``learn``, ``extra_cols`` and ``text``, avoiding clashes with input columns."""
    fields = (document_key().alias("key"), train_filter.alias("learn"), *extra_cols)
    temp_col = temp_column_name()
    return docs.withColumn(temp_col, F.struct(*fields)).select(f"{temp_col}.*", "text")


def _encode_documents(
    docs: DataFrame, train_filter: Column, tokenizer: SubwordTokenizer
) -> DataFrame:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.Array]) -> Iterator[dict]:
        words = map(arrays.lower_case_words, batches)
        return (
            {"ids": packed_ids}
            for packed_ids in map(tokenizer_bc.value.encoder(), words)
        )

    encoded = map_texts(
        _select_model_inputs(docs, train_filter),
        encode,
        "ids: binary",
        WORD_SLICE_BYTES,
    )
    return _materialize_token_ids(encoded.with_columns("ids"), tokenizer)


def _materialize_token_ids(
    encoded_df: DataFrame, tokenizer: SubwordTokenizer
) -> DataFrame:
    token_count = (F.octet_length("ids") / tokenizer.dtype.itemsize + 1).cast("long")
    # Skip compression: packed ids compress poorly and are read on every pass.
    return materialize(
        encoded_df.drop("text").withColumn("tokens", token_count), "none"
    )


def _fit_and_score_encoded(
    encoded_df: DataFrame, tokenizer: SubwordTokenizer, config: TrainingConfig
) -> DataFrame:
    """Train on the rows where ``learn`` is true, and add the model's scores to all rows."""
    model = _fit_encoded(encoded_df.where("learn"), tokenizer, config)
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(f"struct<{_SCORES}>")
    def score_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in batches:
            for columns in model_bc.value.score_ids(packed_ids):
                yield pa.record_batch(columns).to_struct_array()

    return annotate(encoded_df, score_ids("ids")).with_columns(*_SCORE_COLUMNS)


def _fit_encoded(
    encoded_df: DataFrame, tokenizer: SubwordTokenizer, config: TrainingConfig
) -> LanguageModel:
    counts = _count_tokens(
        encoded_df, tokenizer, np.zeros(tokenizer.end + 2, np.int32)
    )[0]
    counts = counts + _TOKEN_SMOOTHING
    token_to_class = _assign_token_classes(tokenizer, counts, config.classes)
    classes = token_to_class[:-1]
    class_counts = np.bincount(classes, counts)

    def estimate_token_probs(context_counts: np.ndarray) -> np.ndarray:
        """Return each token's within-class probability, smoothed towards its corpus-wide value."""
        smoothed = context_counts + _CONTEXT_SMOOTHING * counts / class_counts[classes]
        return smoothed / np.bincount(classes, smoothed)[classes]

    log_probs = [
        np.log(estimate_token_probs(row))
        for row in _count_tokens(encoded_df, tokenizer, token_to_class)
    ]

    attention = AttentionModel.random(
        len(counts), class_counts / counts.sum(), config.width
    )
    staged_df = encoded_df.withColumn(
        "stage", F.pmod(F.xxhash64("key"), F.lit(config.stages))
    )
    stage_sizes = staged_df.groupBy("stage").sum("tokens").collect()
    for stage_index, (stage, num_tokens) in enumerate(sorted(stage_sizes)):
        # Partition and sort by hash so that training is deterministic for any input layout.
        shuffle_key = F.xxhash64(F.lit(stage), "key")
        num_replicas = ceil(num_tokens / config.tokens_per_copy)
        stage_df = staged_df.where(F.col("stage") == stage).select(
            shuffle_key.alias("lot"), "ids"
        )
        partitioned_df = stage_df.repartitionById(
            num_replicas, F.pmod("lot", F.lit(num_replicas)).cast("int")
        )
        lr_scale = 1 - stage_index / len(stage_sizes)
        attention = _train_stage(
            partitioned_df.sortWithinPartitions("lot"),
            tokenizer,
            token_to_class,
            attention,
            lr_scale,
        )
    return LanguageModel(
        tokenizer, token_to_class, np.array(log_probs, np.float32), attention
    )


def _assign_token_classes(
    tokenizer: SubwordTokenizer, counts: np.ndarray, num_classes: int
) -> np.ndarray:
    """Bucket the tokens, sorted by their bytes, into classes of roughly equal frequency.

    Tokens in a class then have similar prefixes, which is what context predicts best. EOS gets its
    own class.
    """
    order = np.array([tokenizer.ranks[token] for token in sorted(tokenizer.ranks)])
    midpoints = np.cumsum(counts[order]) - counts[order] / 2
    token_to_class = np.zeros(len(counts), np.int64)
    token_to_class[order] = 1 + midpoints * (num_classes - 1) // counts[order].sum()
    return np.append(
        np.unique(token_to_class, return_inverse=True)[1], NO_TOKEN
    ).astype(np.int32)


def _count_tokens(
    encoded_df: DataFrame, tokenizer: SubwordTokenizer, token_to_class: np.ndarray
) -> np.ndarray:
    """Count how often each token follows a token of each class, across all documents."""
    shape = (token_to_class.max() + 1, tokenizer.end + 1)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape[::-1], np.int64)
        for batch in batches:
            for chunk in arrays.slice_by_bytes(batch["ids"], _SLICE_BYTES):
                ids, offsets = arrays.unpack_binary(
                    batch["ids"][chunk], tokenizer.dtype
                )
                ids_with_eos = np.insert(ids, offsets, tokenizer.end).astype(np.intp)
                np.add.at(
                    counts.reshape(-1),
                    ids_with_eos[1:] * shape[0] + token_to_class[ids_with_eos[:-1]],
                    1,
                )
        yield _to_sparse_rows(counts)

    return _sum_matrices(encoded_df.select("ids"), count_partition, shape[::-1]).T


def _train_stage(
    df: DataFrame,
    tokenizer: SubwordTokenizer,
    token_to_class: np.ndarray,
    base_model: AttentionModel,
    lr_scale: float,
) -> AttentionModel:
    """Train a replica per partition, and average each row's delta over the replicas that changed it."""

    def train_replica(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = base_model.copy()
        rng = np.random.default_rng(0)
        trainer = Trainer(model)
        for batch in batches:
            for (inputs, targets), _ in tokenizer.windows(batch["ids"]):
                windows = ContextWindows(inputs, token_to_class[targets])
                order = rng.permutation(len(inputs))
                for start in range(0, len(order), _WINDOWS_PER_STEP):
                    minibatch = windows.take(order[start : start + _WINDOWS_PER_STEP])
                    trainer.step(
                        minibatch, lr_scale * _DENSE_RATE, lr_scale * _EMBEDDING_RATE
                    )
        delta = model.matrix - base_model.matrix
        yield _to_sparse_rows(np.column_stack([delta, delta.any(axis=1)]))

    num_rows, width = base_model.matrix.shape
    sums = _sum_matrices(df, train_replica, (num_rows, width + 1))
    mean_delta = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
    return AttentionModel(
        base_model.matrix + mean_delta.astype(np.float32), base_model.classes
    )


def _to_sparse_rows(matrix: np.ndarray) -> pa.RecordBatch:
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    offsets = np.arange(len(nonzero_rows) + 1, dtype=np.int32) * matrix.shape[1]
    values = pa.ListArray.from_arrays(
        offsets, matrix[nonzero_rows].astype(np.float64).ravel()
    )
    return pa.record_batch({"row": nonzero_rows, "values": values})


def _sum_matrices(
    df: DataFrame, partition_fn: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the :func:`_to_sparse_rows` output of all partitions by row index into a dense matrix."""
    sums = F.array(*(F.sum(F.col("values")[column]) for column in range(shape[1])))
    partial_df = df.mapInArrow(partition_fn, "row long, values array<double>")
    table = partial_df.groupBy("row").agg(sums.alias("values")).toArrow()
    total = np.zeros(shape)
    values = arrays.combine_chunks(table["values"]).flatten().to_numpy()
    total[table["row"].to_numpy()] = values.reshape(-1, shape[1])
    return total
