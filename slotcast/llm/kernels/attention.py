"""Single-layer causal self-attention over sliding windows of token ids, with backpropagation.

A window is ``2 * STRIDE`` tokens. Its first half is context only and its second half is predicted,
so consecutive windows overlap by half and every token is predicted exactly once. With one head, the
query and key projections are fused into one matrix. Relative positions get a learned bias.

The model predicts the next token's class. A full-vocabulary softmax would cost a thousand times as
much as everything else (Goodman, "Classes for fast maximum entropy training", 2001).
"""

from __future__ import annotations

from math import e, log2, prod
from typing import NamedTuple

import numpy as np

from slotcast.llm.kernels import arrays
from slotcast.llm.kernels.adam import Adam

STRIDE = 8
NO_TOKEN = -1

# Logits are scaled to base 2 because exp2 is the cheapest exponential to compute.
_LOG2_E = log2(e)
_MAX_LOGIT = 30 * _LOG2_E
_CACHE_LINE = 64
# Relative distances, indexed by (key position, query position).
_DISTANCES = STRIDE + np.arange(STRIDE) - np.arange(2 * STRIDE)[:, None]
_CAUSAL = _DISTANCES >= 0
_CAUSAL_DISTANCES = _DISTANCES[_CAUSAL]


class ContextWindows(NamedTuple):
    """Inputs and targets of each window, padded with ``NO_TOKEN`` before and after a text."""

    inputs: np.ndarray
    targets: np.ndarray

    def take(self, indices: slice | np.ndarray) -> ContextWindows:
        if isinstance(indices, slice):
            return ContextWindows(self.inputs[indices], self.targets[indices])
        return ContextWindows(
            self.inputs.take(indices, axis=0), self.targets.take(indices, axis=0)
        )


def build_windows(
    token_ids: np.ndarray, offsets: np.ndarray, eos_id: int
) -> tuple[ContextWindows, np.ndarray]:
    """Return all windows and each text's window offset. Texts start and end with ``eos_id``."""
    lengths = np.diff(offsets)
    window_offsets = arrays.lengths_to_offsets(lengths // STRIDE + 1)
    starts = window_offsets[:-1] * STRIDE
    targets = np.full(window_offsets[-1] * STRIDE, NO_TOKEN, np.int32)
    targets[arrays.ranges(starts, lengths)] = token_ids
    targets[starts + lengths] = eos_id
    current = np.roll(targets, 1)
    current[starts] = eos_id
    current = current.reshape(-1, STRIDE)
    context = np.roll(current, 1, axis=0)
    context[window_offsets[:-1]] = NO_TOKEN
    return (
        ContextWindows(np.hstack([context, current]), targets.reshape(-1, STRIDE)),
        window_offsets,
    )


class _RowMatrix:
    """A ``matrix`` with one row per token, plus ``blocks`` and ``windows`` views of it.

    BLAS multiplies small blocks without copying, whereas it repacks a large matrix first.
    """

    def __init__(self, matrix: np.ndarray):
        self.matrix, width = matrix, matrix.shape[1]
        self.blocks = matrix.reshape(STRIDE, -1, width)
        self.windows = matrix.reshape(-1, STRIDE, width)


class _ColumnMatrix:
    """A ``matrix`` with one column per token, plus a view with one small matrix per window."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.windows = matrix.reshape(len(matrix), -1, STRIDE).swapaxes(0, 1)


class _Workspace:
    """Preallocated buffers for a pass over ``size`` windows, reused to stay in the CPU cache."""

    def __init__(self, size: int, width: int, n_classes: int, dtype: np.dtype):
        self.size = size
        n_tokens = size * STRIDE
        window_len = 2 * STRIDE
        self.seen = _empty_aligned((size, window_len, width), dtype)
        self.attention = _ColumnMatrix(_empty_aligned((window_len, n_tokens), dtype))
        self.current, self.context, self.state = map(
            _RowMatrix, _empty_aligned((3, n_tokens, width), dtype)
        )
        self.ones = np.ones(max(n_tokens, window_len), dtype)
        self.first_cells = np.arange(0, n_tokens * n_classes, n_classes)

        # Aliases ``context``: only needed before the context is computed and after its last use.
        self.columns = _ColumnMatrix(self.context.matrix.reshape(width, n_tokens))
        # ``by_score`` and ``by_key`` alias ``weights``: they are only needed after its last use.
        shared_buffer = _empty_aligned(
            (max(n_classes, window_len + 2 * width), n_tokens), dtype
        )
        self.weights = _RowMatrix(
            shared_buffer[:n_classes].reshape(n_tokens, n_classes)
        )
        self.by_score = _ColumnMatrix(shared_buffer[:window_len])
        self.by_key = shared_buffer[window_len : window_len + 2 * width].reshape(
            self.seen.shape
        )

    def cells(self, targets: np.ndarray) -> np.ndarray:
        """Return each target's flat index into ``weights``, using class 0 for padding."""
        return self.first_cells + np.maximum(targets, 0)


class AttentionModel:
    """Attention model whose weights are all views of one ``matrix``, so replicas are easy to average.

    Not thread-safe: each instance reuses its own buffers, so each thread needs a :meth:`copy`.
    """

    def __init__(self, matrix: np.ndarray, n_classes: int):
        self.matrix = matrix
        self.classes = n_classes
        width = matrix.shape[1]
        dense_rows = _dense_rows(width, n_classes)
        self.dense = matrix[:dense_rows].reshape(-1)
        self.embeddings = matrix[dense_rows:]
        query, value, output, self._by_distance, _ = np.split(
            self.dense, np.cumsum(_dense_sizes(width, n_classes))
        )
        self._query = query.reshape(width, width)
        self._value = value.reshape(width, width)
        self._output = output.reshape(width + 1, n_classes)
        self._work: _Workspace | None = None

    def __reduce__(self):
        return AttentionModel, (self.matrix, self.classes)

    @classmethod
    def random(
        cls, vocab_size: int, class_priors: np.ndarray, width: int, dtype=np.float32
    ) -> AttentionModel:
        """Initialise a model that roughly predicts the class priors and attends to nearby tokens."""
        n_rows = _dense_rows(width, len(class_priors)) + vocab_size
        matrix = np.random.default_rng(0).normal(0, 0.1, (n_rows, width)).astype(dtype)
        model = cls(matrix, len(class_priors))
        model._output[-1] = np.log(class_priors * len(class_priors))
        model._by_distance[:] = -0.5 * np.abs(np.arange(2 * STRIDE) - 1.5)
        return model

    def copy(self) -> AttentionModel:
        """Return an independent copy, cache-line aligned for fast embedding lookups."""
        matrix = _empty_aligned(self.matrix.shape, self.matrix.dtype)
        matrix[:] = self.matrix
        return AttentionModel(matrix, self.classes)

    def log_probabilities(self, windows: ContextWindows) -> np.ndarray:
        """Return the log probability of each target class, or 0 at padding."""
        buffers = self._forward(windows.inputs)
        targets = windows.targets.ravel()
        exp_logits = buffers.weights.matrix
        priors = np.exp(self._output[-1])
        target_probs = (
            exp_logits.take(buffers.cells(targets))
            * priors.take(targets)
            / (exp_logits @ priors)
        )
        return (np.log(target_probs) * (targets != NO_TOKEN)).reshape(
            windows.targets.shape
        )

    def gradients(self, windows: ContextWindows) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed cross-entropy gradients for ``dense`` and each position's embedding.

        The embedding gradients are in a reused buffer that the model's next pass overwrites.
        """
        buffers = self._forward(windows.inputs)
        targets = windows.targets.ravel()
        embedded = buffers.seen
        attention = buffers.attention
        grad_logits = buffers.weights
        mask = (targets != NO_TOKEN).astype(embedded.dtype)
        priors = np.exp(self._output[-1])
        # ``grad_logits`` omits the ``priors`` factor, which is cheaper to apply to the small matrices.
        grad_logits.matrix *= (mask / (grad_logits.matrix @ priors))[:, None]
        np.subtract.at(
            grad_logits.matrix.reshape(-1),
            buffers.cells(targets),
            mask / priors.take(targets),
        )
        grad_output_bias = (
            grad_logits.matrix.T @ buffers.ones[: len(targets)]
        ) * priors
        grad_output = _sum_outer_products(buffers.state, grad_logits) * priors

        # From here on, each result overwrites a buffer that is no longer needed.
        grad_state = _project(
            grad_logits, (self._output[:-1] * priors).T, buffers.state
        )
        grad_value = _sum_outer_products(buffers.context, grad_state)
        np.matmul(self._value, grad_state.matrix.T, out=buffers.columns.matrix)
        grad_scores = _window_inner_products(
            embedded, buffers.columns, buffers.by_score
        )
        grad_scores.matrix -= np.einsum(
            "pt,pt->t", grad_scores.matrix, attention.matrix
        )
        grad_scores.matrix *= attention.matrix
        grad_pair_bias = buffers.ones[: buffers.size] @ grad_scores.windows.swapaxes(
            0, 1
        )

        grad_context = _project(grad_state, self._value.T, buffers.context)
        grad_queries = _RowMatrix(buffers.by_key.reshape(2, len(targets), -1)[0])
        np.matmul(grad_scores.windows.mT, embedded, out=grad_queries.windows)
        grad_embedded = np.matmul(attention.windows, grad_context.windows, out=embedded)
        grad_query_proj = _sum_outer_products(buffers.current, grad_queries)
        grad_state.matrix += _project(
            grad_queries, self._query.T, buffers.context
        ).matrix
        queries = _project(buffers.current, self._query, buffers.context)
        grad_embedded += np.matmul(
            grad_scores.windows, queries.windows, out=buffers.by_key
        )
        grad_embedded[:, STRIDE:] += grad_state.windows

        grad_distance = np.bincount(_CAUSAL_DISTANCES, grad_pair_bias[_CAUSAL])
        flat_grads = np.concatenate(
            (grad_query_proj, grad_value, grad_output, grad_output_bias, grad_distance),
            axis=None,
        )
        grad_dense = np.zeros(len(self.dense), embedded.dtype)
        grad_dense[: len(flat_grads)] = flat_grads
        return grad_dense, grad_embedded

    def _forward(self, inputs: np.ndarray) -> _Workspace:
        """Run the forward pass up to the exponentiated class logits, without the output bias."""
        if self._work is None or self._work.size != len(inputs):
            self._work = _Workspace(
                len(inputs), len(self._query), self.classes, self.matrix.dtype
            )
        buffers = self._work
        embedded = self.embeddings.take(inputs, axis=0, out=buffers.seen, mode="wrap")
        buffers.current.windows[:] = embedded[:, STRIDE:]
        np.matmul(
            _LOG2_E * self._query.T,
            buffers.current.matrix.T,
            out=buffers.columns.matrix,
        )
        attention = _window_inner_products(embedded, buffers.columns, buffers.attention)
        _exp2_in_place(attention.matrix)
        bias = np.exp(self._by_distance).take(_DISTANCES) * _CAUSAL
        attention.matrix *= bias.repeat(buffers.size, axis=0).reshape(
            attention.matrix.shape
        )
        attention.windows[inputs[:, 0] == NO_TOKEN, :STRIDE] = 0
        attention.matrix *= 1 / (attention.matrix.T @ buffers.ones[: 2 * STRIDE])
        np.matmul(attention.windows.mT, embedded, out=buffers.context.windows)
        state = _project(buffers.context, self._value, buffers.state)
        state.matrix += buffers.current.matrix
        _exp2_in_place(
            _project(state, _LOG2_E * self._output[:-1], buffers.weights).matrix
        )
        return buffers


class Trainer:
    """Trains the dense weights with Adam and the embeddings with sparse row-wise Adagrad."""

    def __init__(self, model: AttentionModel):
        self._model = model
        self._adam = Adam([model.dense])
        self._squares = np.full(len(model.embeddings), 1.0, np.float32)
        self._places = np.zeros(len(model.embeddings), np.intp)
        # View each row as one element so that writing it back is a single copy.
        self._whole_rows = model.embeddings.view(f"V{model.embeddings[0].nbytes}")

    def step(
        self, windows: ContextWindows, dense_lr: float, embedding_lr: float
    ) -> None:
        grad_dense, grad_embedded = self._model.gradients(windows)
        self._adam.step([grad_dense], dense_lr)

        # Padding positions have zero gradient, so they can safely be mapped to token 0.
        input_ids = np.maximum(windows.inputs, 0).ravel().astype(np.intp)
        width = grad_embedded.shape[-1]
        in_batch = np.zeros(len(self._places), bool)
        in_batch[input_ids] = True
        (unique_ids,) = in_batch.nonzero()
        self._places[unique_ids] = np.arange(len(unique_ids))
        gradient = _scatter_add_rows(
            self._places.take(input_ids),
            grad_embedded.reshape(-1, width),
            len(unique_ids),
        )

        sum_squares = (
            self._squares.take(unique_ids) + _row_sums(gradient * gradient) / width
        )
        gradient *= (embedding_lr / np.sqrt(sum_squares))[:, None]
        self._squares[unique_ids] = sum_squares
        updated_rows = np.subtract(
            self._model.embeddings.take(unique_ids, axis=0), gradient, out=gradient
        )
        self._whole_rows.put(unique_ids, updated_rows.view(self._whole_rows.dtype))


def _dense_sizes(width: int, n_classes: int) -> list[int]:
    return [width * width, width * width, (width + 1) * n_classes, 2 * STRIDE]


def _dense_rows(width: int, n_classes: int) -> int:
    return -(-sum(_dense_sizes(width, n_classes)) // width)


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array so short rows do not straddle two lines."""
    buffer = np.empty(prod(shape) * dtype.itemsize + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE)


def _project(rows: _RowMatrix, weights: np.ndarray, out: _RowMatrix) -> _RowMatrix:
    """Compute ``rows @ weights`` into ``out``."""
    np.matmul(rows.blocks, np.ascontiguousarray(weights), out=out.blocks)
    return out


def _sum_outer_products(left: _RowMatrix, right: _RowMatrix) -> np.ndarray:
    """Compute ``left.T @ right``."""
    return (left.blocks.mT @ right.blocks).sum(axis=0)


def _window_inner_products(
    embedded: np.ndarray, columns: _ColumnMatrix, out: _ColumnMatrix
) -> _ColumnMatrix:
    """Compute the inner product of each token's column with every embedding in its window."""
    np.matmul(embedded, columns.windows, out=out.windows)
    return out


def _scatter_add_rows(
    indices: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum ``rows`` grouped by ``indices`` into ``n_groups`` output rows."""
    sums = np.zeros((n_groups, rows.shape[1]), rows.dtype)
    # ``add.at`` has a per-element cost, so use a complex view to add two values per element.
    packed_dtype = (
        rows.dtype if rows.shape[1] % 2 else np.result_type(rows.dtype, np.complex64)
    )
    flat = sums.view(packed_dtype).reshape(-1)
    flat_indices = np.arange(flat.size).reshape(n_groups, -1).take(indices, axis=0)
    np.add.at(flat, flat_indices.ravel(), rows.view(packed_dtype).ravel())
    return sums


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix-vector product, many times faster than ``sum`` for short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _exp2_in_place(logits: np.ndarray) -> None:
    if max(logits.max(), -logits.min()) > _MAX_LOGIT:
        logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    np.exp2(logits, out=logits)
