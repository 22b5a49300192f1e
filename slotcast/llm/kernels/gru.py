"""A bidirectional gated recurrent network (Cho et al., 2014) that labels every byte of a segment.

Segments are batched as the rows of a matrix and processed one byte per step in both directions.
Array axes are ordered as step, gate, direction, segment and hidden unit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from slotcast.llm.kernels.adam import Adam
from slotcast.llm.kernels.arrays import lengths_to_offsets

# Padding for short segments. It never occurs in UTF-8 and leaves the hidden state unchanged.
PAD = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
_GATE_SATURATION = 30.0


class BidirectionalGru(NamedTuple):
    """GRU weights. ``inputs`` holds per-gate byte embeddings; the backward ones start at row 256."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator, dtype=np.float32
    ) -> BidirectionalGru:
        inputs = rng.normal(0, 0.1, (3, 2 * 256, hidden_size))
        inputs[_UPDATE] += np.linspace(-1, 3, hidden_size)
        inputs[_UPDATE, PAD::256] = _GATE_SATURATION
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / hidden_size**0.5, (2, n_labels, hidden_size))
        return cls(
            *(
                a.astype(dtype)
                for a in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
            )
        )

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by label, position and segment, with 0 at padding."""
        return self._labelled(
            self._states(_to_bidirectional_inputs(segments)), segments
        )

    def gradients(self, segments: np.ndarray, labels: np.ndarray) -> BidirectionalGru:
        """Compute gradients of the mean per-byte cross entropy by backpropagation through time."""
        input_ids = _to_bidirectional_inputs(segments)
        tape = []
        states = self._states(input_ids, tape)
        mask = segments.T != PAD
        grad_logits = self._labelled(states, segments)
        grad_logits[labels, :, np.arange(len(labels))] -= mask.T
        grad_logits /= mask.sum()
        directional_grads = np.stack([grad_logits, grad_logits[:, ::-1]])
        grad_from_outputs = np.einsum(
            "dlts,dlu->tdsu", directional_grads, self.outputs, optimize=True
        )

        grad_input_proj = np.empty((len(input_ids), 3, *states.shape[1:]), states.dtype)
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_state = np.zeros_like(states[0])
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        for step in reversed(range(len(input_ids))):
            update, reset, candidate, hidden_proj = tape[step]
            grad_state += grad_from_outputs[step]
            grad_candidate = grad_state * (1 - update)
            grad_pre_tanh = grad_candidate * (1 - candidate * candidate)
            grad_input_proj[step, _UPDATE] = (
                grad_candidate * update * (states[step] - candidate)
            )
            grad_input_proj[step, _RESET] = (
                grad_pre_tanh * hidden_proj * reset * (1 - reset)
            )
            grad_input_proj[step, _CANDIDATE] = grad_pre_tanh
            grad_hidden_proj[step] = grad_input_proj[step]
            grad_hidden_proj[step, _CANDIDATE] *= reset
            grad_state = grad_state * update + (
                grad_hidden_proj[step] @ recurrent_transposed
            ).sum(axis=0)

        hidden_size = states.shape[-1]
        flat_indices = (
            input_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        grad_inputs = [
            np.bincount(
                flat_indices, grad_input_proj[:, gate].ravel(), 512 * hidden_size
            )
            for gate in range(3)
        ]
        grad_inputs = np.reshape(grad_inputs, self.inputs.shape).astype(states.dtype)
        grad_inputs[:, PAD::256] = 0
        return BidirectionalGru(
            grad_inputs,
            (states[:-1, None].swapaxes(3, 4) @ grad_hidden_proj).sum(axis=0),
            np.einsum("dlts,tdsu->dlu", directional_grads, states[1:], optimize=True),
            grad_logits.sum(axis=(1, 2))[:, None],
        )

    def _states(self, input_ids: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the initial hidden state followed by the hidden state after each step."""
        states = np.empty(
            (len(input_ids) + 1, *input_ids.shape[1:], self.inputs.shape[-1]),
            self.inputs.dtype,
        )
        states[0] = 0
        for step, state in enumerate(states[:-1]):
            activations = self.inputs.take(input_ids[step], axis=1)
            hidden_proj = state @ self.recurrent
            gates = activations[:_CANDIDATE]
            candidate = activations[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            np.exp(np.negative(gates, out=gates), out=gates)
            gates += 1
            np.divide(1, gates, out=gates)
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            next_state = np.subtract(state, candidate, out=states[step + 1])
            next_state *= gates[_UPDATE]
            next_state += candidate
            if tape is not None:
                tape.append((*activations, hidden_proj[_CANDIDATE]))
        return states

    def _labelled(self, states: np.ndarray, segments: np.ndarray) -> np.ndarray:
        directional_logits = self.outputs @ states[1:].swapaxes(2, 3)
        logits = directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs *= (segments.T != PAD)[:, None] / probs.sum(axis=1, keepdims=True)
        return probs.swapaxes(0, 1)


def _to_bidirectional_inputs(segments: np.ndarray) -> np.ndarray:
    forward = segments.T.astype(np.intp)
    return np.ascontiguousarray(np.stack([forward, forward[::-1] + 256], axis=1))


def split_segments(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased texts as padded ``width``-byte rows, and each text's row offset."""
    counts = [-(-len(text) // width) for text in texts]
    padded = (
        text.ljust(n * width, bytes([PAD]))
        for text, n in zip(texts, counts, strict=True)
    )
    segments = np.frombuffer(b"".join(padded).lower(), np.uint8).reshape(-1, width)
    return segments, lengths_to_offsets(np.array(counts, np.int64))


def train(
    segments: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    n_steps: int,
    batch_size: int,
    learning_rate: float,
) -> BidirectionalGru:
    """Train on labelled segments with class-balanced sampling. Labels are zero-based."""
    rng = np.random.default_rng(0)
    label_counts = np.bincount(labels)
    network = BidirectionalGru.random(hidden_size, len(label_counts), rng)
    optimizer = Adam(network)
    batches = rng.choice(
        len(labels),
        (n_steps, batch_size),
        p=1 / label_counts[labels] / len(label_counts),
    )
    for step, batch_indices in enumerate(batches):
        gradients = network.gradients(segments[batch_indices], labels[batch_indices])
        optimizer.step(gradients, learning_rate * min(1, 2 * (1 - step / n_steps)))
    return network
