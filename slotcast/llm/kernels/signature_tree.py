"""An exact Jaccard similarity join over a bounded number of sets, using dual-tree traversal.

A set's signature is a bitmap of its tokens. Each node stores the bitwise OR of the signatures in
its subtree and the range of their set sizes. The overlap of two sets under two nodes is at most the
number of bits the nodes share, plus the number of bit collisions within one set. Node pairs that
cannot reach the overlap required by the threshold are pruned, and overlaps for the remaining leaf
pairs are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

LEAF_SETS = 64
MAX_SIGNATURE_BITS = 1 << 20

_BITS_PER_TOKEN = 4
_TOKENS_PER_PRODUCT = 1 << 16


class IncidenceMatrix:
    """A token-by-set membership matrix, for counting a few sets' overlaps by matrix product."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._tokens, token_rows = np.unique(np.concatenate(sets), return_inverse=True)
        self._holds = np.zeros((len(self._tokens), len(sets)), np.uint8)
        self._holds[
            token_rows, np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        ] = 1

    def overlaps(self, other: IncidenceMatrix) -> np.ndarray:
        counts = np.zeros((self._holds.shape[1], other._holds.shape[1]), np.int64)
        if not len(other._tokens):
            return counts
        other_rows = np.searchsorted(other._tokens[:-1], self._tokens)
        common_rows = np.flatnonzero(other._tokens[other_rows] == self._tokens)
        for start in range(0, len(common_rows), _TOKENS_PER_PRODUCT):
            batch = common_rows[start : start + _TOKENS_PER_PRODUCT]
            left = self._holds[batch]
            right = other._holds[other_rows[batch]]
            counts += (left.astype(np.float32).T @ right.astype(np.float32)).astype(
                np.int64
            )
        return counts


@dataclass(eq=False)
class SignatureNode:
    """A node of a signature tree.

    ``members`` holds the indices of the sets in its subtree. ``hidden`` is the maximum number of
    bit collisions (tokens minus distinct bits) in any one of those sets.
    """

    members: np.ndarray
    signature: np.ndarray
    min_size: int
    max_size: int
    hidden: int
    children: tuple[SignatureNode, ...] = ()
    sets: Sequence[np.ndarray] = ()

    @cached_property
    def incidence(self) -> IncidenceMatrix:
        return IncidenceMatrix(self.sets)

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(tokens) for tokens in self.sets])


def choose_signature_bits(sets: Sequence[np.ndarray]) -> int:
    """Choose a signature width that leaves most bits unset, even at the root.

    Trees that will be joined must use the same width.
    """
    target_bits = _BITS_PER_TOKEN * sum(len(tokens) for tokens in sets)
    return min(MAX_SIGNATURE_BITS, max(64, 1 << target_bits.bit_length()))


def build(
    sets: Sequence[np.ndarray],
    members: Sequence[int],
    bits: int,
    leaf_sets: int = LEAF_SETS,
) -> SignatureNode:
    """Build a signature tree over the sets indexed by ``members``.

    Each set must be a sorted, non-empty array of uniformly distributed hashes.
    """

    def build_subtree(members: np.ndarray) -> SignatureNode:
        if len(members) <= leaf_sets:
            return _build_leaf([sets[member] for member in members], members, bits)
        left = build_subtree(members[: len(members) // 2])
        right = build_subtree(members[len(members) // 2 :])
        size_range = min(left.min_size, right.min_size), max(
            left.max_size, right.max_size
        )
        max_collisions = max(left.hidden, right.hidden)
        return SignatureNode(
            members,
            left.signature | right.signature,
            *size_range,
            max_collisions,
            (left, right),
        )

    # Sets of similar size with the same minimum hash tend to be similar, which keeps bounds tight.
    return build_subtree(
        np.array(sorted(members, key=lambda m: (len(sets[m]).bit_length(), sets[m][0])))
    )


def _build_leaf(
    sets: Sequence[np.ndarray], members: np.ndarray, bits: int
) -> SignatureNode:
    bitmap, max_collisions = np.zeros(bits, bool), 0
    for tokens in sets:
        bit_indices = tokens >> np.uint64(65 - bits.bit_length())
        bitmap[bit_indices] = True
        max_collisions = max(
            max_collisions, int(np.count_nonzero(bit_indices[1:] == bit_indices[:-1]))
        )
    sizes = [len(tokens) for tokens in sets]
    signature = np.packbits(bitmap).view(np.uint64)
    return SignatureNode(
        members, signature, min(sizes), max(sizes), max_collisions, sets=sets
    )


def may_reach_threshold(
    left: SignatureNode, right: SignatureNode, threshold: Fraction
) -> bool:
    """Return False only if no pair of sets, one from each subtree, reaches the threshold."""
    common_bits = int(np.bitwise_count(left.signature & right.signature).sum())
    overlap = min(
        common_bits + min(left.hidden, right.hidden), left.max_size, right.max_size
    )
    union = max(left.min_size, overlap) + max(right.min_size, overlap) - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


def join(
    left: SignatureNode, right: SignatureNode, threshold: Fraction
) -> Iterator[tuple[SignatureNode, SignatureNode, np.ndarray]]:
    """Yield each leaf pair that has matching sets, along with its boolean match matrix.

    A self-join reports each match once.
    """
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        if left is right and left.children:
            first, second = left.children
            stack += [(first, second), (second, second), (first, first)]
        elif left is not right and not may_reach_threshold(left, right, threshold):
            continue
        elif left.children or right.children:
            stack += [
                (a, b)
                for a in left.children or [left]
                for b in right.children or [right]
            ]
        else:
            overlap = left.incidence.overlaps(right.incidence)
            union = left.sizes[:, None] + right.sizes - overlap
            is_match = overlap * threshold.denominator >= union * threshold.numerator
            is_match = np.triu(is_match, 1) if left is right else is_match
            if is_match.any():
                yield left, right, is_match
