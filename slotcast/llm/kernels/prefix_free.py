"""Suffix arrays by prefix-free parsing (Boucher et al., Algorithms for Molecular Biology, 2019).

A trigger is a window whose rolling hash is divisible by the period. A phrase runs from the start of
one trigger to the end of the next, so the text becomes a dictionary of distinct phrases and a
parse, the sequence of their ranks. Both are small for repetitive text, and only they need suffix
sorting.

No phrase suffix longer than the window is a proper prefix of another, as that would put a trigger
inside a phrase. Suffixes of the text are therefore ordered by their phrase suffixes, with ties
broken by the parse suffixes that follow.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from slotcast.llm.kernels.arrays import (
    change_mask,
    lengths_to_offsets,
    pack_binary,
    ranges,
    unpack_binary,
    rolling_hashes,
)

WINDOW = 8
PERIOD = 32


class PrefixFreeParse(NamedTuple):
    """The concatenated distinct phrases, their offsets, and the text as phrase indices."""

    dictionary: np.ndarray
    offsets: np.ndarray
    parse: np.ndarray


def parse_text(
    text: np.ndarray, window: int = WINDOW, period: int = PERIOD
) -> PrefixFreeParse:
    """Compute the prefix-free parse of a byte array.

    Bytes map to the symbols 1 to 256, and a window of zeros is appended as the final trigger.
    """
    symbols = np.concatenate([text.astype(np.uint16) + 1, np.zeros(window, np.uint16)])
    triggers = (
        np.flatnonzero(rolling_hashes(text, window)[1:] % np.uint64(period) == 0) + 1
    )
    starts = np.concatenate([[0], triggers])
    lengths = np.diff(starts, append=len(text)) + window
    phrases = pack_binary(
        symbols[ranges(starts, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()
    return PrefixFreeParse(
        *unpack_binary(phrases.dictionary, np.uint16), phrases.indices.to_numpy()
    )


def suffix_array(
    text: np.ndarray, window: int = WINDOW, period: int = PERIOD
) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    dictionary, offsets, parse = parse_text(text, window, period)
    dictionary_ranks = suffix_ranks(dictionary, offsets)
    phrase_starts = offsets[parse]
    parse_ranks = suffix_ranks(
        dictionary_ranks[phrase_starts], np.array([0, len(parse)])
    )

    trimmed_lengths = np.diff(offsets)[parse] - window
    keys = (
        dictionary_ranks[ranges(phrase_starts, trimmed_lengths)].astype(np.int64) << 32
    )
    keys |= np.repeat(np.append(parse_ranks[1:], 0), trimmed_lengths)
    return np.argsort(keys)


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of strings of positive symbols by prefix doubling.

    Suffixes do not cross string boundaries. Ranks start at 1, and equal suffixes share a rank.
    """
    pending = np.arange(len(symbols), dtype=np.int32)
    suffix_lengths = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets)) - pending
    bits = int(symbols.max()).bit_length()
    depth = 63 // bits
    keys = np.zeros(len(symbols), np.int64)
    for step in range(depth):
        keys <<= bits
        shifted = symbols[step:]
        keys[: len(shifted)] |= shifted * (suffix_lengths[: len(shifted)] > step)

    # Pending suffixes are not yet fully ordered; ``slots`` holds the rank positions they occupy.
    # Each round sorts them by their first ``depth`` symbols and keeps only the unresolved ties.
    ranks = np.zeros(len(symbols) + 1, np.int32)
    slots = pending + 1
    while len(pending):
        order = np.argsort(keys)
        pending = pending[order]
        is_group_start = change_mask(keys[order])
        ranks[pending] = np.maximum.accumulate(slots * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True)) & (
            suffix_lengths[pending] >= depth
        )
        pending, slots = pending[is_tied], slots[is_tied]
        next_positions = np.where(
            suffix_lengths[pending] > depth, pending + depth, len(symbols)
        )
        keys = ranks[pending].astype(np.int64) << 32 | ranks[next_positions]
        depth *= 2
    return ranks[:-1]


def matches_previous(
    text: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return whether the ``length`` bytes at each position equal those at the previous entry."""
    word_size = 8 if length >= 8 else 1
    words = np.ndarray(
        len(text) - word_size + 1,
        f"u{word_size}",
        np.ascontiguousarray(text),
        strides=(1,),
    )
    words = np.ascontiguousarray(words)
    is_match = np.ones(len(positions), bool)
    for offset in {*range(0, length - word_size, word_size), length - word_size}:
        is_match &= ~change_mask(words[offset:][positions])
    return is_match
