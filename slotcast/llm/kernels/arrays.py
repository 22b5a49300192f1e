"""Vectorised conversions between Arrow columns and flat NumPy arrays with row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CPU_CACHE_BYTES = 1 << 20
# The multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run over which all columns are constant."""
    starts = np.flatnonzero(change_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each sliding window, mixed into 64 uniformly distributed bits."""
    values = values.astype(np.uint64, copy=False)
    if len(values) < window_size:
        return values[:0]
    hashes, span = values, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = hashes[:-span] * np.uint64(pow(_BASE, span, 2**64)) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_BASE) + values[span:]
            span += 1
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _SCRAMBLE
    return hashes ^ (hashes >> np.uint64(29))


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary column, which must not contain nulls."""
    column = combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, dtype), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets. Inverse of :func:`unpack_binary`."""
    values = np.ascontiguousarray(values)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_object_list(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a column to a list of Python objects. Several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def slice_by_bytes(
    texts: pa.Array, max_bytes: int, max_rows: int = 1 << 30
) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_bytes``. An oversized row gets its own slice."""
    offsets, start = unpack_binary(texts)[1], 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def slice_by_keys(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches sorted by ``keys`` at each key change, for use with ``itertools.groupby``."""
    for batch in batches:
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        for start, length in zip(*runs(*columns), strict=True):
            yield tuple(column[start] for column in columns), batch.slice(start, length)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, min_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by ``key``, flushing between groups once ``text`` reaches ``min_bytes``."""
    buffered: list[pa.RecordBatch] = []
    bytes_needed, previous_key = min_bytes, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        offsets = unpack_binary(batch["text"])[1]
        boundaries = runs(keys)[0][int(keys[0] == previous_key) :]
        boundary_offsets, start = offsets[boundaries], 0
        while (
            next_boundary := np.searchsorted(
                boundary_offsets, offsets[start] + bytes_needed
            )
        ) < len(boundaries):
            yield pa.Table.from_batches(
                [*buffered, batch[start : boundaries[next_boundary]]]
            )
            buffered = []
            bytes_needed = min_bytes
            start = boundaries[next_boundary]
        buffered.append(batch[start:])
        bytes_needed = bytes_needed - (offsets[-1] - offsets[start])
        previous_key = keys[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[index[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def lower_case_words(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    """Split texts on ASCII whitespace and return the ASCII-lowercased words, dictionary-encoded.

    Each CPU-cache-sized chunk is split at word starts without copying, then dictionary-encoded.
    Only the dictionary entries are trimmed and lowercased before being merged into one dictionary.
    """
    texts = combine_chunks(texts)
    dictionaries = [pa.array([], pa.binary())]
    chunk_indices = [np.empty(0, int)]
    counts = [np.empty(0, int)]
    for chunk in slice_by_bytes(texts, _CPU_CACHE_BYTES):
        data, offsets = unpack_binary(texts[chunk])
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        follows_word_byte = np.concatenate([[False], is_word_byte])
        follows_word_byte[offsets] = False
        word_starts = np.flatnonzero(is_word_byte > follows_word_byte[:-1])
        encoded = pack_binary(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        dictionaries.append(encoded.dictionary)
        chunk_indices.append(encoded.indices.to_numpy())
        counts.append(np.diff(np.searchsorted(word_starts, offsets)))

    trimmed = pc.ascii_rtrim_whitespace(
        pa.concat_arrays(dictionaries).view(pa.string())
    )
    words = pc.ascii_lower(trimmed).view(pa.binary()).dictionary_encode()
    id_maps = np.split(
        words.indices.to_numpy(), np.cumsum([len(d) for d in dictionaries[:-1]])
    )
    word_ids = np.concatenate(
        [
            id_map[indices]
            for id_map, indices in zip(id_maps, chunk_indices, strict=True)
        ]
    )
    return EncodedWords(
        words.dictionary, word_ids, lengths_to_offsets(np.concatenate(counts))
    )
