"""Find fingerprints shared between texts without creating one row per fingerprint.

A corpus has a fingerprint every few bytes, and most occur only once. Texts are therefore stored in
blocks, and each block emits its distinct fingerprints to hash buckets as packed postings of about
six bytes per entry. Each bucket aggregates its postings and returns only the shared fingerprints to
each block. Deduplicating within a block keeps frequent fingerprints from skewing a bucket.

Fingerprints are truncated before the shuffle, so collisions can cause false positives. Equal
fingerprints always get the same result, and a document frequency of 1 guarantees uniqueness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from slotcast.llm.kernels.arrays import (
    slice_by_bytes,
    change_mask,
    lengths_to_offsets,
    pack_binary,
    runs,
    unpack_binary,
)
from slotcast.llm.kernels.memory import releases_memory
from slotcast.operators.staging import materialize
from slotcast.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
FINGERPRINTS_PER_BUCKET = 1 << 20

_SLOT_BITS = 12
_BLOCKS_PER_TASK_BITS = 24


class Fingerprints(NamedTuple):
    """Hashes concatenated in text order, with the start offset of each text's hashes."""

    hashes: np.ndarray
    offsets: np.ndarray


class FingerprintStats(NamedTuple):
    """Each fingerprint's document frequency and, if shared, the lowest ``item`` containing it."""

    holders: np.ndarray
    owner: np.ndarray


def materialize_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Materialize rows with a binary ``text``, adding ``n_bytes`` and a unique ``item`` id.

    The id also encodes the row's block. Materializing keeps it stable across task retries.
    """

    @releases_memory
    def assign_item_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << _BLOCKS_PER_TASK_BITS
        for batch in batches:
            for row_slice in slice_by_bytes(
                batch["text"], block_bytes, 1 << _SLOT_BITS
            ):
                item_ids = (block_id << _SLOT_BITS) + np.arange(
                    row_slice.stop - row_slice.start
                )
                yield batch[row_slice].append_column("item", pa.array(item_ids))
                block_id += 1

    indexed_df = df.mapInArrow(
        assign_item_ids, StructType([*df.schema, StructField("item", LongType())])
    )
    return materialize(
        indexed_df.withColumn("n_bytes", F.octet_length("text").cast("long"))
    )


def map_blocks(
    blocks_df: DataFrame,
    fingerprint_fn: Callable[[pa.Array], Fingerprints],
    block_fn: Callable[[pa.Table, Callable[[np.ndarray], FingerprintStats]], pa.Table],
    schema: str,
    bytes_per_fingerprint: float,
) -> DataFrame:
    """Count fingerprints across ``blocks_df``, then map each block to rows of ``schema``.

    ``block_fn`` receives a block and a function that looks up its :class:`FingerprintStats`.
    ``bytes_per_fingerprint`` is the expected spacing of fingerprints, used to size the buckets.
    """
    total_bytes = blocks_df.agg(F.sum("n_bytes")).first()[0] or 0
    num_buckets = int(total_bytes / bytes_per_fingerprint / FINGERPRINTS_PER_BUCKET)
    codec = _HashCodec(max(num_buckets, get_shuffle_partitions(blocks_df.sparkSession)))

    @releases_memory
    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_ids = batch["item"].to_numpy()
            for start, length in zip(*runs(item_ids >> _SLOT_BITS), strict=True):
                fingerprints = fingerprint_fn(batch["text"].slice(start, length))
                yield _build_postings(
                    codec, fingerprints, item_ids[start : start + length]
                )

    def process_block(block: pa.Table, shared_stats: pa.Table) -> pa.Table:
        return block_fn(
            block, lambda hashes: _lookup_stats(codec, shared_stats, hashes)
        )

    postings_df = blocks_df.select("item", "text").mapInArrow(
        emit_postings,
        "bucket long, block long, keys binary, slots binary, counts binary",
    )
    shared_stats_df = postings_df.groupBy("bucket").applyInArrow(
        _aggregate_postings,
        "bucket long, block long, keys binary, holders binary, owners binary",
    )
    grouped_blocks = blocks_df.withColumn(
        "block", F.shiftright("item", _SLOT_BITS)
    ).groupBy("block")
    return grouped_blocks.cogroup(
        materialize(shared_stats_df).groupBy("block")
    ).applyInArrow(process_block, schema)


class _HashCodec:
    """Truncates a hash to a bucket id and a key, which fit into 64 bits together with a slot."""

    def __init__(self, num_buckets: int):
        self.key_bits = min(32, 63 - _SLOT_BITS - num_buckets.bit_length())
        self._count = np.uint64(num_buckets << self.key_bits)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._count).view(np.int64)

    def key(self, codes: np.ndarray) -> np.ndarray:
        return (codes & ((1 << self.key_bits) - 1)).astype(np.uint32)


def _build_postings(
    codec: _HashCodec, fingerprints: Fingerprints, item_ids: np.ndarray
) -> pa.RecordBatch:
    slot_mask = (1 << _SLOT_BITS) - 1
    slots = np.repeat(item_ids & slot_mask, np.diff(fingerprints.offsets))
    entries = np.sort(codec.of(fingerprints.hashes) << _SLOT_BITS | slots)
    entries = entries[change_mask(entries)]
    run_starts, counts = runs(entries >> _SLOT_BITS)
    distinct_codes = entries[run_starts] >> _SLOT_BITS
    bucket_starts, bucket_sizes = runs(distinct_codes >> codec.key_bits)
    offsets = lengths_to_offsets(bucket_sizes)
    return pa.record_batch(
        {
            "bucket": distinct_codes[bucket_starts] >> codec.key_bits,
            "block": np.full(len(bucket_sizes), item_ids[0] >> _SLOT_BITS),
            "keys": pack_binary(codec.key(distinct_codes), offsets),
            "slots": pack_binary(
                (entries[run_starts] & slot_mask).astype(np.uint16), offsets
            ),
            "counts": pack_binary(counts.astype(np.uint16), offsets),
        }
    )


def _aggregate_postings(postings: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(postings["keys"], np.uint32)
    item_ids = np.repeat(postings["block"].to_numpy() << _SLOT_BITS, np.diff(offsets))
    item_ids |= unpack_binary(postings["slots"], np.uint16)[0]
    order = np.argsort(keys)
    starts, lengths = runs(keys[order])
    doc_freqs = np.empty_like(item_ids)
    min_item_ids = np.empty_like(item_ids)
    counts = unpack_binary(postings["counts"], np.uint16)[0][order]
    doc_freqs[order] = np.repeat(
        np.add.reduceat(counts, starts, dtype=np.int64), lengths
    )
    min_item_ids[order] = np.repeat(
        np.minimum.reduceat(item_ids[order], starts), lengths
    )

    shared_indices = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    shared_stats = postings.select(["bucket", "block"])
    for name, values in (
        ("keys", keys),
        ("holders", doc_freqs),
        ("owners", min_item_ids),
    ):
        shared_stats = shared_stats.append_column(
            name, pack_binary(values[shared_indices], offsets)
        )
    return shared_stats.filter(np.diff(offsets) > 0)


def _lookup_stats(
    codec: _HashCodec, shared_stats: pa.Table, hashes: np.ndarray
) -> FingerprintStats:
    stats = FingerprintStats(np.ones(len(hashes), np.int64), np.full(len(hashes), -1))
    if shared_stats.num_rows:
        keys, offsets = unpack_binary(shared_stats["keys"], np.uint32)
        shared_codes = (
            np.repeat(
                shared_stats["bucket"].to_numpy() << codec.key_bits, np.diff(offsets)
            )
            | keys
        )
        positions = (
            pc.index_in(codec.of(hashes), pa.array(shared_codes))
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(positions >= 0)
        stats.holders[matched] = unpack_binary(shared_stats["holders"], np.int64)[0][
            positions[matched]
        ]
        stats.owner[matched] = unpack_binary(shared_stats["owners"], np.int64)[0][
            positions[matched]
        ]
    return stats
