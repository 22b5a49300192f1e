"""Exact substring deduplication across documents, using suffix arrays.

A single suffix array over the whole corpus would shuffle every byte many times, although most bytes
are never repeated. The corpus is therefore first reduced to bounded shards that co-locate equal
substrings:

1. Each substring of ``min_bytes`` selects an anchor (minimizer): its window with the smallest
   rolling hash. Equal substrings select the same anchor, so a substring whose anchor appears in no
   other text is unique.
2. All other substrings are routed to their owner, the first text that contains their anchor.
   Adjacent substrings usually share an owner and are shuffled together as one passage.
3. A shard holds the passages of a subset of owners, that is, originals and all their duplicates.
   Prefix-free parsing builds the suffix array of this highly repetitive text, which makes equal
   substrings adjacent. The larger the corpus, the more passages share only an anchor by chance.
   These false positives are filtered out before sorting.
4. An owner whose passages exceed the shard size is salted across several shards. The first
   occurrences found in each are then compared across shards.

Hashes are only used for routing. Substring equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.fingerprints import (
    Fingerprints,
    FingerprintStats,
    materialize_blocks,
    map_blocks,
)
from slotcast.llm.frames import (
    AnnotatedFrame,
    document_key,
    join_results,
    text_bytes,
    workspace,
)
from slotcast.llm.kernels import arrays
from slotcast.llm.kernels.memory import releases_memory
from slotcast.llm.kernels.prefix_free import matches_previous, suffix_array
from slotcast.operators.staging import materialize, scratch_scope

MIN_BYTES = 50
SHARD_BYTES = 1 << 20

_PIECES_PER_SHARD = 32
_STRINGS_PER_CHUNK = 1 << 14
_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: long, stop: long>>)"
_MAX_ID = np.iinfo(np.int64).max


def mark_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``spans``, the repeated UTF-8 byte ranges of each text, and ``kept``, the remaining bytes.

    A byte is repeated if it is part of a substring of ``min_bytes`` that also occurs in a document
    with a smaller ``doc_id``. Spans are sorted, maximal ``[start, stop)`` ranges. Null and short
    texts have none. Rows with the same id never count as duplicates of each other, and null ids
    sort last.
    """
    annotated, spans = _annotate_spans(docs, min_bytes, shard_bytes)
    return annotated.with_columns(
        spans=spans, kept=_remove_spans(spans, whole_characters=False)
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`mark_repeats` from ``text``, leaving other columns unchanged.

    Characters partially covered by a span are also removed. Documents whose entire text is removed
    are dropped. Documents without spans are returned unchanged, even if their text is null or empty.
    """
    annotated, spans = _annotate_spans(docs, min_bytes, shard_bytes)
    has_no_spans = F.size(spans) == 0
    remaining = _remove_spans(spans, whole_characters=True).cast("string")
    deduplicated = annotated.rows.withColumn(
        "text", F.when(has_no_spans, F.col("text")).otherwise(remaining)
    )
    return AnnotatedFrame(deduplicated, annotated.name).where(
        has_no_spans | (F.col("text") != "")
    )


def _annotate_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int
) -> tuple[AnnotatedFrame, Column]:
    if min_bytes < 1 or shard_bytes < _PIECES_PER_SHARD:
        raise ValueError(
            f"min_bytes must be positive and shard_bytes {_PIECES_PER_SHARD} or more"
        )
    with workspace(docs.sparkSession) as persist_result:
        pieces = _split_into_pieces(docs, min_bytes, shard_bytes // _PIECES_PER_SHARD)
        passages = _find_shared_passages(
            pieces, min_bytes, anchor_bytes=-(-min_bytes * 5 // 8)
        )
        results = materialize(_search_shards(passages, min_bytes, shard_bytes))
        spans = results.where(F.col("text").isNull()).drop("text")
        unresolved = results.where(F.col("text").isNotNull()).drop("stop")
        if not unresolved.isEmpty():
            candidates = _find_shared_passages(
                unresolved, min_bytes, anchor_bytes=min_bytes
            )
            spans = spans.unionByName(_find_cross_shard_repeats(candidates, min_bytes))
        results = join_results(
            docs, document_key(), persist_result(_merge_spans(spans))
        )
    return results, F.coalesce(results["spans"], F.expr(_EMPTY_SPANS_SQL))


def _split_into_pieces(docs: DataFrame, min_bytes: int, piece_bytes: int) -> DataFrame:
    """Split texts into ``(key, start, text)`` pieces.

    Pieces overlap so that each substring of ``min_bytes`` is fully contained in exactly one.
    """
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    last_start = F.octet_length("text").cast("long") - min_bytes
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(piece_bytes))
    )
    piece = F.substring(
        "text", (F.col("start") + 1).cast("int"), piece_bytes + min_bytes - 1
    )
    return texts.withColumn("start", F.explode(starts)).select(
        "key", "start", piece.alias("text")
    )


def _min_window_hashes(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return the minimum window hash of each substring, computed in chunks that fit the CPU cache."""
    min_hashes = np.empty(max(len(data) - min_bytes + 1, 0), np.uint64)
    for start in range(0, len(min_hashes), _STRINGS_PER_CHUNK):
        chunk = data[start : start + _STRINGS_PER_CHUNK + min_bytes - 1]
        minima = arrays.rolling_hashes(chunk, anchor_bytes)
        covered_bytes = anchor_bytes
        while covered_bytes < min_bytes:
            step = min(covered_bytes - anchor_bytes + 1, min_bytes - covered_bytes)
            minima = np.minimum(minima[:-step], minima[step:])
            covered_bytes = covered_bytes + step
        min_hashes[start : start + _STRINGS_PER_CHUNK] = minima
    return min_hashes


def _select_anchors(
    texts: pa.Array, min_bytes: int, anchor_bytes: int
) -> tuple[Fingerprints, np.ndarray, np.ndarray]:
    """Return the anchors, with the start and length of each run of positions that select them."""
    data, offsets = arrays.unpack_binary(texts)
    min_hashes = _min_window_hashes(data, min_bytes, anchor_bytes)
    stops = offsets[1:] - min_bytes + 1
    is_run_start = arrays.change_mask(min_hashes)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    text_stops = np.repeat(stops, np.diff(np.searchsorted(starts, offsets)))
    counts = np.minimum(np.append(starts[1:], len(is_run_start)), text_stops) - starts
    starts = starts[counts > 0]
    counts = counts[counts > 0]
    return (
        Fingerprints(min_hashes[starts], np.searchsorted(starts, offsets)),
        starts,
        counts,
    )


def _find_shared_passages(
    pieces: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return ``(key, start, text, owner)`` for substrings whose anchor also occurs in another piece."""

    def extract_passages(
        block: pa.Table, lookup_stats: Callable[[np.ndarray], FingerprintStats]
    ) -> pa.Table:
        anchors, starts, counts = _select_anchors(
            block["text"], min_bytes, anchor_bytes
        )
        owners = lookup_stats(anchors.hashes).owner
        rows = arrays.offsets_to_row_indices(anchors.offsets)
        first_idx, run_lengths = arrays.runs(rows, owners)
        last_idx = (first_idx + run_lengths - 1)[owners[first_idx] >= 0]
        first_idx = first_idx[owners[first_idx] >= 0]
        sizes = starts[last_idx] + counts[last_idx] - starts[first_idx] + min_bytes - 1
        columns = _extract_substrings(block, rows[first_idx], starts[first_idx], sizes)
        return pa.table(columns | {"owner": owners[first_idx]})

    with scratch_scope() as persist_result:
        return persist_result(
            map_blocks(
                materialize_blocks(pieces),
                lambda texts: _select_anchors(texts, min_bytes, anchor_bytes)[0],
                extract_passages,
                f"{_KEY_SCHEMA}, start long, text binary, owner long",
                bytes_per_fingerprint=(min_bytes - anchor_bytes) / 2 + 1,
            )
        )


def _extract_substrings(
    table: pa.Table, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> dict:
    """Extract substrings of ``rows``, where ``starts`` are offsets into the concatenated texts."""
    data, offsets = arrays.unpack_binary(table["text"])
    return {
        "key": arrays.combine_chunks(table["key"].take(rows)),
        "start": table["start"].to_numpy()[rows] + starts - offsets[rows],
        "text": arrays.pack_binary(
            data[arrays.ranges(starts, sizes)], arrays.lengths_to_offsets(sizes)
        ),
    }


def _search_shards(passages: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Find repeats within each shard and return ``(key, start, text, stop)`` rows.

    ``text`` is null for confirmed repeats, and set for first occurrences that still need a
    cross-shard check.
    """
    salt_counts = passages.groupBy("owner").agg(
        F.ceil(F.sum(F.octet_length("text")) / shard_bytes).alias("parts")
    )
    salt = F.pmod(F.xxhash64("key", "start", "number"), "parts")
    salted = (
        passages.withColumn("number", F.col("_metadata.row_index"))
        .join(materialize(salt_counts.where(F.col("parts") > 1)), "owner", "left")
        .withColumns(
            {"group": F.xxhash64("owner", salt), "spread": F.col("parts").isNotNull()}
        )
        .select("group", "spread", "key", "start", "text")
    )

    @releases_memory
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in arrays.rebatch_by_group(batches, "group", shard_bytes // 4):
            yield from _search_shard(shard.combine_chunks(), min_bytes)

    partitioned = salted.repartition("group").sortWithinPartitions("group")
    return partitioned.mapInArrow(
        search_partition, f"{_KEY_SCHEMA}, start long, text binary, stop long"
    )


def _search_shard(shard: pa.Table, min_bytes: int) -> Iterator[pa.RecordBatch]:
    text, offsets = arrays.unpack_binary(shard["text"])
    rows = arrays.offsets_to_row_indices(offsets)
    is_valid_start = np.arange(len(text)) + min_bytes <= offsets[1:][rows]
    candidate_positions = np.flatnonzero(
        _may_repeat(text, rows, is_valid_start, min_bytes)[rows]
    )
    is_repeated = np.zeros(len(text), bool)
    if len(candidate_positions):
        order = candidate_positions[suffix_array(text[candidate_positions])]
        order = order[is_valid_start[order]]
        doc_ids = (
            arrays.combine_chunks(shard["key"])
            .field("doc_id")
            .fill_null(_MAX_ID)
            .to_numpy()
        )
        doc_ids = doc_ids[rows[order]]
        group_starts = np.flatnonzero(~matches_previous(text, order, min_bytes))
        min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
        is_repeated[order] = doc_ids > np.repeat(
            min_doc_ids, np.diff(group_starts, append=len(order))
        )
    is_unresolved = is_valid_start & ~is_repeated & shard["spread"].to_numpy()[rows]

    for mask in (is_repeated, is_unresolved):
        starts, counts = arrays.runs(mask, rows)
        starts, sizes = starts[mask[starts]], counts[mask[starts]] + min_bytes - 1
        columns = _extract_substrings(shard, rows[starts], starts, sizes)
        if mask is is_repeated:
            columns["text"] = pa.nulls(len(starts), pa.binary())
        yield pa.record_batch(columns | {"stop": columns["start"] + sizes})


def _may_repeat(
    text: np.ndarray, rows: np.ndarray, is_valid_start: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return a mask of passages with a substring whose hash occurs more than once in the shard."""
    starts = np.flatnonzero(is_valid_start)
    hashes = _min_window_hashes(text, min_bytes, min_bytes)[starts]
    order = np.argsort(hashes)
    counts = arrays.runs(hashes[order])[1]
    has_duplicate_hash = np.zeros(rows[-1] + 1, bool)
    has_duplicate_hash[rows[starts[order[np.repeat(counts > 1, counts)]]]] = True
    return has_duplicate_hash


def _find_cross_shard_repeats(candidates: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(key, start, stop)`` for substrings that are first in their shard but not globally."""
    offsets = F.sequence(F.lit(0), F.octet_length("text") - min_bytes)
    substrings = candidates.withColumn("shift", F.explode(offsets)).select(
        "key",
        (F.col("start") + F.col("shift")).alias("start"),
        F.substring("text", F.col("shift") + 1, min_bytes).alias("string"),
        F.coalesce("key.doc_id", F.lit(_MAX_ID)).alias("turn"),
    )
    doc_id_ranges = substrings.groupBy("string").agg(
        F.min("turn").alias("first"), F.max("turn").alias("last")
    )
    return (
        substrings.join(
            materialize(doc_id_ranges.where(F.col("first") < F.col("last"))), "string"
        )
        .where(F.col("turn") > F.col("first"))
        .select("key", "start", (F.col("start") + min_bytes).alias("stop"))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per document."""
    by_start = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True)))
        .withColumn("run", F.count_if("opens").over(by_start))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside the spans. Texts without spans never leave the JVM."""

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        def strip_spans(text: bytes, starts: list[int], stops: list[int]) -> bytes:
            gaps = (
                text[a:b] for a, b in zip([0, *stops], [*starts, None], strict=True)
            )
            if whole_characters:
                gaps = (gap.decode(errors="ignore").encode() for gap in gaps)
            return b"".join(gaps)

        stripped = map(
            strip_spans,
            arrays.to_object_list(texts),
            starts.to_pylist(),
            stops.to_pylist(),
        )
        return pa.array(stripped, pa.binary())

    has_spans = F.size(spans) > 0
    udf_input = F.when(has_spans, text_bytes()).otherwise(F.lit(b""))
    # Mark the UDF nondeterministic, or Spark would duplicate the call into filters on its result,
    # with a Python worker for each copy.
    remaining = strip_spans_udf.asNondeterministic()(
        udf_input, spans["start"], spans["stop"]
    )
    return F.when(has_spans, remaining).otherwise(text_bytes())
