"""Exact Jaccard similarity join on word shingles, and clustering of the matching documents.

1. Exact duplicates are collapsed into one text, weighted by its row count.
2. Prefix filtering: shingles are sorted by ascending document frequency. Two texts that meet the
   threshold must share a shingle in their prefixes, so boilerplate generates no candidates, and a
   text with enough unique shingles has none at all.
3. Each shared shingle maps to a candidate bucket (the ``circle`` column), keyed by the first text
   that contains it. Assigning a text to its prefix shingles' buckets guarantees no match is missed.
4. Signature trees self-join each bucket. Large buckets are split into tiles of bounded size.
5. Each tile emits a spanning forest and link counts rather than all matching pairs. The connected
   components of the forests are the clusters.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from slotcast.llm.fingerprints import (
    Fingerprints,
    FingerprintStats,
    materialize_blocks,
    map_blocks,
)
from slotcast.llm.frames import join_results, temp_column_name, text_bytes, workspace
from slotcast.llm.kernels import arrays, signature_tree
from slotcast.llm.kernels.memory import releases_memory
from slotcast.operators.components import connected_components
from slotcast.operators.staging import materialize, scratch_scope

_BYTES_PER_WORD = 6
_MEMBER_COLUMNS = ("item", "weight", "n_bytes", "circles", "text")


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``words``-word shingle sets have Jaccard index >= ``threshold``.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text shorter than ``words`` yields
    one shingle; a text with no words yields none and never matches. ``part_bytes`` only affects
    performance: a task compares two bucket partitions of about that many text bytes at a time.
    """

    words: int = 5
    threshold: float = 0.75
    part_bytes: int = 2 << 20

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the minimum non-null ``doc_id`` in the row's connected component, including
    the row itself. ``n_links`` is the number of other rows it matches, including exact duplicates.
    Counting links requires comparing all pairs of distinct texts in a cluster, which
    :func:`drop_near_duplicates` avoids.
    """
    with workspace(docs.sparkSession) as persist:
        joined = join_results(
            docs,
            _text_digest(),
            persist(_cluster_texts(docs, similarity, count_links=True)),
        )
    component_id = F.coalesce(joined["component_id"], F.col("doc_id").cast("long"))
    return joined.with_columns(
        "n_shingles", component_id=component_id, n_links=joined["n_links"]
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per cluster, plus all rows that have no words."""
    with workspace(docs.sparkSession) as persist:
        clusters = _cluster_texts(docs, similarity, count_links=False)
        joined = join_results(
            docs, _text_digest(), persist(clusters.where(F.col("group_rows") > 1))
        )
    is_singleton = joined["group_rows"].isNull()
    is_canonical = joined["leads"] & F.col("doc_id").eqNullSafe(joined["component_id"])
    # Spark applies the top-1 limit per text within each task, before the shuffle.
    row_number_col = temp_column_name()
    text_window = Window.partitionBy(_text_digest()).orderBy(F.to_json(F.struct("*")))
    ranked = joined.where(is_canonical).withColumn(
        row_number_col, F.row_number().over(text_window)
    )
    return joined.where(is_singleton).union(
        ranked.where(F.col(row_number_col) == 1).drop(row_number_col)
    )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Fingerprints:
    """Return the distinct shingle hashes of each text in ascending order."""
    vocabulary, word_ids, offsets = arrays.lower_case_words(texts)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, arrays.to_object_list(vocabulary)),
        np.uint64,
        len(vocabulary),
    )
    # Zero-pad short texts so that each yields a single shingle.
    counts = np.diff(offsets)
    starts = arrays.lengths_to_offsets(np.maximum(counts, shingle_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.ranges(starts[:-1], counts)] = word_hashes[word_ids]
    counts = np.where(counts > 0, np.maximum(counts - shingle_size + 1, 1), 0)
    shingles = arrays.rolling_hashes(padded, shingle_size)[
        arrays.ranges(starts[:-1], counts)
    ]

    offsets = arrays.lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    unique_indices = arrays.runs(shingles, arrays.offsets_to_row_indices(offsets))[0]
    return Fingerprints(
        shingles[unique_indices], np.searchsorted(unique_indices, offsets)
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256))


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return shingle and link counts, cluster id and size, and a canonical flag per distinct text."""
    texts = _assign_candidate_buckets(docs, similarity)
    members = texts.select(F.explode("circles").alias("circle"), *_MEMBER_COLUMNS)
    if count_links:
        forest = _join_tiles(_build_all_tiles(members, similarity), similarity)
    else:
        forest = _build_spanning_forest(members, similarity)

    link_counts = forest.groupBy("item").agg(F.sum("links").alias("links"))
    labelled = materialize(
        texts.join(_find_components(forest), "item", "left")
        .join(link_counts, "item", "left")
        .select(
            "key",
            "weight",
            "first_id",
            "n_shingles",
            F.coalesce("component", "item").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        )
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "key")
    clusters = (
        labelled.where(F.col("n_shingles") > 0)
        .groupBy("component")
        .agg(F.min(sort_key).alias("leader"), F.sum("weight").alias("group_rows"))
    )
    return labelled.join(materialize(clusters), "component", "left").select(
        "key",
        "n_shingles",
        "group_rows",
        F.when(F.col("n_shingles") > 0, F.col("n_links")).otherwise(0).alias("n_links"),
        F.col("leader.first_id").alias("component_id"),
        (F.col("leader.key") == F.col("key")).alias("leads"),
    )


def _assign_candidate_buckets(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct text with its candidate buckets. ``text`` is null if it has none."""
    shingle_size = similarity.words
    threshold = similarity.ratio

    def assign_buckets(
        block: pa.Table, lookup_stats: Callable[[np.ndarray], FingerprintStats]
    ) -> pa.Table:
        shingles = compute_shingle_sets(block["text"], shingle_size)
        doc_freqs, bucket_ids = lookup_stats(shingles.hashes)
        sizes = np.diff(shingles.offsets)
        shared = np.flatnonzero(doc_freqs > 1)
        n_shared = np.diff(np.searchsorted(shared, shingles.offsets))
        # A match has at least ``min_overlap`` shared shingles, so one of the ``prefix_len`` rarest.
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_len = np.clip(n_shared - min_overlap + 1, 0, n_shared)
        shared = shared[np.repeat(prefix_len > 0, n_shared)]
        n_shared = n_shared * (prefix_len > 0)
        offsets = arrays.lengths_to_offsets(n_shared)
        rows = arrays.offsets_to_row_indices(offsets)
        bucket_ids = bucket_ids[shared]
        prefix = np.lexsort((bucket_ids, doc_freqs[shared], rows))[
            arrays.ranges(offsets[:-1], prefix_len)
        ]
        prefix = prefix[np.lexsort((bucket_ids[prefix], rows[prefix]))]
        assignments = prefix[arrays.change_mask(rows[prefix], bucket_ids[prefix])]

        offsets = np.searchsorted(rows[assignments], np.arange(len(sizes) + 1)).astype(
            np.int32
        )
        return (
            block.select(["key", "item", "weight", "first_id", "n_bytes"])
            .append_column("n_shingles", pa.array(sizes))
            .append_column(
                "circles", pa.ListArray.from_arrays(offsets, bucket_ids[assignments])
            )
            .append_column("text", pc.if_else(prefix_len > 0, block["text"], None))
        )

    distinct_texts = docs.groupBy(text_bytes().alias("text")).agg(
        F.count("*").alias("weight"),
        F.min(F.col("doc_id").cast("long")).alias("first_id"),
    )
    with scratch_scope() as persist:
        return persist(
            map_blocks(
                materialize_blocks(distinct_texts.withColumn("key", _text_digest())),
                lambda texts: compute_shingle_sets(texts, shingle_size),
                assign_buckets,
                "key binary, item long, weight long, first_id long, n_bytes long, n_shingles long, "
                "circles array<long>, text binary",
                _BYTES_PER_WORD,
            )
        )


def _split_buckets(
    members: DataFrame, similarity: SimilarityConfig, settled: Column
) -> DataFrame:
    """Hash-partition each bucket, adding each member's partition index as ``part``.

    Of a bucket's ``parts`` partitions, the first ``open`` hold the members that are not ``settled``.
    """

    def count_partitions(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.col("n_bytes") * condition.cast("long")) / similarity.part_bytes
        )

    bucket_stats = (
        members.groupBy("circle")
        .agg(
            F.count("*").alias("size"),
            count_partitions(~settled).alias("open"),
            count_partitions(settled).alias("rest"),
        )
        .where((F.col("size") > 1) & (F.col("open") > 0))
    )
    member_hash = F.xxhash64("circle", "item")
    part = F.when(settled, F.col("open") + F.pmod(member_hash, "rest")).otherwise(
        F.pmod(member_hash, "open")
    )
    return members.join(materialize(bucket_stats), "circle").withColumns(
        {"part": part, "parts": F.col("open") + F.col("rest")}
    )


def _build_all_tiles(
    members: DataFrame, similarity: SimilarityConfig, settled: Column | None = None
) -> DataFrame:
    """Replicate members so each pair in a bucket is in exactly one tile, unless both are ``settled``."""
    partitioned = _split_buckets(
        members, similarity, F.lit(False) if settled is None else settled
    )
    n_tiles = F.when(F.col("part") < F.col("open"), F.col("parts")).otherwise(
        F.col("open")
    )
    return partitioned.withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))


def _build_spanning_forest(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find enough edges for exact clusters, with work that stays linear for a very large cluster.

    The first pass compares each partition only with itself and its neighbours. This merges most of
    a large bucket into one component, whose members are settled and need no further comparison with
    each other. The second pass compares the remaining members with the whole bucket.
    """
    partitioned = _split_buckets(members, similarity, settled=F.lit(False))
    neighbours = F.sequence(
        F.greatest(F.col("part") - 1, F.lit(0)),
        F.least(F.col("part") + 1, F.col("parts") - 1),
    )
    forest = _join_tiles(
        partitioned.withColumn("other", F.explode(neighbours)), similarity
    )
    large_buckets = partitioned.where(F.col("parts") > 2).select(
        "circle", *_MEMBER_COLUMNS
    )
    if large_buckets.isEmpty():
        return forest

    large_buckets = large_buckets.join(
        materialize(_find_components(forest)), "item", "left"
    )
    large_buckets = materialize(
        large_buckets.withColumn("component", F.coalesce("component", "item"))
    )
    component_sizes = large_buckets.groupBy("circle", "component").count()
    largest_components = component_sizes.groupBy("circle").agg(
        F.max_by("component", "count").alias("main")
    )
    settled = F.col("component") == F.col("main")
    tiles = _build_all_tiles(
        large_buckets.join(materialize(largest_components), "circle"),
        similarity,
        settled,
    )
    return forest.union(_join_tiles(tiles, similarity))


def _find_components(forest: DataFrame) -> DataFrame:
    edges = (
        forest.where(F.col("item") != F.col("root"))
        .select("item", "root")
        .toDF("a", "b")
    )
    return connected_components(edges).toDF("item", "component")


def _join_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Run the similarity join per tile and return ``(item, root, links)`` for matched members."""
    shingle_size = similarity.words
    threshold = similarity.ratio

    @releases_memory
    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.rebatch_by_group(
            batches, "tile", similarity.part_bytes // 2 + 1
        ):
            yield _link_members(table, shingle_size, threshold)

    keyed = tiles.select(
        F.xxhash64(
            "circle", F.least("part", "other"), F.greatest("part", "other")
        ).alias("tile"),
        F.signum(F.col("part") - F.col("other")).cast("int").alias("side"),
        "circle",
        *_MEMBER_COLUMNS,
    )
    grouped = keyed.repartition("tile").sortWithinPartitions("tile")
    return materialize(
        grouped.mapInArrow(join_partition, "item long, root long, links long")
    )


def _link_members(
    table: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.RecordBatch:
    tile, side, bucket, item, weight = (
        table[name].to_numpy() for name in ("tile", "side", "circle", "item", "weight")
    )
    shingles = compute_shingle_sets(table["text"], shingle_size)
    bucket_lists = arrays.to_object_list(table["circles"])
    shingle_sets = np.split(shingles.hashes, shingles.offsets[1:-1])
    roots = np.arange(len(item))
    link_counts = np.zeros(len(item), np.int64)

    @cache
    def get_earlier_buckets(
        leaf: signature_tree.SignatureNode,
    ) -> signature_tree.IncidenceMatrix:
        return signature_tree.IncidenceMatrix(
            [bucket_lists[m][bucket_lists[m] < bucket[m]] for m in leaf.members]
        )

    for start, length in zip(*arrays.runs(tile), strict=True):
        rows = np.arange(start, start + length)
        sides = (
            [rows] if side[start] == 0 else [rows[side[rows] < 0], rows[side[rows] > 0]]
        )
        if not all(map(len, sides)):
            continue
        bits = signature_tree.choose_signature_bits(
            shingle_sets[start : start + length]
        )
        trees = [signature_tree.build(shingle_sets, members, bits) for members in sides]
        for left, right, matches in signature_tree.join(trees[0], trees[-1], threshold):
            left_indices, right_indices = np.nonzero(matches)
            _union_pairs(
                roots, left.members[left_indices], right.members[right_indices]
            )
            # A pair can share several buckets; count it only in the one with the lowest id.
            new_matches = matches & (
                get_earlier_buckets(left).overlaps(get_earlier_buckets(right)) == 0
            )
            link_counts[left.members] += new_matches @ weight[right.members]
            link_counts[right.members] += weight[left.members] @ new_matches
        get_earlier_buckets.cache_clear()

    roots = _find_roots(roots, roots)
    has_links = (link_counts > 0) | (item[roots] != item)
    return pa.record_batch(
        {"item": item, "root": item[roots], "links": link_counts}
    ).filter(has_links)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((parent_nodes := parents[nodes]) != nodes).any():
        nodes = parent_nodes
    return nodes


def _union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair with a vectorised union-find, updating ``parents`` in place."""
    while len(left):
        parents[left], parents[right] = _find_roots(parents, left), _find_roots(
            parents, right
        )
        disjoint = parents[left] != parents[right]
        left = parents[left[disjoint]]
        right = parents[right[disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
