"""Byte-level BPE encoding and decoding, using recursive DuckDB queries within each partition.

No shuffle is required. Each task splits its texts into words, runs BPE merges on uncached words in
DuckDB, and reassembles the token ids in order. The output matches tiktoken's ``encode_ordinary``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.frames import SLICE_BYTES, map_texts
from slotcast.llm.kernels import arrays
from slotcast.llm.kernels.merges import MergeDatabase, build_merge_table
from slotcast.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from slotcast.shipping import ship_package

MAX_CACHE_BYTES = 64 << 20

_BYTES_PER_CACHE_ENTRY = 120


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Add the token ``ids``, which are empty for null or empty text. No special tokens are used.

    With ``decode_again``, also add the ``decoded`` column of :func:`decode` in the same pass. The
    round trip always reproduces the original bytes, even if they are not valid UTF-8.
    """
    broadcast_vocab = _broadcast_vocabulary(docs_df, vocabulary)

    def encode_slices(slices: Iterator[pa.Array]) -> Iterator[dict]:
        with closing(MergeDatabase(*broadcast_vocab.value)) as database:
            cache = _EncodingCache(lambda chunks: _encode_chunks(database, chunks))
            for texts in slices:
                ids, offsets = cache.ids(*_chunks(texts))
                columns = {
                    "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
                }
                if decode_again:
                    columns["decoded"] = database.decode(ids, offsets)[0]
                yield columns

    fields = {"ids": "array<int>"} | ({"decoded": "binary"} if decode_again else {})
    schema = ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
    return map_texts(docs_df, encode_slices, schema).with_columns(*fields)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` to bytes in ``decoded``; null if ``ids`` is null or has a null or unknown id."""
    broadcast_vocab = _broadcast_vocabulary(df, vocabulary)
    ship_package(df.sparkSession)

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(MergeDatabase(*broadcast_vocab.value)) as database:
            for id_lists in batches:
                offsets = arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())
                packed = arrays.pack_binary(
                    id_lists.flatten().fill_null(-1).to_numpy(), offsets
                )
                for row_slice in arrays.slice_by_bytes(packed, SLICE_BYTES):
                    texts, is_valid = database.decode(
                        *arrays.unpack_binary(packed[row_slice], np.int32)
                    )
                    yield pc.if_else(is_valid, texts, None)

    ids = F.coalesce(F.col("ids").try_cast("array<int>"), F.array(F.lit(-1)))
    return df.withColumn("decoded", decode_ids(ids))


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the token ranks and merge table, a few megabytes regardless of corpus size."""
    return df.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, build_merge_table(vocabulary.ranks))
    )


def _chunks(texts: pa.Array) -> arrays.EncodedWords:
    """Split texts into chunks before each space adjacent to a visible ASCII character.

    ``SPLIT_PATTERN`` always splits at these positions too. Chunks repeat often, so the regex only
    has to run on the uncached ones.
    """
    data, offsets = arrays.unpack_binary(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    # Never split before a text's last byte: the lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = arrays.pack_binary(data, boundaries).dictionary_encode()
    return arrays.EncodedWords(
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _encode_chunks(database: MergeDatabase, chunks: list[bytes]) -> list[bytes]:
    find_words = regex.compile(SPLIT_PATTERN).findall

    def split_words(chunk: bytes) -> list[bytes]:
        if chunk.removeprefix(b" ").isalpha():
            return [chunk]
        words = find_words(chunk.decode(errors="surrogateescape"))
        return [word.encode(errors="surrogateescape") for word in words]

    words_per_chunk = [split_words(chunk) for chunk in chunks]
    ids_by_word = database.encode(
        {word for chunk_words in words_per_chunk for word in chunk_words}
    )
    return [
        b"".join([ids_by_word[word] for word in chunk_words])
        for chunk_words in words_per_chunk
    ]


class _EncodingCache:
    """Per-task cache of token ids by word, cleared once it exceeds ``MAX_CACHE_BYTES``.

    ``encode_fn`` maps a list of uncached words to their ids, each as the bytes of an int32 array.
    """

    def __init__(self, encode_fn: Callable[[list[bytes]], list[bytes]]):
        self._encode = encode_fn
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def ids(
        self, dictionary: pa.Array, indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of ``dictionary[indices]`` and the word ``offsets`` as token offsets."""
        if self._size > MAX_CACHE_BYTES:
            self._known, self._size = {}, 0
        words = arrays.to_object_list(dictionary)
        packed_ids = pa.array(list(map(self._known.get, words)), pa.large_binary())
        if packed_ids.null_count:
            miss_indices = np.flatnonzero(packed_ids.is_null())
            new_words = [words[i] for i in miss_indices.tolist()]
            new_ids = self._encode(new_words)
            self._known.update(zip(new_words, new_ids, strict=True))
            self._size += sum(
                map(len, new_words + new_ids)
            ) + _BYTES_PER_CACHE_ENTRY * len(new_words)
            packed_ids = pc.replace_with_mask(
                packed_ids, packed_ids.is_null(), pa.array(new_ids, packed_ids.type)
            )
        ids, token_offsets = arrays.unpack_binary(packed_ids.take(indices), np.int32)
        return ids, token_offsets[offsets]
