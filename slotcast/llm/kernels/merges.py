"""Byte pair encoding and decoding, run as queries in a task-local in-memory DuckDB database."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa

from slotcast.llm.kernels import arrays

LONG_WORD_BYTES = 192
PIECE_BYTES = 48

_ROWS_PER_QUERY = 1 << 18
_FIRST_LOOK_BACK = 2

# Each row holds a token spanning bytes [pos, stop) of its word, along with the next token. Each
# iteration merges the leftmost lowest-rank pair in every word. A word is done when no pair merges.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens (word, pos, stop, token, next_token, done) AS (
    SELECT word, pos, pos + 1, token, next_token, false FROM letters
    UNION ALL (
        WITH least_pair AS (
            SELECT word, min((rank::BIGINT << 32) | stop) AS choice
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT done
            GROUP BY word
        ), right_half AS (
            SELECT p.word, (choice >> 32)::INTEGER AS merged, t.pos AS seam, t.stop, t.next_token
            FROM least_pair p
            JOIN tokens t ON t.word = p.word AND t.pos = (choice & 4294967295)::INTEGER
        ), pair AS (
            SELECT r.*, t.pos FROM right_half r JOIN tokens t ON t.word = r.word AND t.stop = r.seam
        )
        SELECT t.word, t.pos,
               CASE WHEN t.pos = p.pos THEN p.stop ELSE t.stop END,
               CASE WHEN t.pos = p.pos THEN p.merged ELSE t.token END,
               CASE WHEN t.pos = p.pos THEN p.next_token
                    WHEN t.stop = p.pos THEN p.merged
                    ELSE t.next_token END,
               p.word IS NULL
        FROM tokens t LEFT JOIN pair p ON t.word = p.word
        WHERE NOT t.done AND t.pos IS DISTINCT FROM p.seam
    )
)
SELECT word, token FROM tokens WHERE done ORDER BY word, pos
"""

DECODE_TOKENS_SQL = """
SELECT stretch, unhex(string_agg(digits, '' ORDER BY pos)) AS bytes
FROM positions JOIN spellings USING (token)
GROUP BY stretch
ORDER BY stretch
"""


def build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Return every pair of tokens that concatenates to a token, with the merged token's rank."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T.copy()
    return pa.table(list(columns), names=["token", "next_token", "rank"])


class MergeDatabase:
    """Stores the merge table and each token's bytes. Every query has a bounded input row count."""

    def __init__(self, ranks: Mapping[bytes, int], merges: pa.Table):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._lengths = np.zeros(max(ranks.values()) + 2, np.int32)
        self._lengths[list(ranks.values())] = list(map(len, ranks))
        token_bytes = pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        )
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.register("given", merges)
        self._db.execute("CREATE TABLE merges AS SELECT * FROM given")
        self._db.register("given", token_bytes)
        self._db.execute(
            "CREATE TABLE spellings AS SELECT token, hex(bytes) AS digits FROM given"
        )

    def close(self) -> None:
        self._db.close()

    def encode(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Map each word to its token ids as packed int32. Words in the vocabulary are not split."""
        encodings, short_words, long_words = {}, [], []
        for word in words:
            if word in self._ranks:
                encodings[word] = np.int32(self._ranks[word]).tobytes()
            else:
                (long_words if len(word) > LONG_WORD_BYTES else short_words).append(
                    word
                )
        return encodings | self._contract(short_words) | self._contract_long(long_words)

    def decode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the decoded bytes of each id sequence, and whether all of its ids are known."""
        boundaries = np.union1d(offsets, np.arange(0, len(ids), _ROWS_PER_QUERY))
        sizes = np.zeros(len(boundaries), np.int64)
        decoded = [np.empty(0, np.uint8)]
        for start in range(0, len(ids), _ROWS_PER_QUERY):
            batch = ids[start : start + _ROWS_PER_QUERY]
            segment_ids = arrays.offsets_to_row_indices(
                boundaries.clip(start, start + len(batch))
            ).astype(np.int32)
            columns = {
                "stretch": segment_ids,
                "pos": np.arange(len(batch), dtype=np.int32),
                "token": batch,
            }
            result = self._query(DECODE_TOKENS_SQL, "positions", columns)
            data, starts = arrays.unpack_binary(result["bytes"])
            sizes[result["stretch"].to_numpy()] = np.diff(starts)
            decoded.append(data)
        byte_offsets = arrays.lengths_to_offsets(sizes)[
            np.searchsorted(boundaries, offsets)
        ]
        unknown_positions = np.flatnonzero(
            self._lengths[ids.clip(-1, len(self._lengths) - 1)] == 0
        )
        all_known = np.diff(np.searchsorted(unknown_positions, offsets)) == 0
        return arrays.pack_binary(np.concatenate(decoded), byte_offsets), all_known

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self._db.register(name, pa.table(columns))
        return self._db.sql(sql).to_arrow_table()

    def _contract(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        words, encodings = list(set(words)), []
        column = pa.array(words, pa.large_binary())
        for batch in arrays.slice_by_bytes(column, _ROWS_PER_QUERY):
            data, offsets = arrays.unpack_binary(column[batch])
            tokens = self._byte_ids[data]
            next_tokens = np.roll(tokens, -1)
            next_tokens[offsets[1:] - 1] = -1
            byte_tokens = {
                "word": arrays.offsets_to_row_indices(offsets).astype(np.int32),
                "pos": np.arange(len(data), dtype=np.int32),
                "token": tokens,
                "next_token": next_tokens,
            }
            result = self._query(MERGE_PAIRS_SQL, "letters", byte_tokens)
            counts = arrays.runs(result["word"].to_numpy())[1]
            encodings += arrays.to_object_list(
                arrays.pack_binary(
                    result["token"].to_numpy(), arrays.lengths_to_offsets(counts)
                )
            )
        return dict(zip(words, encodings, strict=True))

    def _contract_long(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode long words with the same result as ``_contract``, in linear rather than quadratic time.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of
        its own bytes. A word can therefore be encoded chunk by chunk: the last few tokens are
        re-encoded with the next chunk, and if the first of them is unchanged, all earlier tokens
        remain valid. Those last tokens usually match the previous chunk's standalone encoding, so
        that case is precomputed in bulk.
        """

        def chunk_offsets(word: bytes) -> list[int]:
            return [*range(0, len(word), PIECE_BYTES), len(word)]

        def tokenize(text: bytes) -> list[int]:
            if text not in cache:
                cache.update(self._contract([text]))
            return np.frombuffer(cache[text], np.int32).tolist()

        def extend_chunk(
            word: bytes, tail_ids: list[int], start: int, stop: int
        ) -> bytes:
            return word[start - int(self._lengths[tail_ids].sum()) : stop]

        cache = self._contract(
            word[a:b] for word in words for a, b in pairwise(chunk_offsets(word))
        )
        cache |= self._contract(
            extend_chunk(word, tokenize(word[a:b])[-_FIRST_LOOK_BACK:], b, c)
            for word in words
            for (a, b), (_, c) in pairwise(pairwise(chunk_offsets(word)))
        )
        encodings = {}
        for word in words:
            ids: list[int] = []
            for start, stop in pairwise(chunk_offsets(word)):
                lookback = _FIRST_LOOK_BACK
                while True:
                    reencoded = tokenize(
                        extend_chunk(word, ids[-lookback:], start, stop)
                    )
                    if lookback >= len(ids) or reencoded[0] == ids[-lookback]:
                        break
                    lookback *= 2
                ids[-lookback:] = reencoded
            encodings[word] = np.array(ids, np.int32).tobytes()
        return encodings
