"""Byte-level BPE vocabularies."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that the rank files assume is applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank. A rank is both the token's id and its merge priority."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a tiktoken rank file. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        pairs = (line.split() for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})
