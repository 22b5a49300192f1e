"""Disjoint key ranges for reading a table in parallel without offsets or pagination."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyRanges:
    """``count`` equal-width ranges of an integer key, covering ``low`` to ``high`` inclusive."""

    key: str
    low: int
    high: int
    count: int

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("at least one range is needed")

    @classmethod
    def covering(cls, df: DataFrame, key: str, num_ranges: int) -> KeyRanges:
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        return cls(key, int(min_key or 0), int(max_key or 0), num_ranges)

    @property
    def _width(self) -> int:
        return self.high - self.low + 1

    def number(self) -> Column:
        """Return each row's range index. Decimal arithmetic keeps it exact for any bigint key."""
        offset = f"CAST(`{self.key}` AS DECIMAL(20)) - ({self.low}BD)"
        return F.expr(f"CAST(({offset}) * {self.count} DIV {self._width}BD AS INT)")

    def predicates(self) -> list[str]:
        """Return one SQL predicate per range. The outer ranges take null and out-of-bounds keys."""
        offsets = {
            (index * self._width + self.count - 1) // self.count
            for index in range(1, self.count)
        }
        bounds = sorted(self.low + offset for offset in offsets if offset < self._width)
        if not bounds:
            return ["1 = 1"]
        inner = [
            f"{self.key} >= {start} AND {self.key} < {stop}"
            for start, stop in pairwise(bounds)
        ]
        first = f"{self.key} < {bounds[0]} OR {self.key} IS NULL"
        return [first, *inner, f"{self.key} >= {bounds[-1]}"]
