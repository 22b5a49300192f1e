"""Salted joins between wide rows and narrow rows whose keys may be skewed.

Spark splits a skewed join by input size. When each narrow row gains kilobytes in the join, a key
can overload a task well below that threshold. This module splits keys by output row count instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.operators.staging import materialize

HOT_KEY_THRESHOLD = 20_000
ROWS_PER_CELL = 1_000

_SALT_COLUMNS = ("_line", "_column")


class SaltedProduct:
    """A salted per-key Cartesian product of two narrow tables, which are materialized once.

    A key with more than ``HOT_KEY_THRESHOLD`` combinations is salted over a 2D grid. ``required``
    is split across the grid's rows and ``optional`` across its columns, so each combination falls
    in exactly one cell.
    """

    def __init__(self, required: DataFrame, optional: DataFrame, key: str):
        is_required = F.col("_required").isNotNull()
        combined = required.withColumn("_required", F.lit(True)).unionByName(
            optional, True
        )
        # Materialized row ids spread even duplicate rows across salts and are stable on retries.
        numbered = materialize(
            combined.withColumn("_number", F.monotonically_increasing_id())
        )
        self._key = key
        self._required = numbered.where(is_required).select(
            *required.columns, "_number"
        )
        self._optional = numbered.where(~is_required).select(
            *optional.columns, "_number"
        )

        num_required = F.count_if(is_required).cast("double")
        num_optional = F.greatest(F.count_if(~is_required), F.lit(1))
        num_cells = F.ceil(num_required * num_optional / ROWS_PER_CELL)
        grid_height = F.when(
            num_required * num_optional > HOT_KEY_THRESHOLD,
            F.least(num_cells, F.ceil(num_required / ROWS_PER_CELL**0.5)),
        )
        salt_grids = (
            numbered.groupBy(key)
            .agg(grid_height, F.ceil(num_cells / grid_height))
            .toDF(key, *_SALT_COLUMNS)
            .dropna()
        )
        self._grids = None if salt_grids.isEmpty() else materialize(salt_grids)

    def join(self, wide_df: DataFrame) -> DataFrame:
        """Inner-join ``wide_df`` with the required rows, then left-join the optional rows."""
        required = self._required
        optional = self._optional
        join_keys = [self._key]
        if self._grids is not None:
            required = self._placed(required, "_line")
            optional = self._placed(optional, "_column")
            # Force a shuffle join, since only a shuffle spreads a key's salts across tasks.
            wide_df = self._placed(wide_df).hint("merge")
            join_keys = [self._key, *_SALT_COLUMNS]
        return (
            wide_df.join(required, join_keys)
            .join(optional, join_keys, "left")
            .drop("_number", *_SALT_COLUMNS)
        )

    def _placed(self, rows: DataFrame, split_axis: str | None = None) -> DataFrame:
        rows = rows.join(self._grids, self._key, "left")
        for axis in _SALT_COLUMNS:
            num_salts = F.coalesce(axis, F.lit(1))
            row_salt = F.col("_number") % num_salts
            all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
            rows = rows.withColumn(axis, row_salt if axis == split_axis else all_salts)
        return rows
