"""The holdout set of devices used for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_ID_SUFFIXES = ("0", "1", "2", "3")


def is_held_out() -> Column:
    """Flag holdout devices by the last character of ``stb_id``, so the split is deterministic."""
    return F.right("stb_id", F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
