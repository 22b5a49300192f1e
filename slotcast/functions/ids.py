"""Parsing of the comma-separated ID lists reported by devices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_ids(text: Column) -> Column:
    """Split on commas, keeping order, duplicates, spaces and empty items. Null returns ``[]``."""
    return F.coalesce(F.split(text, ","), F.array().cast("array<string>"))


def exact_id(item: Column) -> Column:
    """Cast to bigint if the string round-trips exactly, so ``'07'`` and ``' 7'`` return null."""
    parsed_id = item.try_cast("bigint")
    return F.when(parsed_id.cast("string") == item, parsed_id)
