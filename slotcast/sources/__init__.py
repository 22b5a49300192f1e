"""Data sources for the admin tables and the device feed."""

from slotcast.sources.jdbc import JdbcSource
from slotcast.sources.schemas import SCHEMAS, SchemaMismatch
from slotcast.sources.tables import (
    ChangingTables,
    ParquetSource,
    Source,
    Tables,
    open_tables,
    overlay,
)

__all__ = [
    "SCHEMAS",
    "ChangingTables",
    "JdbcSource",
    "ParquetSource",
    "SchemaMismatch",
    "Source",
    "Tables",
    "open_tables",
    "overlay",
]
