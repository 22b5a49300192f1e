"""A file-based sink for consumers that load their own search index."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from slotcast.paths import StoragePath
from slotcast.sinks.bulk import read_bulk_files, write_bulk_files
from slotcast.sinks.commits import CommitLog
from slotcast.sinks.files import DOCUMENT_COMPRESSION


class BulkHandover:
    """A drop-in replacement for a search cluster that writes bulk-load files.

    Each index is a directory, and each alias is a pointer in the commit log. Consumers resolve
    indexes through :meth:`aliases`, so they never see an incomplete load. The files are gzipped and
    can be posted as is with ``Content-Encoding: gzip``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = StoragePath(spark, root)
        self._log = CommitLog(self._root / "_commits")

    def aliases(self) -> dict[str, str]:
        return self._log.state()

    def read(self, index: str) -> DataFrame:
        return read_bulk_files(self._root.spark, str(self._root / index))

    def has_index(self, index: str) -> bool:
        return (self._root / index).exists()

    def load(self, documents: DataFrame, index: str) -> int:
        """Write ``(doc_id, document)`` rows as a new index and return its document count."""
        index_dir = str(self._root / index)
        write_bulk_files(
            documents, index, "doc_id", index_dir, compression=DOCUMENT_COMPRESSION
        )
        return self.read(index).count()

    def switch_aliases(self, index_by_alias: Mapping[str, str]) -> None:
        self._log.update(lambda state: {**state, **index_by_alias})
