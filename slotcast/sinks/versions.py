"""Immutable versions of a document set, with a pointer to the current version."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.paths import ManagedDirectory, StoragePath, generate_unique_name
from slotcast.sinks.commits import CommitLog
from slotcast.sinks.files import DOCUMENT_FILE_SCHEMA, create_empty_df, write_rows


class UnknownVersionError(LookupError):
    """The requested version has not been committed."""


@dataclass(frozen=True)
class Version:
    """A fully written version. ``notes`` holds arbitrary metadata from the publishing job."""

    name: str
    folder: str
    documents: int
    notes: dict


class VersionStore:
    """Stores JSON Lines files under ``root/<version>-<attempt>`` and tracks the current version.

    A version exists only once it is in the commit log, which is updated after the write completes.
    Files left by a failed attempt can therefore be neither read nor promoted. Version names sort by
    run time, and only :meth:`promote` can move the current pointer to an earlier version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = StoragePath(spark, root)
        self._log = CommitLog(self._root / "_commits")

    def versions(self) -> dict[str, Version]:
        """Return all committed versions by name, oldest first."""
        entries = self._log.state().get("versions", {})
        return {name: Version(**entries[name]) for name in sorted(entries)}

    def current(self) -> Version | None:
        """Return the current version, or ``None`` if none has been promoted."""
        state = self._log.state()
        return (
            Version(**state["versions"][state["current"]])
            if state.get("current")
            else None
        )

    def find(self, name: str) -> Version:
        version = self.versions().get(name)
        if version is None:
            raise UnknownVersionError(f"{self._root} holds no complete version {name}")
        return version

    def read(self, name: str | None = None) -> DataFrame:
        """Read the ``document`` column of the named version, defaulting to the current one."""
        version = self.find(name) if name else self.current()
        if version is None:
            return create_empty_df(self.spark, DOCUMENT_FILE_SCHEMA)
        return self.spark.read.text(str(self._root / version.folder)).toDF("document")

    def read_all(self) -> DataFrame:
        """Read ``(version, document)`` rows for all committed versions in a single scan."""
        paths = [
            str(self._root / version.folder) for version in self.versions().values()
        ]
        if not paths:
            return create_empty_df(self.spark, DOCUMENT_FILE_SCHEMA).select(
                F.lit("").alias("version"), "document"
            )
        version_col = F.regexp_extract(
            "_metadata.file_path", r"([^/]+)-\w+/documents/[^/]+$", 1
        )
        return (
            self.spark.read.text(paths)
            .select(version_col, "value")
            .toDF("version", "document")
        )

    def publish(
        self,
        documents_df: DataFrame,
        name: str,
        promote: bool = True,
        notes: Mapping | None = None,
    ) -> Version | None:
        """Write a new version and, if ``promote`` is set, make it current in the same commit.

        Empty input creates no version and leaves the current one unchanged. A newer current version
        is also kept, so a late restart cannot roll readers back.
        """
        self._refuse_taken(self._log.state(), name)
        dir_name = f"{name}-{generate_unique_name()}"
        attempt_dir = ManagedDirectory(self._root, dir_name)
        row_count = 0
        try:
            row_count = write_rows(
                documents_df, DOCUMENT_FILE_SCHEMA, f"{attempt_dir}/documents"
            )
        finally:
            if not row_count:
                attempt_dir.remove()
        if not row_count:
            return None
        version = Version(name, f"{dir_name}/documents", row_count, dict(notes or {}))

        def register_version(state: dict) -> dict:
            self._refuse_taken(state, name)
            state = {
                **state,
                "versions": {**state.get("versions", {}), name: asdict(version)},
            }
            return _advance_current_version(state, name) if promote else state

        self._log.update(register_version)
        return version

    def advance(self, name: str) -> None:
        """Make a committed version current, unless the current version is newer."""
        self.find(name)
        self._log.update(lambda state: _advance_current_version(state, name))

    def promote(self, name: str) -> None:
        """Make a committed version current, either to release a staged version or to roll back."""
        self.find(name)
        self._log.update(lambda state: {**state, "current": name})

    def update_view(self, view_name: str) -> None:
        """Create or replace a catalog view for SQL consumers, pinned to the current version."""
        version = self.current()
        if version is None:
            raise UnknownVersionError(f"{self._root} has no current version")
        escaped_path = str(self._root / version.folder).replace("`", "``")
        query = f"SELECT value AS document FROM text.`{escaped_path}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def _refuse_taken(self, state: dict, name: str) -> None:
        if name in state.get("versions", {}):
            raise FileExistsError(f"{self._root} already holds version {name}")


def _advance_current_version(state: dict, name: str) -> dict:
    return {**state, "current": max(state.get("current") or name, name)}
