"""Deploy published versions to the search cluster that devices query."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.jobs.devices import DEVICE_ALIAS
from slotcast.sinks.handover import BulkHandover
from slotcast.sinks.search import SearchCluster, SearchError
from slotcast.sinks.versions import Version, VersionStore

# Index alias that devices on a given software version query for their policy.
POLICY_ALIAS = "index-nudge-policy-{stb_ver}"

SearchTarget = SearchCluster | BulkHandover


@dataclass(frozen=True)
class IndexLoad:
    """A published version as ``(doc_id, document)`` rows, and its target alias."""

    alias: str
    version: Version
    documents: DataFrame

    @property
    def index(self) -> str:
        return f"{self.alias}-{self.version.name}"


def get_current_loads(
    policy_store: VersionStore | None, device_store: VersionStore | None
) -> list[IndexLoad]:
    """Return an index load for each store's current version, skipping stores that have none."""
    loads = []
    if policy_store and (version := policy_store.current()):
        # Policy documents can be identical, so ids come from their position in the stored files.
        # A retried task reads the same split and therefore generates the same ids.
        row_id = F.monotonically_increasing_id().cast("string")
        documents_df = policy_store.read(version.name).withColumn("doc_id", row_id)
        loads.append(
            IndexLoad(POLICY_ALIAS.format(**version.notes), version, documents_df)
        )
    if device_store and (version := device_store.current()):
        stb_id = F.get_json_object("document", "$.stb_id")
        documents_df = device_store.read(version.name).withColumn("doc_id", stb_id)
        loads.append(IndexLoad(DEVICE_ALIAS, version, documents_df))
    return loads


def load_and_swap_aliases(
    cluster: SearchTarget, loads: Sequence[IndexLoad]
) -> dict[str, str]:
    """Load each version into a new index, swap aliases atomically, and return the index per alias.

    Aliases are only swapped if every index has the expected document count. An index left by an
    earlier attempt is neither reused nor deleted; the new index gets a numeric suffix.
    """
    index_by_alias = {}
    for load in loads:
        candidate_names = (
            f"{load.index}-{attempt}" if attempt else load.index for attempt in count()
        )
        index = next(name for name in candidate_names if not cluster.has_index(name))
        indexed_count = cluster.load(load.documents, index)
        if indexed_count != load.version.documents:
            raise SearchError(
                f"{index} holds {indexed_count} of {load.version.documents} documents"
            )
        index_by_alias[load.alias] = index
    if index_by_alias:
        cluster.switch_aliases(index_by_alias)
    return index_by_alias
