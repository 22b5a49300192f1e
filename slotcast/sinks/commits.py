"""A commit log that tracks the state currently visible to readers."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable

from slotcast.paths import StoragePath


class CommitLog:
    """A log of sequentially numbered JSON files, the latest of which holds the current state.

    Each commit creates a new file, so the current state is always readable, even on object stores.
    Concurrent writers are safe only where renaming onto an existing path fails, as on HDFS. On
    other file systems, run one writer per log at a time.
    """

    def __init__(self, log_dir: StoragePath):
        self._folder = log_dir

    def state(self) -> dict:
        """Return the current state, which is empty before the first commit."""
        return self._read(self._latest())

    def update(self, update_fn: Callable[[dict], dict]) -> None:
        """Apply ``update_fn`` to the current state and commit it, retrying on write conflicts."""
        while True:
            commit_id = self._latest()
            state_json = json.dumps(update_fn(self._read(commit_id)), sort_keys=True)
            if self._file(commit_id + 1).create_text(state_json):
                return

    def _file(self, commit_id: int) -> StoragePath:
        return self._folder / f"{commit_id:010d}.json"

    def _read(self, commit_id: int) -> dict:
        return json.loads(self._file(commit_id).read_text()) if commit_id else {}

    def _latest(self) -> int:
        """Return the latest commit ID, or 0 if the log is empty.

        IDs are contiguous, so an exponential search avoids listing an ever-growing directory.
        """

        def is_unused(commit_id: int) -> bool:
            return not self._file(commit_id).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
