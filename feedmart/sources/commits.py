"""The warehouse commit log: versioned JSON manifests, each listing the segments of every table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from feedmart.errors import WarehouseError
from feedmart.sources.files import Folder
from feedmart.sources.tables import Segment


@dataclass
class CommitState:
    """The warehouse state recorded by one commit.

    Attributes:
        version: The commit version, starting at 1; 0 before the first commit.
        segments: The segments that make up each table.
        last_ids: Each table's id high-water mark, over the segments scanned so far.
        last_batch_id: The highest batch id allocated.
        progress: Checkpoints for loads, backfills and streams, committed atomically with the data.
    """

    version: int = 0
    segments: dict[str, list[Segment]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    last_batch_id: int = 0
    progress: dict[str, Any] = field(default_factory=dict)


def read_state(folder: Folder) -> CommitState:
    """Return the state of the latest commit, or an empty state if there are no commits."""
    version = _find_latest_version(folder)
    if not version:
        return CommitState()
    manifest = json.loads(folder.read_text(_name(version)))
    segments = {
        table: [Segment(**entry) for entry in entries]
        for table, entries in manifest["segments"].items()
    }
    return CommitState(**manifest | {"segments": segments})


def commit_state(folder: Folder, state: CommitState) -> None:
    """Commit the state as the next version with a single rename."""
    version = state.version + 1
    temp_path = f"_commits/draft-{uuid4().hex}"
    folder.create_text(temp_path, json.dumps(asdict(state) | {"version": version}))
    if not folder.publish(temp_path, _name(version)):
        raise WarehouseError(
            f"Another writer has committed version {version} of {folder.location}"
        )
    state.version = version


def _name(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search, without listing the whole log. Relies on contiguous versions."""
    version, step = 0, 1
    while step:
        if folder.exists(_name(version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version
