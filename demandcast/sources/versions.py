"""Atomic commits on a plain file system.

Each change writes to its own folder, which becomes visible only once a numbered entry in ``_log`` references it. A
job that fails midway leaves an orphaned folder, and the previous commit remains current. Only one writer per
location is supported at a time; a writer that detects a concurrent commit fails instead of overwriting it.
"""

import json
import uuid
from bisect import bisect_left

from demandcast.sources.location import Location


class ConcurrentModificationError(OSError):
    """Raised when another job modified a table after this job read it. The failed job is safe to retry."""

    def __init__(self, path: str) -> None:
        super().__init__(
            f"another job has changed {path} meanwhile; run this one again"
        )


def count(root: Location) -> int:
    """Count the commits. Log entries are numbered consecutively, so exponential search avoids a directory listing."""
    upper = 1
    while _log_entry_path(root, upper).exists():
        upper *= 2
    return (
        bisect_left(
            range(upper),
            True,
            lo=upper // 2 + 1,
            key=lambda n: not _log_entry_path(root, n).exists(),
        )
        - 1
    )


def get_latest_commit(root: Location) -> dict | None:
    """Return the latest log entry, or None if there are no commits."""
    version = count(root)
    return json.loads(_log_entry_path(root, version).read_text()) if version else None


def new_folder_name(root: Location) -> str:
    """Generate a folder name for the next commit that sorts after all committed folders."""
    return f"{count(root) + 1:08d}-{uuid.uuid4().hex[:8]}"


def commit(root: Location, entry: dict, after: int | None = None) -> None:
    """Append ``entry`` to the commit log. If ``after`` is given, fail unless it matches the current version."""
    temp_file = root / "_log" / f"_draft-{uuid.uuid4().hex}"
    temp_file.create(json.dumps(entry, ensure_ascii=False))
    version = count(root)
    if after not in (None, version):
        raise ConcurrentModificationError(root.path)
    temp_file.move_to(_log_entry_path(root, version + 1))


def _log_entry_path(root: Location, version: int) -> Location:
    return root / "_log" / f"{version:08d}.json"
