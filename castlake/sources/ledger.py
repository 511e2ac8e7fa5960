"""Persistent task completion state for each snapshot.

State is stored as empty marker files at runs/uploaded_at=<snapshot>/<task>.<attempt>.<opened|finished>.
Markers are append-only, so the state stays consistent if a run is interrupted at any point.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from castlake.sources import files
from castlake.sources.lake import Lake

_LEDGER_FOLDER = "runs"
_MARKER_NAME_PATTERN = re.compile(r"(\w+)\.(\d+)\.(opened|finished)")


class _Marker(NamedTuple):
    attempt: int
    is_finished: bool
    task: str


@dataclass(frozen=True)
class Ledger:
    """Task completion state for one snapshot. Attempt numbers start at 1."""

    lake: Lake
    snapshot: int

    @classmethod
    def all_in(cls, lake: Lake) -> list["Ledger"]:
        """Return the ledger of every snapshot for which a run was started, oldest first."""
        return [
            cls(lake, snapshot) for snapshot in lake.snapshots_under(_LEDGER_FOLDER)
        ]

    def begin_attempt(self, tasks: Sequence[str]) -> int:
        """Mark `tasks`, given in execution order, as unfinished and return the new attempt number."""
        attempt = max((marker.attempt for marker in self._markers()), default=0) + 1
        # Open in reverse order, so that no task stays finished while an upstream dependency is open.
        for task in reversed(tasks):
            files.touch(self.lake.spark, f"{self._folder}/{task}.{attempt}.opened")
        return attempt

    def mark_finished(self, task: str, attempt: int) -> None:
        files.touch(self.lake.spark, f"{self._folder}/{task}.{attempt}.finished")

    def finished(self) -> dict[str, int]:
        """Map each task whose latest attempt finished to that attempt's number."""
        latest_markers = {marker.task: marker for marker in sorted(self._markers())}
        return {
            task: marker.attempt
            for task, marker in latest_markers.items()
            if marker.is_finished
        }

    @property
    def _folder(self) -> str:
        return self.lake.snapshot_folder(_LEDGER_FOLDER, self.snapshot)

    def _markers(self) -> list[_Marker]:
        matches = map(
            _MARKER_NAME_PATTERN.fullmatch,
            files.list_names(self.lake.spark, self._folder),
        )
        return [
            _Marker(int(match[2]), match[3] == "finished", match[1])
            for match in matches
            if match
        ]
