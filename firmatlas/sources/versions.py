"""Atomic, versioned writes on plain folders.

Each write goes to a new numbered folder and is committed once its marker file exists. An interrupted write leaves a
folder without a marker, which readers ignore. The label in the folder name identifies the writer, so a restarted job
can detect completed work. Only one job may write to a location at a time; earlier versions are immutable.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from firmatlas.sources.folders import Location

_COMMIT_MARKER = "_PUBLISHED.json"
_VERSION_FOLDER_PATTERN = re.compile(r"([0-9]{8})-(.+)")


@dataclass(frozen=True)
class Version:
    """A committed write. ``facts`` holds the metadata recorded by its writer."""

    number: int
    label: str
    folder: Location
    facts: dict[str, Any]


class VersionStore:
    """Lists and commits the versions stored under one folder."""

    def __init__(self, folder: Location):
        self.folder = folder

    def _attempts(self) -> list[re.Match]:
        return [
            match
            for name in self.folder.names()
            if (match := _VERSION_FOLDER_PATTERN.fullmatch(name))
        ]

    def newest_first(self, label: str | None = None) -> Iterator[Version]:
        """Yield committed versions from newest to oldest, optionally filtered by label."""
        for attempt in reversed(self._attempts()):
            folder = self.folder / attempt[0]
            marker = folder / _COMMIT_MARKER
            if label in (None, attempt[2]) and marker.exists():
                yield Version(int(attempt[1]), attempt[2], folder, marker.read_json())

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by label."""
        return next(self.newest_first(label), None)

    def add(
        self, label: str, write_fn: Callable[[Location], dict[str, Any] | None]
    ) -> Version:
        """Call ``write_fn`` on a new version folder and commit it. Nothing is committed if ``write_fn`` raises."""
        version_number = (
            max((int(attempt[1]) for attempt in self._attempts()), default=0) + 1
        )
        folder = self.folder / f"{version_number:08d}-{label}"
        metadata = write_fn(folder) or {}
        (folder / _COMMIT_MARKER).write_json(metadata)
        return Version(version_number, label, folder, metadata)
