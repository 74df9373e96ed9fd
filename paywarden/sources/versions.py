"""Atomic dataset replacement through versioned folders, so readers never see missing or partial data."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter

from paywarden.session import releasing_shuffles
from paywarden.sources.files import FileSystemClient

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)(?:-(.+))?")
_MARKER_PATTERN = re.compile(r"([a-z]+)(\d+)")


def format_version_label(markers: Mapping[str, int]) -> str:
    """Encode markers as a label, such as 'scoring3-merge12', that is committed atomically with the version's data."""
    return "-".join(f"{name}{number:d}" for name, number in markers.items())


def parse_version_label(label: str | None) -> dict[str, int]:
    """Parse a label into a mapping of marker names to numbers."""
    return {name: int(number) for name, number in _MARKER_PATTERN.findall(label or "")}


@dataclass(frozen=True, order=True)
class Version:
    """A dataset version produced by a single write."""

    number: int
    label: str
    path: str

    @property
    def marks(self) -> dict[str, int]:
        return parse_version_label(self.label)


class VersionedFolder:
    """A folder with one subfolder per write: v000001, v000002 and so on. Concurrent writers are not supported.

    A version is committed once Spark writes its _SUCCESS file, so an interrupted write leaves the previous version
    current and readers are isolated from writers. Cleanup of old versions is left to the storage retention policy.
    """

    WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

    def __init__(self, fs: FileSystemClient, path: str):
        self._files = fs
        self.path = path

    def started(self) -> list[Version]:
        """List all versions, including uncommitted ones, newest first."""
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._files.names_in(self.path))
        )
        return sorted(
            (
                Version(int(match[1]), match[2] or "", f"{self.path}/{match[0]}")
                for match in matches
            ),
            reverse=True,
        )

    def is_complete(self, version: Version) -> bool:
        """Return whether the version has been committed."""
        return self._files.exists(f"{version.path}/_SUCCESS")

    def newest_first(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first, checking commit status lazily."""
        return filter(self.is_complete, self.started())

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.newest_first(), None)

    def names_in(self, version: Version) -> list[str]:
        """List the files and partitions of a version."""
        return self._files.names_in(version.path)

    def next(self, label: str = "") -> Version:
        """Return the version that the next write will create."""
        number = max((version.number for version in self.started()), default=0) + 1
        return Version(
            number, label, f"{self.path}/v{number:06d}" + (f"-{label}" if label else "")
        )

    def write_once(
        self, writer_factory: Callable[[], DataFrameWriter], label: str
    ) -> str:
        """Write a new version unless the current one already has this label, and return the version's path."""
        current = self.current()
        return (
            current.path
            if current and current.label == label
            else self.write(writer_factory(), label)
        )

    def write(
        self, writer: DataFrameWriter, label: str = "", folders: Sequence[str] = ()
    ) -> str:
        """Write a new version and return its path. The given `folders` are created even if they receive no rows."""
        path = self.next(label).path
        for name in folders:
            self._files.mark(f"{path}/{name}/_PRESENT")
        with releasing_shuffles(self._files.spark):
            writer.save(
                path, mode="append" if folders else "error", **self.WRITE_OPTIONS
            )
        return path
