"""An append-only Parquet table that uses tiered compaction to limit the number of directories read."""

import math
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from paywarden.sources.layouts import TableLayout
from paywarden.sources.versions import Version, VersionedFolder, format_version_label

COMPACTION_FAN_IN = 8


class AppendOnlyTable:
    """Stores each batch in its own directory and compacts `fan_in` directories of one level into one of the next.

    After n batches, a row has been rewritten O(log n) times and a reader opens fewer than `fan_in` directories per
    level. A compacted directory records the first version it covers and atomically supersedes its inputs on commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: VersionedFolder,
        layout: TableLayout = TableLayout(),
        fan_in: int = COMPACTION_FAN_IN,
    ):
        self._spark = spark
        self._folder = folder
        self._layout = layout
        self._fan_in = fan_in

    def parts(self) -> list[Version]:
        """Return the committed versions not superseded by compaction, newest first."""
        parts, min_covered_version = [], math.inf
        for version in self._folder.started():
            if version.number < min_covered_version and self._folder.is_complete(
                version
            ):
                parts.append(version)
                min_covered_version = version.marks.get("from", version.number)
        return parts

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._read(self.parts())

    def append(self, df: DataFrame, label: str) -> None:
        """Atomically append a batch unless `label` matches the latest batch. Labels must not contain underscores."""
        latest_version = self._folder.current()
        if latest_version is None or latest_version.label.partition("_")[0] != label:
            self._write(df, label)
        while len(parts_to_compact := self._newest_of_one_level()) >= self._fan_in:
            metadata = {
                "level": _get_compaction_level(parts_to_compact[0]) + 1,
                "from": parts_to_compact[-1].marks.get(
                    "from", parts_to_compact[-1].number
                ),
            }
            self._write(
                self._read(parts_to_compact),
                f"{label}_{format_version_label(metadata)}",
            )

    def _newest_of_one_level(self) -> list[Version]:
        parts = self.parts()
        return list(
            takewhile(
                lambda part: _get_compaction_level(part)
                == _get_compaction_level(parts[0]),
                parts,
            )
        )

    def _read(self, parts: list[Version]) -> DataFrame:
        return self._spark.read.parquet(*(part.path for part in parts))

    def _write(self, df: DataFrame, label: str) -> None:
        self._folder.write(self._layout.writer(self._layout.arrange(df)), label)


def _get_compaction_level(part: Version) -> int:
    return part.marks.get("level", 0)
