"""A date-partitioned Parquet table that supports overwriting individual partitions.

Spark's dynamic partition overwrite deletes each partition's files before moving the new ones in, so a failure in
between loses data. Here, new partitions are written to a new table version, and the catalog is updated only once all
of them are complete.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from paywarden.sources.layouts import TableLayout
from paywarden.sources.versions import Version, VersionedFolder, format_version_label

# A partition value: an ISO date, or None for rows with a null date.
Day = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DatePartitionedTable:
    """A table partitioned by the date in `column`, made up of the latest full load and later partition overwrites."""

    def __init__(
        self,
        folder: VersionedFolder,
        partition_column: str,
        layout: TableLayout = TableLayout(),
    ):
        self._folder = folder
        self._layout = layout
        self.column = partition_column

    def latest_load(self) -> Version | None:
        """Return the version of the most recent full load, if any."""
        return next(
            (version for version in self._folder.newest_first() if version.label), None
        )

    def days(self) -> dict[Day, Version]:
        """Map each date to its current partition directory and version number. A partition may be empty."""
        partitions = {}
        for version in self._folder.newest_first():
            for name in self._folder.names_in(version):
                if day := name.partition(f"{self.column}=")[2]:
                    partitions.setdefault(
                        None if day == _NULL_PARTITION else day,
                        replace(version, path=f"{version.path}/{name}"),
                    )
            if version.label:
                break
        return partitions

    def load(self, rows: DataFrame, metadata: Mapping[str, int]) -> None:
        """Overwrite all partitions and record `metadata` in the version label."""
        self._write(rows, self.days(), format_version_label(metadata))

    def restate(self, rows: DataFrame, days: Collection[Day]) -> None:
        """Atomically overwrite the partitions for `days` with `rows`. Partitions with no new rows become empty."""
        self._write(rows, days, label="")

    def days_of(self, rows: DataFrame) -> set[Day]:
        """Collect the distinct dates in `rows`. Dates have low cardinality, so the result is small."""
        return {
            day
            for (day,) in rows.selectExpr(f"STRING({self.column})").distinct().collect()
        }

    def on(self, days: Collection[Day]) -> str:
        """Return a SQL predicate that prunes the scan to the partitions for `days`."""
        date_literals = (
            ", ".join(f"DATE '{day}'" for day in sorted(filter(None, days))) or "NULL"
        )
        return f"{self.column} IN ({date_literals})" + (
            f" OR {self.column} IS NULL" if None in days else ""
        )

    def _write(self, rows: DataFrame, days: Collection[Day], label: str) -> None:
        writer = self._layout.writer(rows.hint("rebalance", self.column)).partitionBy(
            self.column
        )
        self._folder.write(
            writer,
            label,
            folders=[f"{self.column}={day or _NULL_PARTITION}" for day in days],
        )
