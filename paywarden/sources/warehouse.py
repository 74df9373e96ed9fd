"""Storage for job outputs.

Parquet tables are stored under tables/ if fully overwritten, keyed/ if upserted and appended/ if append-only.
Upserts to a table between overwrites are stored under amendments/, CSV and JSON exports under reports/, and
cached results under derived/.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from paywarden.functions.expressions import aliased_columns
from paywarden.operators.frames import create_small_df
from paywarden.operators.sizing import estimate_size_bytes, estimate_source_bytes
from paywarden.sources.appended_table import AppendOnlyTable
from paywarden.sources.files import FileSystemClient
from paywarden.sources.inputs import CSV_WRITE_OPTIONS
from paywarden.sources.keyed_table import KeyedTable
from paywarden.sources.layouts import TABLE_LAYOUTS, TableLayout
from paywarden.sources.tables import MissingTableError, Tables
from paywarden.sources.versions import (
    Version,
    VersionedFolder,
    format_version_label,
    parse_version_label,
)

# Maps each metric name to a SQL aggregate over the whole table. DISTINCT is not supported.
MetricExpressions = Mapping[str, str]

# As uncompressed CSV, a table is about ten times the size of its Parquet files.
MAX_UNCOMPRESSED_EXPORT_BYTES = 1024 * 1024

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}
_TABLE_DIRS = ("tables", "keyed", "appended")


class Warehouse(Mapping[str, DataFrame]):
    """A mapping of table names to the current version of each stored table.

    `external` tables are read in place, unless shadowed by a stored table with the same name. This lets a job run
    on existing Parquet extracts without copying them first. `layouts` affect performance only, not results.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        external: Tables | None = None,
        layouts: Mapping[str, TableLayout] = TABLE_LAYOUTS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystemClient(spark, root)
        self._external = {} if external is None else external
        self._layouts = layouts
        self._schemas = {}
        self._watched = {}
        self._observed = {}

    def __contains__(self, name: object) -> bool:
        return self._reader(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        if read := self._reader(name):
            return read()
        raise MissingTableError(f"Table {name} is not stored in {self.root}")

    def __iter__(self) -> Iterator[str]:
        stored_names = (
            name
            for subdir in _TABLE_DIRS
            for name in self.files.names_in(f"{self.root}/{subdir}")
        )
        return (
            name for name in sorted({*stored_names, *self._external}) if name in self
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def folder(self, subdir: str, name: object) -> VersionedFolder:
        """Return the versioned folder for a dataset."""
        return VersionedFolder(self.files, f"{self.root}/{subdir}/{name}")

    def layout(self, name: str) -> TableLayout:
        """Return the file layout used when writing the table."""
        return self._layouts.get(name, TableLayout())

    def replace(
        self,
        name: str,
        df: DataFrame,
        markers: Mapping[str, int] | None = None,
        finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Atomically overwrite the table, recording `markers` with the new version, and return the stored data.

        `finalize` adds row-level derived columns. It runs after clustering, so that long strings are neither
        shuffled nor sorted.
        """
        layout = self.layout(name)
        metrics = self._watched.get(name)
        observation = Observation()
        output_df = finalize(layout.arrange(df))
        if metrics:
            output_df = output_df.observe(observation, *aliased_columns(**metrics))
        path = self.folder("tables", name).write(
            layout.writer(output_df), format_version_label(markers or {})
        )
        self._schemas[path], self._observed[name] = output_df.schema, (
            path,
            metrics,
            observation,
        )
        return self._read(path)

    def amend(
        self,
        name: str,
        key: str,
        changes_df: DataFrame,
        markers: Mapping[str, int],
        clearing: DataFrame | None = None,
    ) -> None:
        """Upsert rows by key and delete keys that appear only in `clearing`, without rewriting the table.

        All amendments to a table must use the same key. The next overwrite supersedes them.
        """
        self._amended(name, self._version(name), key).upsert(
            changes_df, format_version_label(markers), clearing
        )

    def unamended(self, name: str) -> DataFrame:
        """Read the table as of its last overwrite, ignoring amendments."""
        return self._read(self._version(name).path)

    def marks(self, name: str) -> dict[str, int]:
        """Return the `version` and latest markers of a table written by `replace`, or an empty dict otherwise."""
        if not (version := self.folder("tables", name).current()):
            return {}
        labels = (
            self._amended(name, version, key).last_upsert()
            for key in self._amended_by(name, version)
        )
        return {
            "version": version.number,
            **version.marks,
            **parse_version_label(next(labels, None)),
        }

    def watch(self, metrics_by_table: Mapping[str, MetricExpressions]) -> None:
        """Register metrics to observe during each overwrite of the given tables."""
        self._watched.update(metrics_by_table)

    def figures(self, name: str, metrics: MetricExpressions) -> DataFrame:
        """Return one row of table metrics, reusing values observed at write time or falling back to a scan."""
        metrics_df = self[name].select(*aliased_columns(**metrics))
        version = self.folder("tables", name).current()
        path, observed_metrics, observation = self._observed.get(
            name, (None, None, None)
        )
        if (
            observed_metrics != metrics
            or path != version.path
            or self._amended_by(name, version)
        ):
            return metrics_df
        return create_small_df(
            self.spark, [list(map(observation.get.get, metrics))], metrics_df.schema
        )

    def keyed_table(self, name: str, key: str) -> KeyedTable:
        """Open a table that supports upserts by key."""
        return KeyedTable(self.spark, self.folder("keyed", f"{name}/{key}"), key)

    def appended_table(self, name: str) -> AppendOnlyTable:
        """Open an append-only table."""
        return AppendOnlyTable(
            self.spark, self.folder("appended", name), self.layout(name)
        )

    def append(self, name: str, df: DataFrame, label: str) -> None:
        """Atomically append rows to a table. Skip the write if `label` matches the latest append."""
        self.appended_table(name).append(df, label)

    def state_of(self, sources: Sequence[str]) -> int:
        """Compute a fingerprint of the source tables from their file paths and total sizes."""
        file_metadata = [
            (sorted(df.inputFiles()), estimate_size_bytes(df))
            for df in map(self.__getitem__, sources)
        ]
        return int.from_bytes(hashlib.sha256(repr(file_metadata).encode()).digest()[:8])

    def derived(
        self,
        name: str,
        sources: Sequence[str],
        transform: Callable[[Tables], DataFrame],
    ) -> DataFrame:
        """Return the materialized result of `transform`, recomputing it only when `sources` change."""
        return self._read(self._derived_path(name, sources, transform))

    def location(self, name: str) -> str:
        """Return a single Parquet folder with the table's rows, writing a copy once per fingerprint if needed."""
        version = self.folder("tables", name).current()
        if version and not self._amended_by(name, version):
            return version.path
        return self._derived_path(name, [name], lambda tables: tables[name])

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Write a report as CSV part files, each with a header, and return the folder.

        Potentially large reports are gzipped, and their part files end in '.csv.gz'.
        """
        is_large = (
            min(estimate_size_bytes(df), estimate_source_bytes(df))
            > MAX_UNCOMPRESSED_EXPORT_BYTES
        )
        options = CSV_WRITE_OPTIONS | (_GZIP_OPTIONS if is_large else {})
        return self.folder("reports", name).write(
            df.write.format("csv").options(**options)
        )

    def export_json(self, name: str, df: DataFrame) -> str:
        """Write a report as JSON lines and return the folder."""
        return self.folder("reports", name).write(
            df.write.format("json").option("ignoreNullFields", "false")
        )

    def report_path(self, name: str) -> str | None:
        """Return the folder of the report's latest export, if any."""
        version = self.folder("reports", name).current()
        return version.path if version else None

    def _reader(self, name: object) -> Callable[[], DataFrame] | None:
        """Return a read function for the table's storage type, or None if the table does not exist."""
        if version := self.folder("tables", name).current():
            return partial(self._read_version, name, version)
        for key in self.files.names_in(f"{self.root}/keyed/{name}"):
            if (table := self.keyed_table(name, key)).exists():
                return table.read
        if self.folder("appended", name).current():
            return self.appended_table(name).read
        return (lambda: self._external[name]) if name in self._external else None

    def _version(self, name: str) -> Version:
        if version := self.folder("tables", name).current():
            return version
        raise MissingTableError(f"Table {name} is not stored in {self.root}")

    def _amended_by(self, name: str, version: Version) -> list[str]:
        return self.files.names_in(
            f"{self.root}/amendments/{name}/{version.number:06d}"
        )

    def _amended(self, name: str, version: Version, key: str) -> KeyedTable:
        folder = self.folder("amendments", f"{name}/{version.number:06d}/{key}")
        return KeyedTable(
            self.spark,
            folder,
            key,
            base=self._read(version.path),
            layout=self.layout(name),
        )

    def _read_version(self, name: str, version: Version) -> DataFrame:
        keys = self._amended_by(name, version)
        return (
            self._amended(name, version, *keys).read()
            if keys
            else self._read(version.path)
        )

    def _derived_path(
        self,
        name: str,
        sources: Sequence[str],
        transform: Callable[[Tables], DataFrame],
    ) -> str:
        layout = self.layout(name)
        label = format_version_label({"state": self.state_of(sources)})
        tables = {source: self[source] for source in sources}
        return self.folder("derived", name).write_once(
            lambda: layout.writer(layout.arrange(transform(tables))), label
        )

    def _read(self, path: str) -> DataFrame:
        """Read a version's Parquet files. Versions are immutable, so the schema is cached per path."""
        if path not in self._schemas:
            self._schemas[path] = self.spark.read.parquet(path).schema
        return self.spark.read.schema(self._schemas[path]).parquet(path)
