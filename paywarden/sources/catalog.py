"""Registration of warehouse directories as persistent tables in the Spark catalog.

Unlike a temporary view, a catalog table carries partitioning and bucketing metadata and is visible to every session
that shares the catalog. All tables are external and none is ever dropped, so the catalog cannot delete data files.
The warehouse remains the source of truth: missing or stale catalog entries are registered again from it.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paywarden.operators.frames import create_small_df
from paywarden.sources.versions import Version, VersionedFolder, format_version_label

_REGISTERED_VERSION_PROPERTY = "paywarden.version"


class Catalog:
    """The catalog database for the warehouse at `root`. The default database name is derived from that path."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.database = (
            database or f"paywarden_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
        )
        if not (self.database.isascii() and self.database.isidentifier()):
            raise ValueError(
                f"A database name consists of letters, digits and underscores, unlike {self.database}"
            )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(f'{root}/catalog')}"
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database}.{name}"

    def entries(self) -> DataFrame:
        """Return the `table_name` and `table_type` (TABLE or VIEW) of each persistent catalog entry."""
        persistent_entries = (
            entry
            for entry in self.spark.catalog.listTables(self.database)
            if not entry.isTemporary
        )
        records = sorted(
            (entry.name, "VIEW" if entry.tableType == "VIEW" else "TABLE")
            for entry in persistent_entries
        )
        return create_small_df(
            self.spark, records, "table_name STRING, table_type STRING"
        )

    def enter_view(self, name: str, query: str) -> None:
        """Create or replace a view, which reflects the underlying tables at query time."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def enter_table(self, name: str, path: str) -> None:
        """Register a Parquet directory as an external table, or update the existing table's location."""
        self._create(name, self.spark.read.parquet(path).schema, path)
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} SET LOCATION {_quote_sql_string(path)}"
        )

    def enter_partitions(
        self,
        name: str,
        schema: StructType,
        partition_column: str,
        root: str,
        partitions: Mapping[str | None, Version],
    ) -> None:
        """Register the location of each partition that is newer than the table's last registered version."""
        table = self.qualified(name)
        self._create(name, schema, root, f"PARTITIONED BY ({partition_column})")
        registered_version = int(
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
                _REGISTERED_VERSION_PROPERTY, 0
            )
        )
        updated_locations = {
            f"PARTITION ({partition_column} = {'NULL' if value is None else _quote_sql_string(value)})": _quote_sql_string(
                version.path
            )
            for value, version in partitions.items()
            if version.number > registered_version
        }
        if not updated_locations:
            return
        partition_clauses = " ".join(
            f"{partition_spec} LOCATION {path}"
            for partition_spec, path in updated_locations.items()
        )
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_clauses}")
        for partition_spec, path in (
            updated_locations.items() if registered_version else ()
        ):
            self.spark.sql(f"ALTER TABLE {table} {partition_spec} SET LOCATION {path}")
        latest_version = max(version.number for version in partitions.values())
        self.spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_REGISTERED_VERSION_PROPERTY}' = '{latest_version}')"
        )

    def bucketed(
        self,
        folder: VersionedFolder,
        source_version: int,
        build_df: Callable[[], DataFrame],
        sort_columns: Sequence[str],
        num_buckets: int,
    ) -> DataFrame:
        """Return a table bucketed by the first of `sort_columns` and sorted by all of them, with one file per bucket.

        The data is written only if the folder's current version does not match `source_version` and `num_buckets`.
        """
        label = format_version_label({"state": source_version, "buckets": num_buckets})
        version = folder.current()
        is_up_to_date = version is not None and version.label == label
        version = version if is_up_to_date else folder.next(label)
        name = f"{folder.path.rpartition('/')[2]}_v{version.number}"
        if not is_up_to_date:
            writer = (
                build_df()
                .repartition(num_buckets, sort_columns[0])
                .write.bucketBy(num_buckets, sort_columns[0])
                .sortBy(*sort_columns)
            )
            writer.saveAsTable(
                self.qualified(name),
                "parquet",
                path=version.path,
                **folder.WRITE_OPTIONS,
            )
        elif not self.spark.catalog.tableExists(self.qualified(name)):
            bucket_clause = f"CLUSTERED BY ({sort_columns[0]}) SORTED BY ({', '.join(sort_columns)}) INTO {num_buckets:d} BUCKETS"
            self._create(
                name,
                self.spark.read.parquet(version.path).schema,
                version.path,
                bucket_clause,
            )
        return self[name]

    def _create(
        self, name: str, schema: StructType, path: str, layout_clause: str = ""
    ) -> None:
        definition = f"({schema.toNullable().toDDL()}) USING parquet {layout_clause} LOCATION {_quote_sql_string(path)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} {definition}"
        )


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
