"""A Parquet table whose upsert cost scales with the size of the changes rather than the whole table."""

import math
from collections.abc import Collection
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.operators.frames import union_all
from paywarden.operators.joins import salted_lookup_joins
from paywarden.sources.layouts import TableLayout
from paywarden.sources.tables import MissingTableError
from paywarden.sources.versions import Version, VersionedFolder

MAX_PENDING_CHANGES = 16
ROWS_PER_BUCKET = 4_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536

# A snapshot label ends in its bucket count (0 if unbucketed). A compaction ("fold") supersedes the buckets it contains.
_SNAPSHOT, _FOLD = "snapshot", "fold"
_BUCKET, _IS_REMOVAL = "key_bucket", "_is_removal"


class KeyedTable:
    """A merge-on-read table. An upsert replaces all rows with the same key; nulls count as a single key.

    The snapshot is hash-bucketed by key and sorted by key within each bucket. Reads merge in later change sets,
    and key lookups scan only the matching buckets. Once more than `max_pending` change sets accumulate, they are
    compacted into the affected buckets. Until then, an externally stored `base` or an unbucketed copy written by
    `seed` can serve as the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: VersionedFolder,
        key: str,
        max_pending: int = MAX_PENDING_CHANGES,
        base: DataFrame | None = None,
        layout: TableLayout = TableLayout(),
    ):
        self._spark = spark
        self._folder = folder
        self._max_pending = max_pending
        self._base = base
        self._layout = layout
        self.key = key

    def exists(self) -> bool:
        """Return whether the table has a base or a committed version."""
        return self._base is not None or self._folder.current() is not None

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, deriving the bucket count from the row count. Duplicate keys are allowed."""
        df, row_count = _mark_as_upserts(df), df.count()
        num_buckets = min(
            max(math.ceil(row_count / ROWS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS
        )
        if row_count:
            self._write_buckets(df, num_buckets, f"{_SNAPSHOT}{num_buckets}")
        else:
            self._folder.write(df.write.format("parquet"), f"{_SNAPSHOT}{num_buckets}")

    def seed(self, df: DataFrame) -> None:
        """Overwrite the table without a shuffle or sort. Bucketing is deferred to the first compaction."""
        self._folder.write(self._layout.writer(df), f"{_SNAPSHOT}0")

    def upsert(
        self,
        changes_df: DataFrame,
        label: str = "changes",
        clearing: DataFrame | None = None,
    ) -> None:
        """Atomically replace the rows of each changed key, and delete keys that appear only in `clearing`."""
        tombstones = (
            []
            if clearing is None
            else [clearing.selectExpr(self.key, f"true AS {_IS_REMOVAL}").distinct()]
        )
        self._folder.write(
            self._layout.writer(union_all([_mark_as_upserts(changes_df), *tombstones])),
            label,
        )
        if len(pending := self._pending()) > self._max_pending:
            self._fold(self._spark.read.parquet(*(version.path for version in pending)))

    def last_upsert(self) -> str | None:
        """Return the latest upsert's label, so a restarted writer can tell what it has already committed."""
        return next(
            (
                version.label
                for version in self._folder.newest_first()
                if _is_change_set(version)
            ),
            None,
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those whose key is in `keys`."""
        if not self.exists():
            raise MissingTableError(f"Nothing is stored in {self._folder.path}")
        if (snapshot := self._snapshot()) and (
            num_buckets := _get_bucket_count(snapshot)
        ):
            bucket_names = None if keys is None else self._touched(keys, num_buckets)
            snapshot_df = self._only(self._settled(snapshot, bucket_names), keys)
        else:
            base_df = (
                self._spark.read.parquet(snapshot.path) if snapshot else self._base
            )
            snapshot_df = (
                None if base_df is None else _mark_as_upserts(self._only(base_df, keys))
            )
        return (
            self._with_changes(snapshot_df, keys)
            .filter(f"NOT {_IS_REMOVAL}")
            .drop(_IS_REMOVAL)
        )

    def _fold(self, changes_df: DataFrame) -> None:
        """Compact changes into the affected buckets. If all buckets are affected, rebucket the whole table."""
        if (snapshot := self._snapshot()) and (
            num_buckets := _get_bucket_count(snapshot)
        ):
            if (
                len(bucket_names := self._touched(changes_df, num_buckets))
                < num_buckets
            ):
                self._write_buckets(
                    self._with_changes(self._settled(snapshot, bucket_names), None),
                    num_buckets,
                    _FOLD,
                )
                return
        self.replace(self.read())

    def _write_buckets(self, df: DataFrame, num_buckets: int, label: str) -> None:
        bucketed_df = df.withColumn(_BUCKET, self._bucket(num_buckets)).hint(
            "rebalance", _BUCKET
        )
        writer = self._layout.writer(
            bucketed_df.sortWithinPartitions(_BUCKET, self.key)
        )
        self._folder.write(writer.partitionBy(_BUCKET), label)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(num_buckets))

    def _touched(self, keys: DataFrame, num_buckets: int) -> set[str]:
        return {
            f"{_BUCKET}={bucket}"
            for (bucket,) in keys.select(self._bucket(num_buckets)).distinct().collect()
        }

    def _settled(
        self, snapshot: Version, bucket_names: Collection[str] | None
    ) -> DataFrame:
        """Read the latest compacted version of each requested bucket, or of all buckets if `bucket_names` is None."""
        later_versions = takewhile(
            lambda version: version != snapshot, self._folder.newest_first()
        )
        paths = {
            name: f"{version.path}/{name}"
            for version in sorted(
                [
                    snapshot,
                    *(version for version in later_versions if version.label == _FOLD),
                ]
            )
            for name in self._folder.names_in(version)
            if name.startswith(_BUCKET)
            and (bucket_names is None or name in bucket_names)
        }
        if paths:
            return self._spark.read.parquet(*paths.values())
        return self._spark.read.parquet(snapshot.path).drop(_BUCKET).limit(0)

    def _with_changes(
        self, snapshot_df: DataFrame | None, keys: DataFrame | None
    ) -> DataFrame:
        change_sets = {
            version.number: self._only(self._spark.read.parquet(version.path), keys)
            for version in self._pending()
        }
        if not change_sets:
            return snapshot_df
        latest_df = changes_df = change_sets[max(change_sets)]
        if len(change_sets) > 1:
            changes_df = union_all(
                df.withColumn("_version", F.lit(number))
                for number, df in change_sets.items()
            )
            max_versions_df = changes_df.groupBy(self.key).agg(
                F.max("_version").alias("_newest")
            )
            joined_df = salted_lookup_joins(
                changes_df, [(max_versions_df, self.key)], "inner", null_is_key=True
            )
            latest_df = joined_df.filter("_version = _newest").select(
                *latest_df.columns
            )
        if snapshot_df is None:
            return latest_df
        return self._match(
            snapshot_df, changes_df, "left_anti", few_match=keys is None
        ).unionByName(latest_df)

    def _only(self, df: DataFrame, keys: DataFrame | None) -> DataFrame:
        return (
            df if keys is None else self._match(df, keys, "left_semi", few_match=True)
        )

    def _match(
        self, df: DataFrame, lookup_df: DataFrame, how: str, few_match: bool
    ) -> DataFrame:
        return salted_lookup_joins(
            df,
            [(lookup_df.select(self.key), self.key)],
            how,
            null_is_key=True,
            few_match=few_match,
        )

    def _snapshot(self) -> Version | None:
        return next(
            (
                version
                for version in self._folder.newest_first()
                if version.label.startswith(_SNAPSHOT)
            ),
            None,
        )

    def _pending(self) -> list[Version]:
        return list(takewhile(_is_change_set, self._folder.newest_first()))


def _mark_as_upserts(df: DataFrame) -> DataFrame:
    return df.withColumn(_IS_REMOVAL, F.lit(False))


def _is_change_set(version: Version) -> bool:
    return not version.label.startswith((_SNAPSHOT, _FOLD))


def _get_bucket_count(snapshot: Version) -> int:
    return int(snapshot.label.removeprefix(_SNAPSHOT))
