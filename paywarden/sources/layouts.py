"""Parquet file layouts that enable data skipping for lookups by id.

Parquet stores min/max statistics for every row group and page. These prune nearly all data when filtering on a
file's sort column, and per-row-group Bloom filters do the same for other id columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter

from paywarden.sources import names

ROWS_PER_ROW_GROUP = 100_000


@dataclass(frozen=True)
class TableLayout:
    """A table's clustering column (`clustered_by`), Bloom filter columns (`looked_up_by`) and write settings.

    If either is set, or the table is `presorted`, row groups (the unit of data skipping) are capped at `group_rows`.
    `bulky` enables zstd compression. Avoid it for lookup tables in joins, because Spark uses file size to decide
    what to broadcast.
    """

    clustered_by: str | None = None
    looked_up_by: Sequence[str] = ()
    presorted: bool = False
    group_rows: int = ROWS_PER_ROW_GROUP
    bulky: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort by the clustering column, if present. AQE splits skewed values across several files."""
        if self.clustered_by not in df.columns:
            return df
        return df.hint("rebalance", self.clustered_by).sortWithinPartitions(
            self.clustered_by
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a Parquet writer with this layout's options. Any clustering must already be applied."""
        options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in self.looked_up_by
            if name in df.columns
        }
        if options or self.clustered_by or self.presorted:
            options["parquet.block.row.count.limit"] = self.group_rows
            options["parquet.bloom.filter.max.bytes"] = max(2 * self.group_rows, 4096)
            options["parquet.bloom.filter.adaptive.enabled"] = "true"
        if self.bulky:
            options["compression"] = "zstd"
        return df.write.format("parquet").options(**options)


_LOOKUP_KEYS = ("transaction_id", "customer_id")

# Score tables are too large to shuffle just for lookups. Each customer has few rows, so Bloom filters are enough.
TABLE_LAYOUTS = {
    names.RULE_SCORES: TableLayout(
        looked_up_by=(*_LOOKUP_KEYS, "account_id"), bulky=True
    ),
    names.MODEL_SCORES: TableLayout(looked_up_by=("transaction_id",), bulky=True),
    names.CUSTOMER_SCORES: TableLayout(looked_up_by=("customer_id",)),
    names.CUSTOMER_ANOMALIES: TableLayout(looked_up_by=("customer_id",)),
    names.CUSTOMER_EXPLANATIONS: TableLayout(looked_up_by=("customer_id",)),
    names.EXPLANATIONS: TableLayout("customer_id", _LOOKUP_KEYS, bulky=True),
    names.CASES: TableLayout("customer_id", (*_LOOKUP_KEYS, "case_id"), bulky=True),
    names.CASE_INDEX: TableLayout(presorted=True),
    names.SCREENED_PAYMENTS: TableLayout("merchant_id", ("customer_id", "merchant_id")),
}
