"""Change log for the rule scores, used to update downstream tables incrementally.

A log position consists of `scoring` (the version of the last full write of the scores) and `merge` (the last feed merge
applied to them). Every table is written together with its position. A table that falls behind, because a run was
interrupted or its job runs less often, therefore applies each missing change exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from paywarden.operators.frames import union_all
from paywarden.sources import names
from paywarden.sources.versions import format_version_label
from paywarden.sources.warehouse import Warehouse

_LOG_POSITION_COLUMNS = ("scoring", "merge")


@dataclass(frozen=True)
class ScoreChangeLog:
    """Append-only log of score rows, each with its position and a `sign`: 1 for an insert, -1 for a retraction."""

    warehouse: Warehouse

    def position(self, table: str = names.RULE_SCORES) -> dict[str, int]:
        """Return the current log position of the scores, or the position a downstream table was built from."""
        metadata = self.warehouse.marks(table)
        metadata["scoring"] = metadata.get(
            "version" if table == names.RULE_SCORES else "scoring"
        )
        return {name: metadata.get(name) or 0 for name in _LOG_POSITION_COLUMNS}

    def reaches(self, table: str) -> bool:
        """Return whether the table was built from the current scoring version and can be updated from the log."""
        return self.position(table)["scoring"] == self.position()["scoring"] > 0

    def lacking(self, table: str) -> DataFrame | None:
        """Return the changes not yet applied to the table, or None if it is up to date."""
        return self.since(self.position(table)["merge"])

    def since(self, merge_number: int) -> DataFrame | None:
        """Return the changes after the given merge up to the current position, or None if there are no later merges."""
        head = self.position()
        return (
            self._entries(head["scoring"], merge_number, head["merge"])
            if merge_number < head["merge"]
            else None
        )

    def record(self, merge_number: int, added: DataFrame, retracted: DataFrame) -> None:
        """Write a merge's changes to the log first, then apply them to the scores (write-ahead logging)."""
        position = self.position() | {"merge": merge_number}
        changes = union_all(
            [
                added.selectExpr("*", "1 AS sign"),
                retracted.selectExpr("*", "-1 AS sign"),
            ]
        )
        entry = changes.selectExpr(
            "*", *(f"{value:d} AS {name}" for name, value in position.items())
        )
        self.warehouse.append(
            names.SCORE_CHANGES, entry, format_version_label(position)
        )
        self.apply_last_entry()

    def apply_last_entry(self) -> None:
        """Upsert the last log entry into the scores if it is still pending, as it may be after an interrupted run."""
        head = self.position()
        parts = self.warehouse.appended_table(names.SCORE_CHANGES).parts()
        if (
            parts
            and parts[0].marks["scoring"] == head["scoring"]
            and (merge := parts[0].marks["merge"]) > head["merge"]
        ):
            added = (
                self._entries(head["scoring"], head["merge"], merge)
                .filter("sign = 1")
                .drop("sign", *_LOG_POSITION_COLUMNS)
            )
            self.warehouse.amend(
                names.RULE_SCORES, "transaction_id", added, {"merge": merge}
            )

    def _entries(
        self, scoring_version: int, after_merge: int, through_merge: int
    ) -> DataFrame:
        entries = self.warehouse[names.SCORE_CHANGES]
        return entries.filter(
            f"scoring = {scoring_version} AND merge > {after_merge} AND merge <= {through_merge}"
        )


def get_current_scores(changes: DataFrame) -> DataFrame:
    """Return the latest score row for each changed transaction."""
    last_merge_expr = "max(merge) OVER (PARTITION BY transaction_id) AS last_merge"
    added = changes.filter("sign = 1").selectExpr("*", last_merge_expr)
    return added.filter("merge = last_merge").drop(
        "sign", "last_merge", *_LOG_POSITION_COLUMNS
    )
