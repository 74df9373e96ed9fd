"""Analyst-facing descriptions for reason codes, risk bands and reconciliation break categories."""

import csv
from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib.resources import files
from string import Formatter

from pyspark.sql import DataFrame

from paywarden.functions.expressions import literal, translate

CODE_SEPARATOR = "; "
MAX_PHRASES = 10_000


@dataclass(frozen=True)
class Phrasebook:
    """Phrase lookup keyed by '<group>.<code>', such as 'rule.Critical'."""

    phrases: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, review_phrases: DataFrame) -> "Phrasebook":
        """Collect the manually maintained lookup table, which is small enough to inline as literals in a plan."""
        rows = review_phrases.select("phrase_key", "phrase").take(MAX_PHRASES + 1)
        if len(rows) > MAX_PHRASES:
            raise ValueError(
                f"review_phrases is a dictionary and may hold at most {MAX_PHRASES} rows"
            )
        return cls(dict(rows))

    @classmethod
    def built_in(cls) -> "Phrasebook":
        """Load the bundled default phrases, for teams that do not maintain their own."""
        lines = (
            (files(__package__) / "default_phrases.csv")
            .read_text(encoding="utf-8")
            .splitlines()
        )
        return cls({row["phrase_key"]: row["phrase"] for row in csv.DictReader(lines)})

    def phrase(self, group: str, code: str, default_code: str | None = None) -> str:
        """Look up the code expression in the group, falling back to the phrase for `default_code`, then to null."""
        default = self.phrases.get(f"{group}.{default_code}") if default_code else None
        return translate(code, self._group(group), literal(default))

    def reason(self, code: str) -> str:
        """Look up the phrase for a reason code, falling back to the lowercased code with spaces for underscores."""
        return translate(
            code, self._group("reason"), f"replace(lower({code}), '_', ' ')"
        )

    def reasons(self, codes: str, limit: int) -> str:
        """Map the first `limit` codes in a delimited string to an array of phrases."""
        first_codes = f"slice({split_codes(codes)}, 1, {limit})"
        return f"transform({first_codes}, code -> {self.reason('code')})"

    def _group(self, group: str) -> dict[str, str]:
        prefix = f"{group}."
        return {
            key.removeprefix(prefix): phrase
            for key, phrase in self.phrases.items()
            if key.startswith(prefix)
        }


def split_codes(codes: str) -> str:
    """Split a delimited string of codes into an array."""
    return f"split({codes}, {literal(CODE_SEPARATOR)})"


def format_phrase_list(items: str) -> str:
    """Format a non-empty array of phrases as 'a, b and c'."""
    all_but_last = f"array_join(slice({items}, 1, size({items}) - 1), ', ')"
    return f"concat_ws(' and ', IF(size({items}) > 1, {all_but_last}, NULL), element_at({items}, -1))"


def render_template(template: str, **expressions: str) -> str:
    """Build a string expression from a template such as 'Transaction {transaction_id} failed'.

    Each placeholder refers to a column or to an entry in `expressions`. Nulls are rendered as empty strings.
    """
    parts = []
    for literal_text, placeholder, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(literal(literal_text))
        if placeholder:
            parts.append(f"CAST({expressions.get(placeholder, placeholder)} AS STRING)")
    return f"concat_ws('', {', '.join(parts)})"
