"""An inverted index of character n-grams for substring search.

The indexed fields are lowercased and split on spaces. Every position in a word starts an n-gram, which extends to the
end of the word or to `gram_length` characters. Any fragment of a search term, however short, is therefore an n-gram
prefix, and its postings form one contiguous range of the sorted index. N-grams are long because numeric ids share only
a thousand trigrams, whose posting lists would each grow with the table.

Each posting is a bitmap over a block of 64 row numbers, which compresses the posting lists of common phrases. Lists
are intersected with a bitwise AND, starting from the rarest fragment of each term.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from paywarden.functions.expressions import (
    literal,
    aliased_columns,
    numeric_array_literal,
)
from paywarden.operators.joins import lookup_join
from paywarden.operators.lineage import staged

# Up to this many fragments are pushed down as a filter, so the scan skips the rest of the index.
MAX_PUSHDOWN_FRAGMENTS = 64

# Additional fragments would prune few extra candidates, and verification removes those anyway.
FRAGMENTS_PER_TERM = 4

# Indexed for every row, so that a search term made up only of spaces also returns candidates.
_MATCH_ALL_GRAM = "' '"


@dataclass(frozen=True)
class TextIndex:
    """An n-gram index over the `fields` of a table whose rows are uniquely identified by the `number` column."""

    fields: Sequence[str]
    number: str
    gram_length: int = 16

    def postings(self, df: DataFrame) -> DataFrame:
        """Build a `members` bitmap per `gram` and `block`. Words are merged per block before n-gram extraction.

        N-grams are range-partitioned before merging, so sorting the postings by both columns needs no extra shuffle.
        """
        text_expr = (
            f"concat_ws(' ', {', '.join(f'lower({field})' for field in self.fields)})"
        )
        words = df.selectExpr(
            f"shiftright({self.number}, 6) AS block",
            f"shiftleft(1L, INT({self.number} & 63)) AS members",
            f"array_append(split({text_expr}, ' '), {_MATCH_ALL_GRAM}) AS words",
        )
        gram_pattern = literal(f"(?s)(?=(.{{1,{self.gram_length:d}}})).")
        word_postings = _merge_postings(
            words.selectExpr("explode(words) AS word", "block", "members"), "word"
        )
        grams = word_postings.selectExpr(
            "*", f"explode(regexp_extract_all(word, {gram_pattern})) AS gram"
        )
        return _merge_postings(grams.repartitionByRange("gram", "block"), "gram")

    def candidates(self, postings: DataFrame, search_terms: DataFrame) -> DataFrame:
        """Pair each distinct `search_text` with the `number` of every matching row. May include false positives."""
        fragments_expr = f"array_distinct(regexp_extract_all(lower(search_text), {literal(f'[^ ]{{1,{self.gram_length:d}}}')}, 0))"
        longest_expr = f"slice(array_sort({fragments_expr}, (one, other) -> length(other) - length(one)), 1, {FRAGMENTS_PER_TERM})"
        term_fragments = staged(
            search_terms.selectExpr(
                "search_text", f"{longest_expr} AS pieces"
            ).selectExpr(
                "search_text",
                "greatest(size(pieces), 1) AS needed",
                f"explode(IF(size(pieces) > 0, pieces, array({_MATCH_ALL_GRAM}))) AS piece",
            )
        )
        posting_lists = staged(
            get_posting_lists(postings, term_fragments.select("piece").distinct())
        )

        fragment_counts = lookup_join(
            term_fragments, posting_lists.groupBy("piece").count(), "piece"
        ).fillna(0, "count")
        rarest_fragments = fragment_counts.groupBy("search_text").agg(
            *aliased_columns(piece="min(struct(count, piece)).piece")
        )
        candidate_blocks = lookup_join(
            posting_lists.select("piece", "block"), rarest_fragments, "piece", "inner"
        ).drop("piece")
        return (
            lookup_join(candidate_blocks, term_fragments, "search_text", "inner")
            .join(posting_lists, ["piece", "block"])
            .groupBy("search_text", "block")
            .agg(
                *aliased_columns(
                    members="IF(count(*) = max(needed), bit_and(members), 0)"
                )
            )
            .filter("members != 0")
            .selectExpr("*", "explode(sequence(0, 63)) AS place")
            .filter("getbit(members, place) = 1")
            .selectExpr("search_text", "64 * block + place AS number")
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Keep the candidates that actually contain their `search_text`, and add the `matched_fields` names."""
        match_exprs = (
            f"IF(contains(lower({field}), lower(search_text)), {literal(field)}, NULL)"
            for field in self.fields
        )
        with_matches = candidates.selectExpr(
            "*", f"array_compact(array({', '.join(match_exprs)})) AS matched_fields"
        )
        return with_matches.filter("size(matched_fields) > 0")


def get_posting_lists(postings: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return, for each fragment, the merged postings of all n-grams that have it as a prefix."""
    pushdown_fragments = [
        fragment for (fragment,) in fragments.take(MAX_PUSHDOWN_FRAGMENTS + 1)
    ]
    if len(pushdown_fragments) <= MAX_PUSHDOWN_FRAGMENTS:
        postings = postings.filter(
            " OR ".join(
                f"startswith(gram, {literal(fragment)})"
                for fragment in pushdown_fragments
            )
            or "false"
        )
    lengths = fragments.selectExpr("collect_set(length(piece))").first()[0]
    prefixes = (
        postings.selectExpr("*", "length(gram) AS whole")
        .selectExpr("*", f"explode({numeric_array_literal(lengths, 'INT')}) AS length")
        .filter("length <= whole")
        .selectExpr("left(gram, length) AS piece", "block", "members")
    )
    return _merge_postings(
        lookup_join(prefixes, fragments, "piece", "left_semi"), "piece"
    )


def _merge_postings(postings: DataFrame, key: str) -> DataFrame:
    return postings.groupBy(key, "block").agg(
        *aliased_columns(members="bit_or(members)")
    )
