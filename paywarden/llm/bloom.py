"""A blocked Bloom filter of any size, built and probed with built-in functions alone.

All bits of a key lie in one 64-bit word. The filter is a table of pages of such words, so a probe is one broadcast
join and the broadcast is little more than the bits themselves. No broadcast exceeds `max_words`, by default 256 MiB,
which suits 200 million keys. A longer filter is probed slice by slice, each with the rows whose keys fall into it, so
the rate of false positives stays the same however many keys there are.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.expressions import aliased_columns
from paywarden.operators.frames import union_all
from paywarden.operators.lineage import staged

BITS_PER_KEY = 3
KEYS_PER_WORD = 6
WORDS_PER_PAGE = 64
MAX_WORDS = 1 << 25


@dataclass(frozen=True)
class BloomFilter:
    """The `pages` with any bit set of a filter that is `word_count` words long, and how many make a slice."""

    pages: DataFrame
    word_count: int
    slice_pages: int

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, seen: int = 1, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """A filter that holds every value of `key` that at least `seen` rows have.

        The rows are counted per word and mask of bits, and a mask is set once `seen` of them have hit it. Each task
        adds up its own hits first, so it sends at most one counter per mask however frequent a key is.
        """
        word_count = max(math.ceil(rows.count() / KEYS_PER_WORD), 1)
        counters = rows.groupBy(
            *aliased_columns(word=_word_index(key, word_count), mask=_bit_mask(key))
        ).count()
        pages = staged(_build_pages(counters.filter(f"count >= {seen:d}")))
        return cls(pages, word_count, math.ceil(max_words / WORDS_PER_PAGE))

    @property
    def slices(self) -> list[DataFrame]:
        """The pages in parts that are small enough to broadcast."""
        count = math.ceil(self.word_count / WORDS_PER_PAGE / self.slice_pages)
        return [
            self.pages.filter(f"_page DIV {self.slice_pages} = {number}")
            for number in range(count)
        ]

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """The rows whose `key` may be in the filter, and those whose key is certainly not. Neither is shuffled."""
        word = _word_index(key, self.word_count)
        mask = _bit_mask(key)
        slices = self.slices

        def probed(part: DataFrame, pages: DataFrame) -> DataFrame:
            hit = f"(_words[INT({word} % {WORDS_PER_PAGE})] & {mask}) <=> {mask}"
            joined = part.join(
                F.broadcast(pages),
                F.expr(f"_page = {word} DIV {WORDS_PER_PAGE}"),
                "left",
            )
            return joined.select(*rows.columns, *aliased_columns(_hit=hit))

        if len(slices) == 1:
            answers = probed(rows, self.pages)
        else:
            # The rows are filed by slice once. Each slice's answers are stored, so one broadcast is held at a time.
            filed = staged(
                rows.selectExpr(
                    "*", f"{word} DIV {WORDS_PER_PAGE * self.slice_pages} AS _slice"
                ),
                "_slice",
            )
            parts = (
                probed(filed.filter(f"_slice = {number}"), pages)
                for number, pages in enumerate(slices)
            )
            answers = union_all(map(staged, parts))
        return answers.filter("_hit").drop("_hit"), answers.filter("NOT _hit").drop(
            "_hit"
        )


def _build_pages(masks: DataFrame) -> DataFrame:
    """Gather each `mask` of each `word` into the `_words` of its `_page`, with one shuffle for both steps."""
    words = f"transform(sequence(0L, {WORDS_PER_PAGE - 1}), place -> coalesce(try_element_at(by_place, place), 0))"
    return (
        masks.selectExpr(
            f"word DIV {WORDS_PER_PAGE} AS _page",
            f"word % {WORDS_PER_PAGE} AS place",
            "mask",
        )
        .repartition("_page")
        .groupBy("_page", "place")
        .agg(F.bit_or("mask").alias("bits"))
        .groupBy("_page")
        .agg(F.expr("map_from_entries(collect_list(struct(place, bits))) AS by_place"))
        .selectExpr("_page", f"{words} AS _words")
    )


def _word_index(key: str, word_count: int) -> str:
    return f"pmod(shiftright(xxhash64({key}), {6 * BITS_PER_KEY}), {word_count})"


def _bit_mask(key: str) -> str:
    bits = (
        f"shiftleft(1L, INT(shiftright(xxhash64({key}), {6 * probe}) & 63))"
        for probe in range(BITS_PER_KEY)
    )
    return f"({' | '.join(bits)})"
