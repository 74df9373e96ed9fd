"""A Bloom filter on a table's join keys, used to avoid shuffling most unmatched rows in a join."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.expressions import aliased_columns
from paywarden.operators.sizing import FIELD_BYTES, get_broadcast_threshold

# The false positive rate is about 1% at BITS_PER_KEY, and would exceed 50% below MIN_BITS_PER_KEY.
BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 2

# Types for which equal values always have equal hashes.
HASHED_TYPES = ("string", "int", "bigint")

_WORDS_PER_BLOCK = 64
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_BLOCK_BYTES = FIELD_BYTES * (_WORDS_PER_BLOCK + 5)

# Each key sets three bits in one word of one block, each selected by a different part of the key's hash.
_WORD_INDEX_EXPR = f"INT(pmod(shiftright(_key_hash, 18), {_WORDS_PER_BLOCK}))"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, INT(shiftright(_key_hash, {start}) & 63))" for start in (0, 6, 12)
)


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter that matches every `key` in a table, including null, plus a few false positives."""

    key: str
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Sieve | None":
        """Build a filter that fits within the session's broadcast threshold.

        Returns None if the key type is unsupported or the threshold allows too few bits per key to be useful.
        """
        max_blocks = get_broadcast_threshold(df.sparkSession) // _BLOCK_BYTES
        if max_blocks < 1 or dict(df.dtypes)[key] not in HASHED_TYPES:
            return None
        key_count = max(df.count(), 1)
        if key_count * MIN_BITS_PER_KEY > max_blocks * _BLOCK_BITS:
            return None
        block_count = min(math.ceil(key_count * BITS_PER_KEY / _BLOCK_BITS), max_blocks)
        words_expr = f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), word -> coalesce(try_element_at(used, word), 0L))"
        blocks = (
            _with_key_hash(df.select(key), key)
            .groupBy(
                *aliased_columns(
                    _block=_block_index_expr(block_count), word=_WORD_INDEX_EXPR
                )
            )
            .agg(*aliased_columns(bits=f"bit_or({_BIT_MASK_EXPR})"))
            .groupBy("_block")
            .agg(
                *aliased_columns(
                    used="map_from_entries(collect_list(struct(word, bits)))"
                )
            )
            .select("_block", *aliased_columns(_words=words_expr))
        )
        return cls(key, blocks, block_count)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that may have a match. The key must have the same type as in the filter's source table."""
        return self._sifted(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely have no match."""
        return self._sifted(df, "left_anti")

    def _sifted(self, df: DataFrame, how: str) -> DataFrame:
        might_contain = F.expr(
            f"{_block_index_expr(self.block_count)} = _block AND (~_words[{_WORD_INDEX_EXPR}] & ({_BIT_MASK_EXPR})) = 0"
        )
        return (
            _with_key_hash(df, self.key)
            .join(F.broadcast(self.blocks), might_contain, how)
            .drop("_key_hash")
        )


def _with_key_hash(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("_key_hash", F.xxhash64(key))


def _block_index_expr(block_count: int) -> str:
    return f"pmod(shiftright(_key_hash, 24), {block_count})"
