"""Near-duplicate document detection with bottom-k MinHash.

1. Hash each document's word shingles with a single hash function and keep the k smallest values as its sketch.
   Documents with identical shingle sets are reduced to one representative.
2. Build an inverted index on the sketch values to find overlapping sketches. Similar sketches must share one of
   their rarest values, so only those are indexed (prefix filtering). This keeps boilerplate out of the index.
3. Within each posting list, estimate the similarity of a pair from the k smallest values of both sketches combined,
   which are a random sample of the union of the two sets. Pairs that may reach the threshold form candidate groups.
4. Within each candidate group, verify edges with the exact Jaccard similarity of the shingles. In large groups,
   such as pages built from one template, members with too many unique shingles are pruned using counts alone.

Posting lists and candidate groups are never truncated; see `linking`. Pairs below the threshold are never linked,
and a pair exactly at the threshold is missed with probability at most `miss_rate`.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from paywarden.functions.expressions import aliased_columns
from paywarden.llm.batching import with_memory_release
from paywarden.llm.bloom import BloomFilter
from paywarden.llm.linking import (
    BlockLimits,
    PairPredicate,
    assign_component_ids,
    find_spanning_edges,
)
from paywarden.llm.text import (
    DOC_ID_EXPR,
    TEXT_BYTES_EXPR,
    iter_bounded_slices,
    distinct,
    to_list_array,
    iter_values,
    rolling_hashes,
    word_hashes,
)
from paywarden.operators.frames import union_all
from paywarden.operators.joins import lookup_join
from paywarden.operators.lineage import staged

_SKETCH_SCHEMA = "doc_id BIGINT, size BIGINT, fingerprint BINARY, payload BINARY, retained ARRAY<BIGINT>"
_MISSING_VALUE = np.iinfo(np.uint16).max
_SET_BITMAP_WORDS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.max_unshared >= self.sketch_size
        ):
            raise ValueError(
                "Shingles need a word, and the threshold must be at most 1 and within the sketch's reach"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that borderline pairs are compared without rounding error."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @property
    def max_unshared(self) -> int:
        """Upper bound on unshared values in a matching pair's union sketch, exceeded with probability <= `miss_rate`."""
        k, p = self.sketch_size, self.threshold
        pmf = (
            math.comb(k, shared) * p**shared * (1 - p) ** (k - shared)
            for shared in range(k)
        )
        return k - sum(cdf <= self.miss_rate for cdf in accumulate(pmf))


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest connected id) and a `kept` flag for each row.

    Matching ignores ASCII case. A text shorter than the shingle width forms a single shingle, and a text with no
    words matches nothing. Rows with the same id are treated as one document, which can match on any of their texts.
    Rows with a null id match nothing and are always kept.
    """
    texts = documents.selectExpr(DOC_ID_EXPR, TEXT_BYTES_EXPR)
    sketches = staged(
        texts.mapInArrow(
            with_memory_release(partial(_compute_sketches, similarity)), _SKETCH_SCHEMA
        )
    )
    unique_sets = staged(
        sketches.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            *aliased_columns(
                doc_id="min(doc_id)",
                size="first(size)",
                payload="first(payload)",
                retained="first(retained)",
            )
        )
        .selectExpr("*", "monotonically_increasing_id() AS set_id")
    )
    canonical_ids = unique_sets.selectExpr("fingerprint", "doc_id AS target")
    exact_edges = lookup_join(
        sketches.selectExpr("doc_id AS source", "fingerprint"),
        canonical_ids,
        "fingerprint",
        "inner",
    )

    candidate_edges = find_spanning_edges(
        _build_inverted_index(unique_sets, similarity),
        partial(_make_sketch_predicate, similarity),
        block_limits,
    )
    groups = staged(
        assign_component_ids(candidate_edges, "doc_id").withColumnRenamed(
            "component_id", "group"
        )
    )
    candidates, _ = BloomFilter.of(groups, "doc_id").split(texts, "doc_id")
    members = staged(
        candidates.distinct()
        .join(groups, "doc_id")
        .withColumnRenamed("text", "payload")
    )
    verified_edges = find_spanning_edges(
        members,
        partial(_by_jaccard, similarity),
        block_limits,
        partial(_prune_candidates, similarity),
    )

    edges = staged(
        exact_edges.filter("source != target").select("source", "target")
    ).union(verified_edges)
    component_expr = "coalesce(component_id, doc_id)"
    return lookup_join(
        sketches.select("doc_id", "size"),
        assign_component_ids(edges, "doc_id"),
        "doc_id",
    ).select(
        "doc_id",
        *aliased_columns(
            n_shingles="size",
            component_id=component_expr,
            kept=f"doc_id <=> {component_expr}",
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    If several rows share a kept id, the one with the lexicographically greatest text is kept. Rows with a null id
    are always kept.
    """
    components = find_near_duplicates(documents, similarity).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = staged(
        components.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    rows = documents.selectExpr("struct(*) AS document", DOC_ID_EXPR)
    candidates, unaffected = BloomFilter.of(duplicate_ids, "doc_id").split(
        rows, "doc_id"
    )
    deduplicated = (
        lookup_join(
            candidates.filter("doc_id IS NOT NULL"),
            duplicate_ids.filter("NOT kept"),
            "doc_id",
            "left_anti",
        )
        .groupBy("doc_id")
        .agg(*aliased_columns(document="max_by(document, struct(document.text))"))
    )
    return (
        unaffected.unionByName(candidates.filter("doc_id IS NULL"))
        .unionByName(deduplicated)
        .select("document.*")
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's bottom-k hashes (`retained`) and a 16-bit log-quantized copy for the index (`payload`).

    Quantization preserves order and equality, so rounding can only increase a similarity estimate.
    """
    for batch in batches:
        sketches = []
        for text in iter_values(batch["text"]):
            hashes = _shingle_hashes(text, similarity.shingle_words)
            retained = hashes[: similarity.sketch_size].copy()
            quantized = np.full(similarity.sketch_size, _MISSING_VALUE, np.uint16)
            quantized[: len(retained)] = _log_quantize(retained)
            sketches.append(
                (
                    len(hashes),
                    xxhash.xxh3_128_digest(hashes),
                    quantized.tobytes(),
                    retained.view(np.int64),
                )
            )
        sizes, fingerprints, payloads, retained = zip(*sketches)
        columns = [
            batch["doc_id"],
            sizes,
            fingerprints,
            payloads,
            to_list_array(retained, np.int64),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "size", "fingerprint", "payload", "retained"]
        )


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    words = word_hashes(text.lower())
    return distinct(rolling_hashes(words, min(width, max(len(words), 1))))


def _log_quantize(hashes: np.ndarray) -> np.ndarray:
    """Quantize the upper 30 bits of each hash to a 5-bit exponent and an 11-bit mantissa."""
    mantissas, exponents = np.frexp((hashes >> np.uint64(34)) + 1.0)
    return (exponents - 2) * 2048 + (mantissas * 4096).astype(np.int32)


def _build_inverted_index(
    unique_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each set by its rarest sketch values, using one more value than a similar set could be missing.

    Values that appear in only one sketch count as the rarest, but need no posting list.
    """
    num, den = similarity.ratio
    postings = unique_sets.selectExpr("set_id", "explode(retained) AS value")
    shared_values = postings.groupBy("value").count().filter("count > 1")
    values_by_frequency = (
        lookup_join(postings, shared_values, "value", "inner")
        .groupBy("set_id")
        .agg(
            *aliased_columns(
                shared="sort_array(collect_list(struct(count, value))).value"
            )
        )
    )
    # The bound is exact if the union fits in a sketch. Larger unions are sampled, so `max_unshared` applies.
    max_unshared = f"least({similarity.max_unshared}, size * {den - num} DIV {num})"
    min_overlap = f"least((size * {num} + {den - 1}) DIV {den}, {similarity.sketch_size} - {max_unshared})"
    prefix_expr = f"slice(shared, 1, INT(greatest(cardinality(shared) - {min_overlap} + 1, 0))) AS rarest"
    prefixes = staged(
        unique_sets.join(values_by_frequency, "set_id").selectExpr(
            "doc_id", "size", "payload", prefix_expr
        )
    )
    return prefixes.selectExpr("explode(rarest) AS group", "doc_id", "size", "payload")


def _make_sketch_predicate(
    similarity: SimilarityConfig, rows: pa.Table
) -> PairPredicate:
    """Build a predicate that accepts pairs whose union sketch has few enough unshared values to be a match."""
    (num, den), k, max_unshared = (
        similarity.ratio,
        similarity.sketch_size,
        similarity.max_unshared,
    )
    sizes = rows["size"].to_numpy()
    sketches = np.frombuffer(b"".join(rows["payload"].to_pylist()), np.uint16).reshape(
        -1, k
    )
    bitmaps = _build_bitmaps(sketches, math.ceil(k / 8))

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        smaller = np.minimum(sizes[left], sizes[right])
        larger = np.maximum(sizes[left], sizes[right])
        max_diff = np.minimum(
            max_unshared, (smaller + larger) * (den - num) // (den + num)
        )
        pairs = np.flatnonzero(smaller * den >= larger * num)
        # Apart from the padding bit, each bit set only in the left bitmap implies a value missing from the right sketch.
        pairs = pairs[
            _bit_counts(bitmaps[left[pairs]] & ~bitmaps[right[pairs]])
            <= max_diff[pairs] + 1
        ]

        merged = np.sort(
            np.hstack([sketches[left[pairs]], sketches[right[pairs]]]), axis=1
        )
        is_repeat = np.pad(merged[:, 1:] == merged[:, :-1], ((0, 0), (1, 0)))
        in_sample = (np.cumsum(~is_repeat, axis=1) <= k) & (merged != _MISSING_VALUE)
        unshared = (in_sample & ~is_repeat).sum(axis=1) - (in_sample & is_repeat).sum(
            axis=1
        )
        passed = np.zeros(len(left), bool)
        passed[pairs] = unshared <= max_diff[pairs]
        return passed

    return is_candidate


def _prune_candidates(similarity: SimilarityConfig, members: DataFrame) -> DataFrame:
    """Drop members that cannot reach the threshold with any other member. The input must hold complete groups.

    Shingles unique to a member within its group (`own`) count toward the union of any pair but never toward the
    intersection. The same holds for the other member of the pair, which has at least the group minimum (`fewest`).
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_bounded_slices(batches):
            hashes = [
                _shingle_hashes(text, similarity.shingle_words).view(np.int64)
                for text in iter_values(rows["text"])
            ]
            yield rows.drop_columns(["text"]).append_column(
                "values", to_list_array(hashes, np.int64)
            )

    num, den = similarity.ratio
    keyed_members = members.selectExpr("*", "xxhash64(doc_id, payload) AS member")
    texts = keyed_members.selectExpr("group", "member", "payload AS text")
    shingle_sets = staged(
        texts.mapInArrow(
            hash_shingles, "group BIGINT, member BIGINT, values ARRAY<BIGINT>"
        )
    )
    by_shingle = shingle_sets.selectExpr(
        "group", "member", "explode(values) AS value"
    ).groupBy("group", "value")
    unique_shingles = by_shingle.agg(
        *aliased_columns(first="min(member)", last="max(member)")
    ).filter("first = last")
    sizes = shingle_sets.selectExpr("group", "member", "size(values) AS size")
    counts = staged(
        union_all([sizes, unique_shingles.selectExpr("group", "first AS member")])
        .groupBy("group", "member")
        .agg(*aliased_columns(shingles="max(size)", own="count_if(size IS NULL)"))
    )
    with_group_min = lookup_join(
        counts,
        counts.groupBy("group").agg(*aliased_columns(fewest="min(own)")),
        "group",
    )
    candidates = with_group_min.filter(
        f"(shingles - own) * {den} >= (shingles + fewest) * {num}"
    )
    return keyed_members.join(candidates, ["group", "member"], "left_semi").drop(
        "member"
    )


def _by_jaccard(similarity: SimilarityConfig, rows: pa.Table) -> PairPredicate:
    """Build a predicate that accepts pairs whose exact Jaccard similarity reaches the threshold."""
    num, den = similarity.ratio
    shingle_sets = [
        _shingles(text, similarity.shingle_words)
        for text in iter_values(rows["payload"])
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    bitmaps = _build_bitmaps(
        [np.fromiter(map(hash, s), np.int64, len(s)) for s in shingle_sets],
        _SET_BITMAP_WORDS,
    )

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        total_size = sizes[left] + sizes[right]
        max_diff = total_size * (den - num) // (den + num)
        # The Hamming distance between the bitmaps is a lower bound on the size of the symmetric difference.
        passed = (total_size > 0) & (
            _bit_counts(bitmaps[left] ^ bitmaps[right]) <= max_diff
        )
        for i in np.flatnonzero(passed):
            passed[i] = (
                total_size[i] - 2 * len(shingle_sets[left[i]] & shingle_sets[right[i]])
                <= max_diff[i]
            )
        return passed

    return is_match


def _build_bitmaps(rows: Sequence[np.ndarray], words: int) -> np.ndarray:
    """Build a bitmap of `words` 64-bit words for each row of hashes, setting one bit per hash."""
    bits = np.zeros((len(rows), 64 * words), bool)
    bits[
        np.repeat(np.arange(len(rows)), list(map(len, rows))),
        np.concatenate(rows) % (64 * words),
    ] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _shingles(text: bytes, width: int) -> set[bytes]:
    words = text.lower().split()
    return set(
        map(b" ".join, zip(*(words[shift:] for shift in range(min(width, len(words))))))
    )
