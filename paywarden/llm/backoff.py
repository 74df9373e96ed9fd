"""Document perplexity under a stupid-backoff n-gram model trained on the corpus itself.

A word's score is the relative frequency of the longest n-gram that ends in it and also occurs elsewhere, multiplied by
a fixed factor for each context word dropped (Brants et al., "Large language models in machine translation", 2007). If
an n-gram occurs elsewhere, so do its suffixes. A word's log score is therefore the unknown-word score plus the gain of
each known n-gram over its suffix, which avoids having to group n-grams by word.

For each n-gram length, a hash-partitioned count table is joined to the exploded n-grams, and the gains are summed per
document. Only n-grams that cannot match another occurrence are pruned. Shuffle cost grows with the row count, so
n-grams are shuffled as one array per hash bucket, then aggregated or exploded and joined with no further exchange.
The n-grams are several times the size of the text, so hash ranges are processed in sequential passes, and each pass's
shuffle files are cleaned up before the next.

N-grams are identified by 64-bit hashes, so among n distinct n-grams each has a collision probability of n / 2 ** 64.
Colliding n-grams share a count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paywarden.functions.expressions import literal, aliased_columns
from paywarden.llm.batching import BATCH_BYTES_CONFIG_KEY
from paywarden.llm.ngrams import SESSION_SETTINGS, NgramPartition, as_bytes
from paywarden.llm.text import (
    BYTES_PER_SLICE,
    DOC_ID_EXPR,
    TEXT_BYTES_EXPR,
    batch_word_hashes,
    iter_bounded_slices,
)
from paywarden.operators.frames import bind_to_session, union_all
from paywarden.operators.lineage import staged
from paywarden.operators.sizing import compute_task_count
from paywarden.session import clone_session

_SPARK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Every pass rereads the texts. Keeping batches just under the slice size avoids copies into large new buffers.
    BATCH_BYTES_CONFIG_KEY: BYTES_PER_SLICE * 15 // 16,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
    # Each join task sees most documents, so its aggregation needs a larger fast hash map than the default.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": 19,
}


@dataclass(frozen=True)
class PassConfig:
    """Pass and task sizing. These settings do not affect results.

    The hash space is split into at most `most` ranges of at least `min_words` n-grams each. A task counts or joins
    `task_words` n-grams, holding only one bucket, or only the repeated n-grams, in memory. Joins between count tables
    use one partition per `table_words` n-grams.
    """

    most: int = 8
    min_words: int = 4_000_000
    task_words: int = 4_000_000
    table_words: int = 500_000

    def ranges(self, total_words: int, ngram_length: int) -> list[NgramPartition]:
        """Return the hash ranges, doubling their number per extra word as longer n-grams repeat and compress less."""
        num_ranges = max(
            min(total_words // self.min_words, self.most, 1 << ngram_length - 1), 1
        )
        return [
            NgramPartition(ngram_length, index, num_ranges)
            for index in range(num_ranges)
        ]


def compute_backoff_scores(
    documents: DataFrame,
    order: int = 3,
    factor: float = 0.4,
    counted: str = "true",
    turns: PassConfig = PassConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_backoffs` (words that backed off), `log10_score` and `perplexity` for each row.

    The model is trained on the rows matching the SQL condition `counted`, such as a trusted source, with A-Z
    lowercased. N-gram and context counts exclude the occurrence being scored (leave-one-out); otherwise every text
    would predict itself. A word with no known context scores (other occurrences + 1) / (other words + 1). The first
    words of a text use the available context with no backoff penalty.

    A text with no words has a score of 0 and a null perplexity. Duplicate rows are counted separately, so they
    predict each other. IDs do not affect the scores and may be null.
    """
    if order < 1 or not 0 < factor <= 1:
        raise ValueError(
            "The order must be at least 1, and the factor above 0 and at most 1"
        )
    session = clone_session(documents.sparkSession, SESSION_SETTINGS | _SPARK_SETTINGS)
    # Parquet dictionary encoding is wasted work on these high-cardinality columns.
    for column in ("text", "key", "row_id", "log10_score"):
        session.conf.set(f"parquet.enable.dictionary#{column}", "false")
    df = bind_to_session(
        session,
        documents.selectExpr(
            DOC_ID_EXPR, TEXT_BYTES_EXPR, f"IF({counted}, 1, 0) AS own"
        ),
    )
    hashed = df.mapInArrow(
        _hash_words, "doc_id BIGINT, own INT, n_words BIGINT, text BINARY"
    )
    texts = staged(hashed.selectExpr("*", "monotonically_increasing_id() AS row_id"))
    totals = texts.selectExpr("sum(n_words)", "sum(own * n_words)", "min(own)").first()
    total_words, training_words, min_self_count = (total or 0 for total in totals)

    model = _BackoffModel(order, math.log10(factor), training_words, min_self_count)
    partial_sums = []
    lower_order = None
    for length in range(1, order + 1):
        count_tables = []
        for partition in turns.ranges(total_words, length):
            num_ngrams = total_words // partition.ranges
            num_tasks = compute_task_count(session, num_ngrams, turns.task_words)
            session.conf.set(
                "spark.sql.shuffle.partitions",
                compute_task_count(session, num_ngrams, turns.table_words),
            )
            counts = staged(
                model.count_table(
                    partition.counts(texts, num_tasks, min_uses=2),
                    partition,
                    lower_order,
                )
            )
            count_tables.append(
                counts.selectExpr(
                    "*", "count + 1 AS hits" if length == 1 else "count AS hits"
                )
            )
            # Only unigrams repeat within a document often enough to be worth pre-aggregating.
            occurrences = partition.joined(
                texts,
                model.gains(count_tables[-1], length),
                num_ngrams,
                num_tasks,
                merged=length == 1,
            )
            partial_sums.append(staged(model.sums(occurrences, length)))
        lower_order = union_all(count_tables)

    agg_exprs = {
        "doc_id": "max(doc_id)",
        **{name: f"sum({name})" for name in ("n_words", "n_backoffs", "log10_score")},
    }
    score_terms = bind_to_session(
        documents.sparkSession, union_all([model.as_unknown(texts), *partial_sums])
    )
    scores = score_terms.groupBy("row_id").agg(*aliased_columns(**agg_exprs))
    return scores.selectExpr(
        *agg_exprs, "pow(10, -try_divide(log10_score, n_words)) AS perplexity"
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each text as packed 64-bit word hashes, which are cheap to reread on every pass."""
    for batch in iter_bounded_slices(batches):
        offsets, hashes = batch_word_hashes(
            pc.ascii_lower(batch["text"].cast(pa.binary()).view(pa.string()))
        )
        hashed_columns = {
            "n_words": np.diff(offsets),
            "text": as_bytes(offsets, hashes),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "own": batch["own"], **hashed_columns}
        )


@dataclass(frozen=True)
class _BackoffModel:
    order: int
    log_factor: float
    counted_words: int
    least_own: int

    def as_unknown(self, texts: DataFrame) -> DataFrame:
        """Compute each text's baseline score, treating every word as unknown."""
        prefix_len = f"least(n_words, {self.order - 1})"
        backoff_steps = f"{prefix_len} * ({prefix_len} - 1) DIV 2 + (n_words - {prefix_len}) * {self.order - 1}"
        score = f"({backoff_steps}) * {literal(self.log_factor)} - n_words * log10({self.counted_words + 1}L - own)"
        columns = aliased_columns(
            n_backoffs="greatest(n_words - 1, 0)" if self.order > 1 else "0L",
            log10_score=score,
        )
        return texts.select("row_id", "doc_id", "n_words", *columns).fillna(
            0.0, "log10_score"
        )

    def count_table(
        self,
        ngram_counts: DataFrame,
        partition: NgramPartition,
        lower_order: DataFrame | None,
    ) -> DataFrame:
        """Return each `key` with its `count`, `uses`, context count (`tries`), and its suffix's `hits` and `tries`."""
        if lower_order is None:
            unigram_columns = aliased_columns(
                key=partition.key, tries=f"{self.counted_words + 1}L"
            )
            return ngram_counts.select("count", "uses", *unigram_columns)
        contexts = lower_order.selectExpr("key AS context", "count AS tries").filter(
            partition.holds_context
        )
        suffixes = lower_order.selectExpr(
            "key AS suffix", "hits AS suffix_hits", "tries AS suffix_tries"
        )
        return _hash_join(
            _hash_join(ngram_counts, contexts, "context"), suffixes, "suffix"
        ).selectExpr(f"{partition.key} AS key", "* EXCEPT (context, suffix)")

    def gains(self, counts: DataFrame, length: int) -> DataFrame:
        """Compute each n-gram's log-score gain for training and non-training texts; null if it occurs nowhere else."""

        def gain_expr(self_count: int) -> str:
            ratio = f"(hits - {self_count}) / (tries - {self_count}) / ((suffix_hits - {self_count}) / (suffix_tries - {self_count}))"
            gain = (
                f"log10({ratio}) - {literal(self.log_factor)}"
                if length > 1
                else f"log10(hits - {self_count})"
            )
            return (
                f"IF(count > {self_count}, {gain}, NULL)"
                if self_count >= self.least_own
                else "DOUBLE(NULL)"
            )

        return counts.select(
            "key",
            "uses",
            *aliased_columns(counted_gain=gain_expr(1), other_gain=gain_expr(0)),
        )

    def sums(self, occurrences: DataFrame, length: int) -> DataFrame:
        """Aggregate, per text, the score gains and backoff reductions from n-grams that also occur elsewhere."""
        has_full_context = (
            "false" if length == 1 else "true" if length == self.order else "is_first"
        )
        score = "sum(gain * times)" if length == 1 else "sum(gain)"
        return (
            occurrences.selectExpr("*", "IF(own, counted_gain, other_gain) AS gain")
            .filter("gain IS NOT NULL")
            .groupBy("row_id")
            .agg(
                *aliased_columns(
                    n_backoffs=f"-count_if({has_full_context})", log10_score=score
                )
            )
        )


def _hash_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Use a shuffle hash join to avoid sorting, since the lookup keys are unique and each partition fits in a task.

    Neither input is already partitioned by the join key, so adaptive query execution can split skewed partitions.
    """
    return df.join(lookup_df.hint("shuffle_hash"), join_key)
