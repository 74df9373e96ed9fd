"""Exact deduplication in two passes, with built-in functions alone.

The first pass builds a Bloom filter of the text digests that may occur twice. In the second, only the rows that
hit the filter are shuffled and grouped by their SHA-256 digest; all others are unique and pass straight through.

Texts are equal when they are identical, and null equals empty. Of equal texts the largest `doc_id` stays; a null
id ranks below all others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.expressions import aliased_columns
from paywarden.llm.bloom import MAX_WORDS, BloomFilter
from paywarden.llm.text import DOC_ID_EXPR
from paywarden.operators.joins import lookup_join
from paywarden.operators.lineage import staged

_DIGEST = "unhex(sha2(coalesce(text, ''), 256))"


def find_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Per row: `doc_id`, the `keep_id` and `group_size` of its text, whether it is `kept`, and `text_sha256`.

    Repeated rows each count towards the group and get the same answer. The texts are read once.
    """
    digests = staged(documents.selectExpr(DOC_ID_EXPR, f"{_DIGEST} AS digest"))
    repeated = BloomFilter.of(digests, "digest", seen=2, max_words=max_filter_words)
    suspects, unique = repeated.split(digests, "digest")
    groups = suspects.groupBy("digest").agg(
        *aliased_columns(keep_id="max(doc_id)", group_size="count(*)")
    )
    alone = unique.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    return (
        lookup_join(suspects, groups, "digest")
        .unionByName(alone)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            *aliased_columns(
                kept="doc_id <=> keep_id", text_sha256="lower(hex(digest))"
            ),
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """One row per text, with all its columns. Of rows that tie in text and id, one stays."""
    # The generator keeps the optimizer from computing the digest again for every bit of the probe.
    rows = documents.selectExpr(
        "struct(*) AS document", f"explode(array({_DIGEST})) AS digest"
    )
    repeated = BloomFilter.of(
        staged(rows.select("digest")), "digest", seen=2, max_words=max_filter_words
    )
    suspects, unique = repeated.split(rows, "digest")
    winners = suspects.groupBy("digest").agg(
        F.expr("max_by(document, struct(document.doc_id)) AS document")
    )
    return unique.unionByName(winners).select("document.*")
