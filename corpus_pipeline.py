"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the full output of the previous stage, and the input directory. Every stage except
the last preserves the input columns, regardless of their names. Empty input produces empty output, and all stages
treat null text as an empty string.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from paywarden.llm.batching import small_batches
from paywarden.llm.exact_dedup import drop_exact_duplicates
from paywarden.llm.mixing import mix_sources
from paywarden.llm.near_dedup import drop_near_duplicates
from paywarden.llm.packing import tokenize_and_split, pack_pieces
from paywarden.llm.quality import drop_low_quality, fit_quality_model
from paywarden.llm.queries import TRAINING_TOKENIZER, read_table
from paywarden.llm.text import get_tokenizer_path
from paywarden.operators.lineage import staged
from paywarden.operators.sizing import repartition_small_scan

logger = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table.

    Duplicate rows get the same prediction. If the labels provide no signal, log a warning and keep all documents.
    """
    with small_batches(spark):
        model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    if not model.slope:
        logger.warning(
            "The labels in %s do not tell good texts from poor ones, so every document is kept",
            sf_dir,
        )
        return docs
    return drop_low_quality(repartition_small_scan(docs), model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (80% similarity on five-word shingles), keeping the smallest ID in each cluster.

    Documents with no ID or no words are always kept.
    """
    with small_batches(spark):
        return drop_near_duplicates(repartition_small_scan(docs))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, including duplicates, and pack the chunks into 2,048-token sequences.

    Returns the token IDs and position of each chunk.
    """
    chunks = tokenize_and_split(
        repartition_small_scan(docs), get_tokenizer_path(TRAINING_TOKENIZER)
    )
    with small_batches(spark):
        return pack_pieces(chunks).selectExpr("*", "crc32(ids) AS ids_crc32")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
