"""Query entry points. Each applies one operator to a full table in a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.llm.backoff import compute_backoff_scores
from paywarden.llm.decontamination import decontaminate
from paywarden.llm.embedding_dedup import find_near_duplicate_vectors
from paywarden.llm.exact_dedup import find_exact_duplicates
from paywarden.llm.language import fit_language_model, identify_languages, read_pieces
from paywarden.llm.licenses import scan_licenses
from paywarden.llm.mixing import build_mixture
from paywarden.llm.near_dedup import SimilarityConfig, find_near_duplicates
from paywarden.llm.packing import tokenize_and_split, pack_pieces
from paywarden.llm.quality import classify_quality, fit_quality_model
from paywarden.llm.substring_dedup import remove_repeated_passages
from paywarden.llm.text import get_tokenizer_path
from paywarden.operators.sizing import repartition_small_scan

TRAINING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, repartitioning small inputs so that even a single file uses all cores."""
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(TRAINING_TOKENIZER)
    )
    return pack_pieces(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a similarity threshold of 0.8 on word bigrams."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in an earlier document and return word counts and the remaining text's digest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity under a trigram model of the whole corpus."""
    return compute_backoff_scores(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses whose text, header or notice appears in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster within its label, using a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, folds=5)
    model = fit_language_model(
        documents.filter(~is_held_out),
        read_pieces(get_tokenizer_path(LANGUAGE_VOCABULARY)),
    )
    return identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch with each source weighted by the square root of its size."""
    mixture = build_mixture(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    return mixture.selectExpr("document.*", "* EXCEPT (document)")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text. The largest ID in each group is the one to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 25% of the labels from training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, folds=4)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return classify_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item IDs."""
    cleaned = decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
