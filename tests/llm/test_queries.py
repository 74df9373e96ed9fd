"""Tests for query entry points on the sample tables, against reference SQL if available or else held-out labels."""

import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from paywarden.llm import queries
from paywarden.llm.statements import statement
from paywarden.llm.text import get_tokenizer_path
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

# Synthetic rows appended to the sample tables: empty content, a short benchmark item and near-duplicate embeddings.
ADDED_ROWS = {
    "benchmark": "SELECT unnest([-1, -2, -10]) AS item_id, unnest([NULL, '?!', 'Of, THE']) AS text",
    "documents": "SELECT unnest([-1, -2]) AS doc_id, unnest([NULL, '']) AS text",
    "embeddings": """
        SELECT 1000 * step + vec_id AS vec_id, label, [x + step / 100 FOR x IN embedding]::FLOAT[] AS embedding
        FROM given, range(1, 6) steps(step) WHERE vec_id < 20
        UNION ALL SELECT -1, 0, NULL""",
}


@pytest.fixture(scope="module")
def extended(data_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    connection = duckdb.connect()
    for name, added_rows_sql in ADDED_ROWS.items():
        source_cte = f"WITH given AS (FROM '{data_folder}/{name}.parquet')"
        connection.sql(
            f"CREATE TABLE {name} AS {source_cte} FROM given UNION ALL BY NAME ({added_rows_sql})"
        )
        connection.table(name).write_parquet(f"{folder}/{name}.parquet")
    return str(folder), connection


def join_with_table(result_df, folder: str, table_name: str) -> pd.DataFrame:
    return result_df.toPandas().merge(
        pd.read_parquet(f"{folder}/{table_name}.parquet"), on="doc_id"
    )


def compute_hash_buckets(doc_ids, num_buckets: int) -> np.ndarray:
    return np.array([zlib.crc32(b"%d" % doc_id) % num_buckets for doc_id in doc_ids])


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.exact_duplicate_documents,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.repeated_passages,
        queries.source_mixture,
        queries.trigram_scores,
    ],
)
def test_query_matches_reference_sql(spark, extended, query):
    folder, connection = extended
    assert_matches_sql(query(spark, folder), connection, statement(query.__name__))


@pytest.mark.parametrize(
    "query",
    [
        queries.document_licenses,
        queries.exact_duplicate_documents,
        queries.source_mixture,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, data_folder, query):
    plan = query(spark, data_folder)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_piece_checksums_match_token_ids(spark, data_folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TRAINING_TOKENIZER))
    expected = []
    for row in pd.read_parquet(f"{data_folder}/documents.parquet").itertuples():
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (row.doc_id, start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    pieces_df = queries.packed_pieces(spark, data_folder)
    assert_same_rows(
        collect_rows(pieces_df.select("doc_id", "start", "ids_crc32")), expected
    )


def test_license_is_detected_iff_text_contains_notice(spark, data_folder):
    licenses = join_with_table(
        queries.document_licenses(spark, data_folder), data_folder, "documents"
    )
    assert licenses.license.notna().any()
    assert list(licenses.license.notna()) == list(
        licenses.text.str.contains("Licens|All rights reserved")
    )


def test_language_accuracy_on_held_out_documents(spark, data_folder):
    predictions = join_with_table(
        queries.document_languages(spark, data_folder), data_folder, "documents"
    )
    assert list(predictions.held_out) == list(
        compute_hash_buckets(predictions.doc_id, 5) == 0
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.95


def test_quality_recall_per_class_on_held_out_documents(spark, data_folder):
    folder = data_folder.replace("sf0.001", "sf0.01")
    predictions = join_with_table(
        queries.document_quality(spark, folder), folder, "labels"
    )
    assert list(predictions.held_out) == list(
        compute_hash_buckets(predictions.doc_id, 4) == 2
    )
    held_out = predictions[predictions.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
