"""Tests for the corpus pipeline: the rows each stage retains, and that the final stage packs all of them."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from paywarden.llm.queries import exact_duplicate_documents
from paywarden.operators.frames import create_small_df
from paywarden.operators.lineage import staged
from paywarden.operators.sizing import repartition_small_scan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
)

CLEAN_DOCS = [(seed, generate_text(seed, 200)) for seed in range(100, 160)]
# Synthetic low-quality documents, and duplicates of the clean ones.
LOW_QUALITY_DOCS = [
    (seed, generate_text(seed, 200).upper().replace(" ", "!! "))
    for seed in range(200, 230)
]
EXACT_DUPLICATES = [(seed - 100, text) for seed, text in CLEAN_DOCS[:5]]
NEAR_DUPLICATES = [
    (seed + 200, replace_random_words(text, seed, 2)) for seed, text in CLEAN_DOCS[:10]
]


def ids(*groups) -> set[int]:
    return {doc_id for rows in groups for doc_id, _ in rows}


def write_inputs(spark, folder, rows, labels) -> str:
    rows_with_source = [
        (*row, ("web", "web", "books", None)[i % 4]) for i, row in enumerate(rows)
    ]
    make_documents_df(spark, rows_with_source, "source STRING").write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_df(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_chained_stages_retain_expected_documents(spark, tmp_path):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[::2]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[::2]
    ]
    folder = write_inputs(
        spark,
        tmp_path,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + EXACT_DUPLICATES
        + NEAR_DUPLICATES
        + EDGE_CASE_ROWS,
        labels,
    )
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == results[0].dtypes
        results.append(staged(stage(spark, results[-1], folder)))

    def count_generated_ids(df) -> Counter:
        return Counter(
            row.doc_id
            for row in df.filter("doc_id BETWEEN 0 AND 999").select("doc_id").collect()
        )

    quality_filtered, exact_deduped, near_deduped, mixed = map(
        count_generated_ids, results[1:-1]
    )
    assert quality_filtered == Counter(
        ids(CLEAN_DOCS, EXACT_DUPLICATES, NEAR_DUPLICATES)
    )
    assert exact_deduped == Counter(ids(CLEAN_DOCS, NEAR_DUPLICATES))
    assert near_deduped == Counter(ids(CLEAN_DOCS))
    assert set(mixed) < ids(CLEAN_DOCS) and max(mixed.values()) > 1
    assert count_generated_ids(results[-1].filter("piece = 0")) == mixed


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    folder = write_inputs(spark, tmp_path, EDGE_CASE_ROWS, [])
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    exact_deduped, near_deduped, mixed, packed = (
        stage(spark, input_df, folder).collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert Counter(row.doc_id for row in exact_deduped) == Counter(
        ids(EDGE_CASE_ROWS) - {9_000, -5}
    )
    assert Counter(row.doc_id for row in near_deduped) == Counter(
        [*ids(EDGE_CASE_ROWS) - {9_004, 2**62}, None]
    )
    assert mixed and set(mixed) <= set(input_df.collect())
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )


def test_quality_filter_keeps_all_documents_when_labels_are_empty(
    spark, tmp_path, caplog
):
    folder = write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.keep_good_quality(
        spark, make_documents_df(spark, LOW_QUALITY_DOCS), folder
    ).count() == len(LOW_QUALITY_DOCS)
    assert "every document is kept" in caplog.text


def test_stages_handle_metadata_column_in_repartitioned_scan(spark, tmp_path):
    rows = [
        (
            seed,
            f"{generate_text(seed, 20)} {random.Random(seed).randbytes(6_000).hex()}",
            "web",
        )
        for seed in range(100)
    ]
    make_documents_df(spark, rows, "source STRING").coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_df(spark, [], "doc_id BIGINT, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert (
        "_metadata" in input_df.columns
        and repartition_small_scan(input_df) is not input_df
    )
    assert not any(
        stage(spark, input_df, str(tmp_path)).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
    assert exact_duplicate_documents(spark, str(tmp_path)).count() == len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_text_packs_only_eos_tokens(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, rows, [(1, 1)])
    )
    assert {
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)
    assert {(row.doc_id, row.length) for row in packed_df.collect()} <= {(2, 1)}
