"""Tests for sequence packing: the sum-of-squares heuristic and a lossless token round trip."""

import math
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paywarden.llm import tokenizing
from paywarden.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    pack_shard,
    pack_sum_of_squares,
)
from paywarden.llm.queries import TRAINING_TOKENIZER
from paywarden.llm.text import get_tokenizer_path
from paywarden.llm.tokenizing import ID_TYPE, TextEncoder
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

ROWS = [
    *((seed, generate_text(seed, seed % 90)) for seed in range(300)),
    (300, "a " * 127),
    (301, "a " * 128),
    *EDGE_CASE_ROWS,
]


def encode_token_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


def sum_squared_gap_counts(gaps: list[int]) -> int:
    return sum(count**2 for gap, count in Counter(gaps).items() if gap)


def test_each_placement_minimizes_sum_of_squared_gap_counts():
    lengths = random.Random(0).choices(range(1, 31), k=400)
    gaps = []
    for length, sequence, offset in zip(lengths, *pack_sum_of_squares(lengths, 30)):
        costs = {
            i: (sum_squared_gap_counts([*gaps[:i], gap - length, *gaps[i + 1 :]]), gap)
            for i, gap in enumerate(gaps)
            if gap >= length
        }
        if costs:
            assert costs[sequence] == min(costs.values())
        else:
            assert sequence == len(gaps)
            gaps.append(30)
        assert offset == 30 - gaps[sequence]
        gaps[sequence] -= length


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [
            *" \t\n\x0b\x1c\x85\xa0.,!'1Σİ́",
            "'s",
            "The",
            "re",
            "<|endoftext|>",
            "<|ENDOFTEXT|>",
        ]
    )
    fragments |= st.text() | st.text(st.characters(max_codepoint=255))
    assert encoder.by_word == (name == TRAINING_TOKENIZER)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.lists(fragments).map("".join), max_size=4))
    def assert_encodings_match(texts):
        assert encoder.encode(pa.array(texts, pa.string())) == [
            encode_token_bytes(tokenizer, text) for text in texts
        ]

    assert_encodings_match()


@pytest.mark.parametrize("pieces_per_shard", [50_000, 1_000])
def test_packing_is_lossless_and_near_optimal(spark, pieces_per_shard):
    path = get_tokenizer_path(TRAINING_TOKENIZER)
    capacity = 128
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in ROWS:
        ids = np.frombuffer(
            encode_token_bytes(tokenizer, text or "") + bytes(4), ID_TYPE
        )
        for piece, piece_tokens in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            expected.append(
                (
                    doc_id,
                    piece,
                    piece * capacity,
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )

    pieces_df = tokenize_and_split(
        make_documents_df(spark, ROWS), path, capacity
    ).selectExpr("*", "'x' AS offset", "'x' AS row_id")
    packed_df = pack_pieces(pieces_df, capacity, pieces_per_shard)
    assert_same_rows(
        collect_rows(packed_df.select("doc_id", "piece", "start", "length", "ids")),
        expected,
    )

    sequences = assemble_sequences(packed_df).collect()
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, (start, end) in zip(row.doc_ids, pairwise([*row.offsets, capacity]))
    ]
    assert_same_rows(unpacked, [(piece[0], piece[-1]) for piece in expected])
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / capacity)
    assert len(sequences) <= min_sequences + 4 * math.ceil(
        len(expected) / pieces_per_shard
    )


def test_duplicate_documents_do_not_skew_shards(spark):
    packed_df = pack_pieces(
        spark.range(4_000).selectExpr("7 AS doc_id", "0 AS piece", "32 AS length"),
        128,
        pieces_per_shard=500,
    )
    shard_sizes = [
        size
        for _, size in packed_df.selectExpr("sequence_id % 8 AS shard")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 600
    assert packed_df.select("sequence_id", "offset").distinct().count() == 4_000


def test_pack_shard_is_independent_of_row_order():
    row_ids = np.arange(300)
    pieces = pa.table(
        {
            "row_id": row_ids,
            "length": 1 + row_ids % 7 * 9,
            "ticket": row_ids % 7,
            "shard": row_ids * 0,
        }
    )
    shuffled = pieces.take(np.random.default_rng(0).permutation(row_ids))
    assert pack_shard(shuffled, 128, 1).sort_by("row_id") == pack_shard(
        pieces, 128, 1
    ).sort_by("row_id")
