"""Tests that building the sorted text index shuffles its n-grams only once."""

from paywarden.operators.text_index import TextIndex
from tests.plans import count_shuffled_rows


def test_postings_are_merged_and_sorted_with_a_single_shuffle(spark):
    df = spark.range(640).selectExpr("id", "concat('Case ', id * 7919) AS title")
    postings_df = TextIndex(["title"], "id").postings(df).orderBy("gram", "block")
    expected = {}
    for row_id in range(640):
        for token in ("case", str(row_id * 7919), " "):
            for key in {(token[start:], row_id // 64) for start in range(len(token))}:
                expected[key] = expected.get(key, 0) | 1 << row_id % 64
    assert count_shuffled_rows(postings_df) < 2 * len(expected)
    assert [
        ((gram, block), bitmap % 2**64) for gram, block, bitmap in postings_df.collect()
    ] == sorted(expected.items())
