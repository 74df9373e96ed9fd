"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pyarrow.compute as pc

from paywarden.llm.batching import small_batches
from tests.llm.corpora import make_documents_df


def collect_batch_sizes(docs_df) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"]), min_count=0).as_py()]}
            )

    return [
        row.size for row in docs_df.mapInArrow(measure_batches, "size BIGINT").collect()
    ]


def test_batch_size_limit_is_temporary_and_does_not_split_texts(spark):
    docs_df = make_documents_df(
        spark, list(enumerate(["x" * 1_000] * 100 + [None, "y" * 50_000]))
    ).coalesce(1)
    with small_batches(spark, max_bytes=10_000):
        *bounded_sizes, last_size = collect_batch_sizes(docs_df)
    assert max(bounded_sizes) <= 11_000 and last_size >= 50_000
    assert collect_batch_sizes(docs_df) == [sum(bounded_sizes) + last_size] == [150_000]
