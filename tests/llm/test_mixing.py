"""Test source mixing by Poisson resampling: source proportions, copy counts and output order."""

import math
from collections import Counter
from hashlib import md5
from itertools import accumulate, count

import pytest

from paywarden.llm.mixing import MixtureTarget, mix_sources, build_mixture
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

ROWS = [
    (doc_id, "x" * 9, "web" if doc_id % 10 else ("books", None, "spam")[doc_id % 3])
    for doc_id in range(6_000)
]


def poisson_draw(doc_id: int | None, rate: float) -> int:
    uniform_sample = (
        int(md5(b"42" if doc_id is None else b"42:%d" % doc_id).hexdigest()[:13], 16)
        / 2**52
    )
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > uniform_sample)


def test_mixture_matches_target_weights_and_is_shuffled_deterministically(spark):
    docs_df = make_documents_df(spark, ROWS, "source STRING")
    target = MixtureTarget({"web": 2, "books": 1, None: 1, "absent": 5}, epochs=2)
    mixed_rows = mix_sources(docs_df, target).select("doc_id", "source").collect()
    rates = {"web": 6_000 / 5_400, "books": 15, None: 15}
    expected = Counter(
        {
            doc_id: poisson_draw(doc_id, rates[source])
            for doc_id, _, source in ROWS
            if source in rates
        }
    )
    assert Counter(row.doc_id for row in mixed_rows) == expected
    for sample in (mixed_rows, mixed_rows[:2_000], mixed_rows[-2_000:]):
        proportions = {
            source: n_rows / len(sample)
            for source, n_rows in Counter(row.source for row in sample).items()
        }
        assert proportions == pytest.approx(
            {"web": 0.5, "books": 0.25, None: 0.25}, abs=0.03
        )
    assert (
        mix_sources(docs_df.repartition(5), target).select("doc_id", "source").collect()
        == mixed_rows
    )


def test_large_sampling_rate_does_not_underflow_or_get_capped(spark):
    copies_df = build_mixture(
        make_documents_df(spark, ROWS[:1], "source STRING"),
        MixtureTarget(epochs=10_000),
    )
    assert sorted(row.copy for row in copies_df.select("copy").collect()) == list(
        range(poisson_draw(0, 10_000))
    )


def test_replicates_edge_case_rows_unchanged_with_auto_broadcast_disabled(cluster_like):
    docs_df = make_documents_df(
        cluster_like, [(*row, None) for row in EDGE_CASE_ROWS], "source STRING"
    )
    mixed_df = mix_sources(docs_df, MixtureTarget(epochs=3))
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(
        row for row in EDGE_CASE_ROWS for _ in range(poisson_draw(row[0], 3))
    )
    assert Counter(map(tuple, mixed_df.select("doc_id", "text").collect())) == expected


@pytest.mark.parametrize(
    ("rows", "weights"), [([], None), (ROWS[:9], {"absent": 1}), (ROWS[:9], {"web": 0})]
)
def test_returns_no_rows_without_eligible_documents(spark, rows, weights):
    assert mix_sources(
        make_documents_df(spark, rows, "source STRING"), MixtureTarget(weights)
    ).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureTarget({"web": -1})
