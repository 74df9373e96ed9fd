"""Mixing sources to target weights by Poisson replication, with built-in functions alone.

A source's rate is the number of characters it should contribute over the number it has. Each of its documents is
repeated a Poisson number of times with that mean. The number comes from inverting the distribution at a hash of
the id, so neither retries nor partitioning change the mixture.

A null source is a source like any other. A text counts one character more than it has, for its end marker, so
empty texts have a size too. Rows that share an id, null included, share their draw and are each repeated.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.expressions import aliased_columns
from paywarden.operators.frames import with_pushdown_barrier, create_small_df
from paywarden.operators.joins import salted_lookup_joins
from paywarden.operators.lineage import staged

# Copies are numbered in runs of this length, so that no rate is too large for one array or one task.
COPIES_PER_RUN = 1024

# How many of the cumulative probabilities lie at or below `chance`. The terms are carried as logarithms, because
# exp(-rate) underflows for large rates. Less than 1e-20 of the distribution lies beyond the last term.
_POISSON_QUANTILE = """
    aggregate(
        sequence(1, INT(ceil((rate + 10 * sqrt(rate) + 20) / 32))),
        named_struct('k', 0L, 'log_term', -rate, 'below', exp(-rate)),
        (outer, run) -> IF(outer.below > chance, outer, aggregate(
            sequence(1, 32),
            outer,
            (at, step) -> IF(at.below > chance, at, named_struct(
                'k', at.k + 1,
                'log_term', at.log_term + ln(rate / (at.k + 1)),
                'below', at.below + exp(at.log_term + ln(rate / (at.k + 1))))))),
        at -> at.k)"""


@dataclass(frozen=True)
class MixtureTarget:
    """What the mixture should look like.

    `weights` gives each source's share of the characters, up to a common factor. Sources that it leaves out are
    dropped, and the weight of a source without documents goes to the others in proportion. Without `weights`, a
    source weighs its size to the power `exponent`: 1 changes nothing, 0 makes all sources equal. `epochs` is the
    size of the mixture relative to the input.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    epochs: float = 1.0
    seed: int = 42

    def __post_init__(self):
        if self.epochs <= 0 or any(
            weight < 0 for weight in (self.weights or {}).values()
        ):
            raise ValueError("Epochs must be positive and weights must not be negative")


def compute_sampling_rates(documents: DataFrame, target: MixtureTarget) -> DataFrame:
    """Per `source` with a positive weight: its `target_share` of the mixture and the repetition `rate` for it."""
    sizes = staged(
        documents.groupBy("source").agg(
            F.expr("sum(coalesce(length(text), 0) + 1L) AS size")
        )
    )
    if target.weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(target.exponent)))
    else:
        records = [(source, float(weight)) for source, weight in target.weights.items()]
        weights = create_small_df(
            documents.sparkSession, records, "name STRING, weight DOUBLE"
        )
        weighted = sizes.join(weights, F.expr("source <=> name"), "left")
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(total_weight)
    rate = share * F.lit(total_size) * target.epochs / F.col("size")
    return weighted.filter("weight > 0").select(
        "source", share.alias("target_share"), rate.alias("rate")
    )


def build_mixture(
    documents: DataFrame, target: MixtureTarget = MixtureTarget()
) -> DataFrame:
    """One row per copy, in the global order of a random `shuffle_key`.

    `document` holds the input row, `copy` counts from 0 up to its number of `copies`, and `target_share` and
    `rate` are those of its source.
    """
    # The input columns travel under numbers, since the optimizer cannot prune a struct through several generators.
    carried = {
        f"column_{number}": name for number, name in enumerate(documents.columns)
    }
    document = F.struct(
        *(F.col(column).alias(name) for column, name in carried.items())
    ).alias("document")
    rows = documents.select("*", "doc_id", "source").toDF(*carried, "doc_id", "source")
    rates = staged(compute_sampling_rates(documents, target))
    rated = salted_lookup_joins(
        rows, [(rates, "source")], "inner", null_is_key=True, keys_from=documents
    )
    drawn = with_pushdown_barrier(
        rated, "chance", f"{_hash52(target.seed, 'doc_id')} / {1 << 52}D"
    )
    runs = (
        with_pushdown_barrier(drawn, "copies", _POISSON_QUANTILE)
        .filter("copies > 0")
        .selectExpr("*", f"explode(sequence(0L, copies - 1, {COPIES_PER_RUN})) AS run")
    )
    if not rates.filter(f"rate > {COPIES_PER_RUN}").isEmpty():
        runs = runs.repartition(
            documents.sparkSession.sparkContext.defaultParallelism, "doc_id", "run"
        )
    return (
        runs.selectExpr(
            "*",
            f"explode(sequence(run, least(run + {COPIES_PER_RUN}, copies) - 1)) AS copy",
        )
        .select(
            "*", *aliased_columns(shuffle_key=_hash52(target.seed, "doc_id", "copy"))
        )
        .select(document, "target_share", "rate", "copies", "copy", "shuffle_key")
        .orderBy("shuffle_key")
    )


def mix_sources(
    documents: DataFrame, target: MixtureTarget = MixtureTarget()
) -> DataFrame:
    """The shuffled mixture with exactly the columns of the input. Copies keep their `doc_id`."""
    return build_mixture(documents, target).select("document.*")


def _hash52(seed: int, *values: str) -> str:
    """52 bits, which a double holds exactly, of a digest that any other tool can reproduce."""
    return f"BIGINT(conv(left(md5(concat_ws(':', '{seed:d}', {', '.join(values)})), 13), 16, 10))"
