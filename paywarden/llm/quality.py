"""A naive Bayes SVM (NBSVM) quality classifier, trained on a bounded sample and applied to each document's full text.

The sample is split into cross-validation folds. One task per fold trains with that fold held out, producing
out-of-fold margins for score calibration, and one more task trains the final model on the full sample. Only the
final model and the labelled margins are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.functions.expressions import aliased_columns
from paywarden.llm.batching import release_memory, with_memory_release
from paywarden.llm.nbsvm import (
    LinearModel,
    SvmConfig,
    extract_features,
    fit_sigmoid,
    sigmoid,
)
from paywarden.llm.text import DOC_ID_EXPR, TEXT_BYTES_EXPR, to_list_array, iter_values
from paywarden.operators.lineage import staged

DEFAULT_THRESHOLD = 0.7

_FIT_SCHEMA = "left_out INT, margins ARRAY<DOUBLE>, labels ARRAY<INT>, ratios BINARY, weights BINARY, bias DOUBLE"


@dataclass(frozen=True)
class QualityConfig:
    """Training settings. Labelled texts are randomly sampled, untruncated, until `max_examples` or `max_bytes` is hit."""

    max_examples: int = 10_000
    max_bytes: int = 64 << 20
    folds: int = 3
    svm: SvmConfig = SvmConfig()


@dataclass(frozen=True)
class QualityModel:
    """A linear model with the Platt scaling parameters that map its margins to log odds."""

    linear: LinearModel
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each UTF-8 text."""
        feature_bits = len(self.linear.ratios).bit_length() - 1
        margins = [
            self.linear.margin(extract_features(text, feature_bits))
            for text in iter_values(texts)
        ]
        return pa.array(sigmoid(self.slope * np.array(margins) + self.intercept))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig()
) -> QualityModel:
    """Train a classifier on the binary `quality` column of `labels`, joined to `documents` on `doc_id`.

    Null, non-binary and conflicting labels are ignored, as are null ids. Rows with the same id are deduplicated to the
    lexicographically greatest text. Unless both classes are present, the model gives every text the same score, which
    is 0.5 if there are no examples at all.
    """

    def fit_fold(examples: pa.Table) -> pa.Table:
        return _fit_fold(examples, config)

    results = (
        staged(_sample_training_examples(documents, labels, config))
        .withColumn("left_out", F.explode(F.sequence(F.lit(0), F.lit(config.folds))))
        .repartitionById(config.folds + 1, "left_out")
        .groupBy("left_out")
        .applyInArrow(fit_fold, _FIT_SCHEMA)
        .collect()
    )
    if not results:
        return QualityModel(LinearModel(np.zeros(1), np.zeros(1), 0.0), 0.0, 0.0)
    *folds, final_fit = sorted(results)
    margins, true_labels = (
        np.concatenate([fold[name] for fold in folds]) for name in ("margins", "labels")
    )
    linear = LinearModel(
        np.frombuffer(final_fit.ratios),
        np.frombuffer(final_fit.weights),
        final_fit.bias,
    )
    return QualityModel(linear, *fit_sigmoid(margins, true_labels))


def classify_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` (probability of label 1) and `predicted` (1 if `score >= threshold`) for each row.

    An empty text scores the same as a text with no known n-grams. Ids do not affect scores and may be null or duplicated.
    """
    scored = documents.select(F.expr(DOC_ID_EXPR), _score_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least `threshold`, preserving all columns."""
    return documents.filter(_score_column(model) >= threshold)


def _score_column(model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def score_quality(texts: pa.Array) -> pa.Array:
        release_memory()
        return model.scores(texts)

    return score_quality(F.coalesce("text", F.lit("")).cast("binary"))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, config: QualityConfig
) -> DataFrame:
    """Sample training examples as `ticket` (a random sort key), `label` and `features`.

    The sample is chosen by shuffling ids rather than texts, and only the sampled ids are broadcast.
    """
    texts = documents.selectExpr(DOC_ID_EXPR, TEXT_BYTES_EXPR)
    consistent_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(F.expr(DOC_ID_EXPR))
        .agg(*aliased_columns(label="INT(min(quality))", highest="max(quality)"))
        .filter("label = highest")
    )
    sampled_ids = (
        texts.groupBy("doc_id")
        .agg(*aliased_columns(size="max(length(text))"))
        .join(consistent_labels, "doc_id")
        .withColumn("ticket", F.xxhash64(F.lit(config.svm.seed), "doc_id"))
        .orderBy("ticket")
        .limit(config.max_examples)
        .withColumn(
            "bytes_before", F.sum("size").over(Window.orderBy("ticket")) - F.col("size")
        )
        .filter(F.col("bytes_before") < config.max_bytes)
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [
                extract_features(text, config.svm.feature_bits)
                for text in iter_values(batch["text"])
            ]
            yield batch.drop_columns(["text"]).append_column(
                "features", to_list_array(features, np.int32)
            )

    sample = (
        texts.join(F.broadcast(staged(sampled_ids)), "doc_id")
        .groupBy("ticket", "label")
        .agg(*aliased_columns(text="max(text)"))
    )
    return sample.mapInArrow(
        with_memory_release(featurize), "ticket BIGINT, label INT, features ARRAY<INT>"
    )


def _fit_fold(examples: pa.Table, config: QualityConfig) -> pa.Table:
    """Fit a model and return the held-out fold's margins, or the model parameters if no fold is held out."""
    order = np.argsort(examples["ticket"])
    holdout_fold = examples["left_out"][0].as_py()
    features = [examples["features"][row].values.to_numpy() for row in order.tolist()]
    labels = examples["label"].to_numpy()[order]
    is_holdout = np.arange(len(order)) % config.folds == holdout_fold
    model = LinearModel.fit(
        [features[row] for row in np.flatnonzero(~is_holdout)],
        labels[~is_holdout],
        config.svm,
    )
    margins = np.array(
        [model.margin(features[row]) for row in np.flatnonzero(is_holdout)]
    )
    is_final_fit = holdout_fold == config.folds
    return pa.table(
        {
            "left_out": examples["left_out"][:1],
            "margins": to_list_array([margins], np.float64),
            "labels": to_list_array([labels[is_holdout]], np.int32),
            "ratios": [model.ratios.tobytes() if is_final_fit else b""],
            "weights": [model.weights.tobytes() if is_final_fit else b""],
            "bias": [float(model.bias)],
        }
    )
