"""Naive Bayes SVM (Wang and Manning, "Baselines and bigrams", 2012) on hashed binary n-gram features.

Each feature is scaled by its log-count ratio between the two classes, each example is L2-normalised, and a linear
model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from paywarden.llm.text import distinct, run_starts, rolling_hashes, word_hashes

# Word shapes map uppercase to "A", digits to "0", and lowercase and non-ASCII bytes to "a". Punctuation is preserved.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_PLAIN_SHAPE = np.uint64(1)
_REPEATED_SHAPE = np.uint64(2)


@dataclass(frozen=True)
class SvmConfig:
    """Features are hashed to `feature_bits` bits and ignored if they occur in fewer than `min_examples` examples."""

    feature_bits: int = 20
    min_examples: int = 3
    cost: float = 1.0
    tolerance: float = 0.01
    max_epochs: int = 50
    seed: int = 42


def extract_features(text: bytes, feature_bits: int) -> np.ndarray:
    """Return the distinct hashes of a text's word unigrams and bigrams and its word shape n-grams up to trigrams.

    Shape features generalise to unseen words. A word that repeats the previous word gets a separate shape hash.
    """
    words = word_hashes(text.lower())
    char_classes = np.frombuffer(text.translate(_WORD_SHAPE_TABLE), np.uint8)
    shapes = word_hashes(char_classes[run_starts(char_classes)].tobytes())
    shapes += np.where(run_starts(words), _PLAIN_SHAPE, _REPEATED_SHAPE)
    ngrams = np.concatenate(
        [
            words,
            rolling_hashes(words, 2),
            shapes,
            *(rolling_hashes(shapes, n) for n in (2, 3)),
        ]
    )
    return distinct((ngrams & np.uint64((1 << feature_bits) - 1)).astype(np.int32))


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier with a log-count ratio and a weight for each feature."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, examples: Sequence[np.ndarray], labels: np.ndarray, config: SvmConfig
    ) -> "LinearModel":
        """Fit a model to 0/1 labels. Each example is an array of distinct feature indices."""
        ratios = log_count_ratios(examples, labels, config)
        active_features = [features[ratios[features] != 0] for features in examples]
        feature_values = [
            _l2_normalize(ratios[features]) for features in active_features
        ]
        signs = (2 * labels - 1).tolist()
        duals = [0.0] * len(examples)
        weights = np.zeros(len(ratios))
        bias = 0.0
        rng = np.random.default_rng(config.seed)
        for _ in range(config.max_epochs):
            max_step = 0.0
            for index in rng.permutation(len(examples)).tolist():
                features, values, sign = (
                    active_features[index],
                    feature_values[index],
                    signs[index],
                )
                # The bias is treated as the weight of an extra feature with constant value 1.
                gradient = sign * (weights.take(features) @ values + bias) - 1
                dual = min(
                    max(duals[index] - gradient / (1 + bool(len(features))), 0),
                    config.cost,
                )
                if step := dual - duals[index]:
                    duals[index], max_step = dual, max(max_step, abs(step))
                    weights[features] += step * sign * values
                    bias += step * sign
            if max_step < config.tolerance:
                break
        return cls(ratios, weights, bias)

    def margin(self, features: np.ndarray) -> float:
        """Return the decision function value. Positive values predict label 1."""
        return (
            self.weights.take(features) @ _l2_normalize(self.ratios.take(features))
            + self.bias
        )


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, config: SvmConfig
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    The two smoothing pseudocounts are split between the classes in proportion to their size. Add-one smoothing would
    bias every rare feature towards the minority class.
    """
    counts = np.zeros((2, 1 << config.feature_bits))
    for features, label in zip(examples, labels):
        counts[label, features] += 1
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / class_totals + 2 / class_totals.sum()
    return np.log(frequencies[1] / frequencies[0]) * (
        counts.sum(axis=0) >= config.min_examples
    )


def fit_sigmoid(
    margins: np.ndarray, labels: np.ndarray, iterations: int = 100
) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling (Platt, 1999) using damped Newton steps.

    If the fitted slope is not positive or a class is missing, return a slope of 0 and the smoothed prior log odds.
    """
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    prior_params = np.array([0, np.log((positives + 1) / (negatives + 1))])
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = prior_params.copy()
    for _ in range(iterations):
        probabilities = sigmoid(inputs @ params)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        params += step / max(np.abs(step).max(), 1)
    return tuple(
        (params if params[0] > 0 and positives and negatives else prior_params).tolist()
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.sqrt(values @ values) or 1)
