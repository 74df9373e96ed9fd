"""Reference isolation forest implementation for validating anomaly scores."""

import numpy as np


def reference_isolation_scores(
    features: np.ndarray, num_trees: int = 300, sample_size: int = 256
) -> np.ndarray:
    """Fit an isolation forest on the feature vectors and return the anomaly score of each."""
    rng = np.random.default_rng(2024)
    total_path_lengths = np.zeros(len(features))

    def average_path_length(size: int) -> float:
        return 2 * sum(1 / i for i in range(1, size)) - 2 * (size - 1) / size

    def accumulate_path_lengths(
        sample: np.ndarray, row_indices: np.ndarray, depth: int
    ) -> None:
        splittable_columns = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= np.log2(sample_size) or not len(splittable_columns):
            total_path_lengths[row_indices] += depth + average_path_length(len(sample))
            return
        column = rng.choice(splittable_columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        for compare in (np.less_equal, np.greater):
            accumulate_path_lengths(
                sample[compare(sample[:, column], threshold)],
                row_indices[compare(features[row_indices, column], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        accumulate_path_lengths(
            rng.choice(features, sample_size, replace=False),
            np.arange(len(features)),
            0,
        )
    return 2 ** (-total_path_lengths / num_trees / average_path_length(sample_size))
