"""Unsupervised detection of a small subpopulation with high values, using a Gaussian mixture model."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rint, tanh

BIN_WIDTH = 0.05
"""The logarithm of a 64-bit count is below 44, so there are fewer than 900 bins regardless of row count."""

_ITERATIONS = 100
# This pseudo-count keeps the fit well-defined when the upper component is empty.
_PRIOR = 0.1


def fit_upper_component(df: DataFrame, log_count_col: str, min_ratio: float) -> Column:
    """Fit a mixture of two equal-variance Gaussians to `log_count_col` and return the upper one's posterior probability.

    Spark aggregates the rows into a histogram, and the mixture is fitted to it by expectation-maximization. The
    means are kept at least `log(min_ratio)` apart so that a unimodal distribution isn't split in half.
    """
    histogram = (
        df.groupBy(rint(col(log_count_col) / BIN_WIDTH) * BIN_WIDTH).count().collect()
    )
    if not histogram:
        return lit(0.0)
    bins, counts = np.array(sorted(histogram)).T
    min_gap = np.log(min_ratio)
    upper_counts = counts * (bins > np.average(bins, weights=counts) + min_gap)
    for _ in range(_ITERATIONS):
        lower_counts = counts - upper_counts
        lower_mean = np.average(bins, weights=lower_counts)
        upper_mean = max(
            upper_counts @ bins / (upper_counts.sum() + _PRIOR), lower_mean + min_gap
        )
        variance = (
            lower_counts @ (bins - lower_mean) ** 2
            + upper_counts @ (bins - upper_mean) ** 2
        ) / counts.sum() + BIN_WIDTH**2
        slope = (upper_mean - lower_mean) / variance
        boundary = (upper_mean + lower_mean) / 2 + np.log(
            lower_counts.sum() / (upper_counts.sum() + _PRIOR)
        ) / slope
        upper_counts = counts * (1 + np.tanh((bins - boundary) * slope / 2)) / 2
    return (1 + tanh((col(log_count_col) - float(boundary)) * float(slope) / 2)) / 2
