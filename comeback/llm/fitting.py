"""Shared training utilities for corpus models: sampling, partition aggregation and optimisation."""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.llm.rows import materialize_for_join
from comeback.operators.joins import lookup_join


def sample_per_label(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts per ``label``, adding a one-based ``rank``.

    Sampling uses a hash of the text, so it is independent of row order and partitioning. Large
    labels are downsampled during the scan, so only a small multiple of ``limit`` texts is shuffled.
    """
    hashed_df = df.withColumn("draw", F.xxhash64("text"))
    counts_df = materialize_for_join(
        hashed_df.groupBy("label").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    downsampled_df = lookup_join(hashed_df, counts_df, "label", "inner").filter(
        F.col("draw") / 2.0**64 + 0.5 <= (1.5 * limit + 50) / F.col("texts")
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked_df = downsampled_df.dropDuplicates(["label", "draw"]).withColumn(
        "rank", rank
    )
    return ranked_df.filter(F.col("rank") <= limit).drop("draw", "texts")


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum one vector of length ``size`` per partition, collecting only the total to the driver."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = aggregate_partition(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"cell": indices, "value": vector[indices].astype(np.float64)}
        )

    partial_sums_df = df.mapInArrow(emit_nonzero_entries, "cell long, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS on a convex, non-negative ``objective`` that returns its value and gradient.

    Stops when a step's relative improvement falls below ``tolerance``.
    """
    point, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=6)
    while True:
        direction, alphas = -gradient, []
        for step, gradient_delta, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * gradient_delta
        if history:
            _, gradient_delta, curvature = history[-1]
            direction *= curvature / (gradient_delta @ gradient_delta)
        else:
            direction /= max(np.abs(gradient).max(), 1.0)
        for step, gradient_delta, curvature in history:
            direction += (alphas.pop() - gradient_delta @ direction / curvature) * step

        new_value, new_gradient = objective(point + direction)
        while new_value > value + 1e-4 * (gradient @ direction):
            direction /= 2
            new_value, new_gradient = objective(point + direction)
        if not value - new_value > tolerance * max(value, 1.0):
            return point + direction
        gradient_delta = new_gradient - gradient
        if (curvature := direction @ gradient_delta) > 0:
            history.append((direction, gradient_delta, curvature))
        point = point + direction
        value = new_value
        gradient = new_gradient


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Calibration:
    """Logistic regression that maps a few raw scores to a probability (Platt scaling)."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit the calibration to weighted samples.

        A small L2 penalty keeps the coefficients finite on separable data. With no samples, the
        model predicts 0.5.
        """
        design_matrix = np.column_stack([scores, np.ones(len(scores))])

        def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            logits = design_matrix @ coefficients
            log_loss = weights @ (np.logaddexp(0, logits) - labels * logits)
            gradient = design_matrix.T @ (weights * (sigmoid(logits) - labels))
            return (
                log_loss + 0.05 * coefficients @ coefficients,
                gradient + 0.1 * coefficients,
            )

        fitted = minimise_lbfgs(loss, np.zeros(design_matrix.shape[1]), 1e-12)
        return cls(fitted[:-1], float(fitted[-1]))

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``scores``."""
        return sigmoid(scores @ self.slopes + self.intercept)
