"""Document quality scoring using kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate the Gaussian kernel, so all labelled rows
reduce to fixed-size normal equations that can be accumulated independently per partition.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from byline.llm.batches import add_package_to_worker_path
from byline.llm.labels import binary_labels
from byline.llm.text_statistics import STATISTICS
from byline.operators.joins import skew_join
from byline.sources.workspace import materialize_with_metrics

THRESHOLD = 0.5
N_FEATURES = 256
RIDGE_PENALTY = 0.1
# Calibration uses out-of-fold scores.
N_FOLDS = 4
# For calibration, ridge scores are clipped to [-1, 2] and binned in steps of 1 / N_STEPS.
N_STEPS = 500
# Minimum standard deviation, so a statistic that is nearly constant in the training data cannot dominate distances.
MIN_SPREAD = 0.1
PARTITION_ROWS = 50_000


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, spread: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample features for the kernel ``exp(-d / 2)``; d is the mean squared difference in units of ``spread``."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(centre), n_features // 2)
        )
        return cls(centre, samples / spread[:, None] / math.sqrt(len(centre)))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, plus a final column of ones for the intercept."""
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge coefficients and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    coefficients: np.ndarray
    ridge_scores: np.ndarray
    chances: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if its statistics are null (e.g. an empty text).

        Rows are scored independently, so ids, other columns and duplicate rows do not affect the result.
        """
        add_package_to_worker_path()

        def predict_proba(batch: pa.Array) -> pa.Array:
            scores = np.zeros(len(batch))
            raw_scores = self.features(_to_feature_matrix(batch)) @ self.coefficients
            scores[batch.is_valid().to_numpy(zero_copy_only=False)] = np.interp(
                raw_scores, self.ridge_scores, self.chances
            )
            return pa.array(scores.round(9))

        return arrow_udf(predict_proba, "double")(statistics)


def train_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = N_FEATURES,
    penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Train on the ``statistics`` of every ``doc_id`` with a ``quality`` of 0 or 1 in ``labels``.

    No sampling is applied. Rows with a null id, label or statistics are skipped, duplicate rows each count,
    and an id with both labels is treated as positive. If only one class is present, it is predicted for every text;
    with no labels, every text scores 0.5.
    """
    if n_features < 2 or penalty <= 0:
        raise ValueError("n_features must be at least 2 and penalty positive")
    add_package_to_worker_path()
    labelled = skew_join(
        doc_stats.select("doc_id", "statistics"),
        binary_labels(labels, "quality"),
        "doc_id",
    )
    # Duplicates have identical statistics, so they are assigned to the same fold.
    fold = pmod(xxhash64("statistics"), lit(N_FOLDS)).cast("int")
    stat_columns = [
        col("statistics")[index].cast("double") for index in range(len(STATISTICS))
    ]
    materialized, metrics = materialize_with_metrics(
        labelled.select("doc_id", "statistics", "label", fold.alias("fold")),
        n_rows=count("statistics"),
        centre=array(*(coalesce(avg(column), lit(0.0)) for column in stat_columns)),
        spread=array(
            *(greatest(stddev_pop(column), lit(MIN_SPREAD)) for column in stat_columns)
        ),
    )
    examples = materialized.filter("statistics IS NOT NULL")
    features = FourierFeatures.draw(
        np.array(metrics["centre"]), np.array(metrics["spread"]), n_features, seed
    )
    equations = _normal_equations(examples, features, metrics["n_rows"])
    total = equations.sum(axis=0)
    fold_coefficients = np.array(
        [_solve_ridge(total - fold_equations, penalty) for fold_equations in equations]
    )
    return QualityModel(
        features,
        _solve_ridge(total, penalty),
        *_fit_calibration(examples, features, fold_coefficients),
    )


def isotonic_fit(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a weighted least-squares isotonic regression to ``totals / weights`` by pooling adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for total, weight in zip(totals.tolist(), weights.tolist()):
        size = 1
        while pools and pools[-1][0] * weight > total * pools[-1][1]:
            total, weight, size = (
                current + previous
                for current, previous in zip((total, weight, size), pools.pop())
            )
        pools.append((total, weight, size))
    return np.array(
        [total / weight for total, weight, size in pools for _ in range(size)]
    )


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    """Convert the non-null rows to a matrix with one column per statistic."""
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, n_rows: int
) -> np.ndarray:
    """Compute each fold's Gram matrix ``X.T @ X``, with ``X.T @ y`` appended as the last column."""
    partitions_per_fold = max(math.ceil(n_rows / N_FOLDS / PARTITION_ROWS), 1)
    partitioned = examples.repartition(
        N_FOLDS * partitions_per_fold,
        "fold",
        pmod(xxhash64("doc_id"), lit(partitions_per_fold)),
    )
    partial_sums = partitioned.mapInArrow(
        partial(_sum_partition, features=features), "fold int, cell int, value double"
    )
    sums = (
        partial_sums.groupBy("fold", "cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    width = 2 * features.frequencies.shape[1] + 1
    equations = np.zeros((N_FOLDS, width * (width + 1)))
    equations[sums["fold"].to_numpy(), sums["cell"].to_numpy()] = sums[
        "value"
    ].to_numpy()
    return equations.reshape(N_FOLDS, width, width + 1)


def _sum_partition(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = defaultdict(float)
    for batch in batches:
        rows = np.column_stack(
            [
                features(_to_feature_matrix(batch["statistics"])),
                batch["label"].to_numpy(),
            ]
        )
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            fold_rows = rows[folds == fold]
            sums[fold] += fold_rows[:, :-1].T @ fold_rows
    for fold, total in sums.items():
        columns = [
            np.full(total.size, fold, np.int32),
            np.arange(total.size, dtype=np.int32),
            total.ravel(),
        ]
        yield pa.record_batch(columns, names=["fold", "cell", "value"])


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    examples: DataFrame, features: FourierFeatures, fold_coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty bins of out-of-fold ridge scores and the isotonic fit of their positive rates."""

    def ridge_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            (
                features(_to_feature_matrix(statistics))
                * fold_coefficients[folds.to_numpy()]
            )
            .sum(axis=1)
            .clip(-1, 2)
        )

    score_bin = (
        F.round(arrow_udf(ridge_score, "double")("statistics", "fold") * N_STEPS)
        / N_STEPS
    )
    bin_counts = (
        examples.select(score_bin.alias("step"), "label")
        .groupBy("step")
        .agg(F.sum("label"), count("*"))
    )
    bins, n_positive, n_rows = np.array(
        sorted(bin_counts.collect()) or [(0, 1, 2)], float
    ).T
    return bins, isotonic_fit(n_positive, n_rows)
