"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training needs
only per-partition sums. All labelled rows are used. The data collected to the driver has a fixed
size: the normal equations and a score histogram for calibration.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    stddev_pop,
)

from shelfwright.llm.arrays import lists_to_matrix, matrix_to_lists
from shelfwright.llm.frames import select_id_and_text, lean_writes
from shelfwright.llm.text_statistics import STATISTICS, compute_text_statistics
from shelfwright.operators.joins import lookup
from shelfwright.runtime.scratch import ScratchTables

# Histogram resolution for ridge scores from -1 to 2. Out-of-range scores go into the edge bins.
_BINS_PER_UNIT = 500
# Lower bound on the scale, so standardisation doesn't over-amplify near-constant statistics.
_MIN_SCALE = 0.02
_MODEL_SCHEMA = (
    "statistics array<string>, center array<double>, frequencies array<array<double>>,"
    " weights array<double>, knots array<double>, levels array<double>"
)


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose inner products approximate a Gaussian kernel, plus a bias term."""

    center: np.ndarray
    frequencies: np.ndarray

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.center) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and an isotonic calibration curve defined by `knots` and `levels`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so documents can be scored without retraining."""
        features = self.features
        arrays = (
            features.center,
            features.frequencies,
            self.weights,
            self.knots,
            self.levels,
        )
        row = list(STATISTICS), *(array.tolist() for array in arrays)
        spark.createDataFrame([row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model; one that was trained on other statistics is refused."""
        statistics, *arrays = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        if statistics != list(STATISTICS):
            raise ValueError(
                f"the model in {path} was trained on other statistics: {statistics}"
            )
        center, frequencies, *model_params = map(np.array, arrays)
        return cls(FourierFeatures(center, frequencies), *model_params)

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.levels
        )

    def score_text(self, text: Column) -> Column:
        """Return the probability of label 1. A null text is scored as an empty string."""

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(compute_text_statistics(texts)))

        return score(text.cast("string"))

    def score_statistics(self, statistics: Column) -> Column:
        """Like `score_text`, but use `compute_document_statistics` output to avoid rereading text."""

        @arrow_udf("double")
        def score(rows: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(lists_to_matrix(rows)))

        return score(statistics)


def compute_document_statistics(documents_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `statistics` of its `text`. Other columns are ignored."""

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(compute_text_statistics(texts))

    return select_id_and_text(documents_df).select(
        "doc_id", compute_statistics("text").alias("statistics")
    )


def fit_quality_model(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on `compute_document_statistics` output and 0/1 `quality` labels per `doc_id`.

    `bandwidth` is the kernel bandwidth, in standard deviations of the statistics. Null ids and null
    labels are ignored, multiple labels for an id are averaged, and rows with duplicate ids count as
    separate examples. With only one class, the model always predicts that class. With no examples,
    it always returns a score of 1.
    """
    mean_labels_df = labels_df.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    train_df = lookup(statistics_df, mean_labels_df.dropna(), "doc_id", "inner").select(
        "statistics", "label"
    )
    with ScratchTables(statistics_df.sparkSession) as scratch:
        with lean_writes(statistics_df.sparkSession):
            train_df = scratch.write(train_df)
        center, scale = _fit_scaler(train_df)
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(STATISTICS), n_frequencies)
        )
        features = FourierFeatures(
            center, normal_samples / (bandwidth * scale[:, None])
        )
        gram, moments = _compute_normal_equations(train_df, features)
        # Avoid `linalg.inv`: some OpenBLAS builds deadlock in it once a process has forked the JVM.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T
        weights = inverse @ moments
        bins = _compute_score_histogram(train_df, features, weights, inverse)
    return QualityModel(features, weights, *fit_isotonic_curve(bins or [(1, 0.0, 1.0)]))


def fit_isotonic_curve(
    bins: Iterable[tuple[int, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on (row count, score sum, label sum) bins sorted by score.

    Returns the mean score and the mean label of each pool.
    """
    pools: list[np.ndarray] = []
    for pool in map(np.array, bins):
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, (label_sums / counts).clip(0, 1)


def _fit_scaler(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    summary = train_df.agg(*map(avg, columns), *map(stddev_pop, columns)).first()
    center, scale = np.nan_to_num(np.array(tuple(summary), float)).reshape(2, -1)
    return center, np.maximum(scale, _MIN_SCALE)


def _compute_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y in one symmetric matrix, summing each partition's upper triangle."""
    size = len(features) + 1

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in filter(len, batches):
            augmented = np.column_stack(
                [features(lists_to_matrix(batch["statistics"])), batch["label"]]
            )
            sums += augmented.T @ augmented
        cell_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch(
            {"cell": cell_indices, "value": sums.ravel()[cell_indices]}
        )

    grouped = train_df.mapInArrow(
        compute_partial_sums, "cell long, value double"
    ).groupBy("cell")
    totals = grouped.agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((size, size))
    upper.flat[np.asarray(totals["cell"], np.int64)] = np.asarray(
        totals["value"], float
    )
    sums = upper + np.triu(upper, 1).T
    return sums[:-1, :-1], sums[:-1, -1]


def _compute_score_histogram(
    train_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[int, float, float]]:
    """Bin leave-one-out scores, so that calibration uses only out-of-sample predictions."""

    @arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design = features(lists_to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        return pa.array(
            (design @ weights - leverage * np.asarray(labels)) / (1 - leverage)
        )

    scored_df = train_df.withColumn("score", score_leave_one_out("statistics", "label"))
    clipped_score = greatest(lit(-1), least(lit(2), "score"))
    grouped = scored_df.groupBy(floor(clipped_score * _BINS_PER_UNIT).alias("bin"))
    totals = grouped.agg(count("*"), F.sum("score"), F.sum("label")).collect()
    return [row[1:] for row in sorted(totals)]
