"""Shared helpers for the embedding operators."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    size,
)


def filter_valid_vectors(embeddings: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return `vec_id`, `embedding`, `dimensions` and `extra_cols` for valid vectors with an id."""
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_valid_vector(col("embedding"))
    )
    vec_id = col("vec_id").cast("long").alias("vec_id")
    return valid_df.select(
        vec_id, "embedding", size("embedding").alias("dimensions"), *extra_cols
    )


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    # NaN sorts above every number, so the min/max check catches it too.
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    has_no_nulls = ~exists(vector, isnull)
    return coalesce(
        is_finite & ((min_value != 0) | (max_value != 0)) & has_no_nulls, lit(False)
    )


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    basis, upper = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions,) * 2)
    )
    return basis * np.sign(np.diag(upper))


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))
