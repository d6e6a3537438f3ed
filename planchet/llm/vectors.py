"""Helpers for validating embedding columns and converting them to matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and contains no null, NaN or infinite values."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        lit(False),
    )


def as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, preserving the dtype. Vectors shorter than ``dim`` are zero-padded."""
    values = vectors.flatten().to_numpy()
    if len(values) == len(vectors) * dim:
        return values.reshape(len(vectors), dim)
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix
