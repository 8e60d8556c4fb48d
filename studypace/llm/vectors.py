"""Shared helpers for embedding vector operators. Shorter vectors are treated as zero-padded."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    transform,
    xxhash64,
)

# Scaled components are clipped to this magnitude, which is exactly representable as both a double and an int64.
MAX_COMPONENT = 2.0**62


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite component."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < math.inf), lit(False)
    )


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize a finite vector as floor(scale * x), computed in doubles and clipped to +/- ``MAX_COMPONENT``."""

    def quantize(component: Column) -> Column:
        limit = lit(MAX_COMPONENT)
        return floor(greatest(least(component.cast("double") * scale, limit), -limit))

    return transform(vector, quantize)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    dim = min(left.shape[1], right.shape[1])
    return left[:, :dim] @ right[:, :dim].T


def sample_matrix(df: DataFrame, total_rows: int, sample_rows: int) -> np.ndarray:
    """Collect a uniform hash-based sample of the ``vector`` column as a matrix of at most ``sample_rows`` rows."""
    sampled = df.filter(
        pmod(xxhash64(*df.columns), lit(max(total_rows, 1))) < sample_rows
    )
    return as_matrix(sampled.select("vector").limit(sample_rows).toArrow()["vector"])
