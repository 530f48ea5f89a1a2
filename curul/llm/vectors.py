"""Shared vector utilities for the embedding operators."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, when


def valid_vector_or_null(embedding: Column) -> Column:
    """Cast a vector to doubles, or return null if it is null, empty, all zero or has a null or non-finite element."""
    vector = embedding.cast("array<double>")
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return when(all_finite & exists(vector, lambda value: value != 0), vector)


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Stack the vectors as rows, zero-padded to the longest vector or to ``width``, whichever is larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing sequentially so that equal vectors always get identical scores."""
    return np.cumsum(left * right, axis=1)[:, -1]


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to bring its largest magnitude near 1. This is exact and avoids overflow."""
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row. Rows must be non-zero."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
