"""Helpers for fixed-length vectors, stored as array columns in Spark and as matrices in Arrow tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled so that it stays in whole-stage codegen."""
    return expr(
        " + ".join(
            f"double({left}[{index}]) * {right}[{index}]" for index in range(length)
        )
    )


def to_matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per vector."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(column), length)
    )


def to_list_array(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to an Arrow list column, optionally keeping only the entries selected by ``mask``."""
    mask = np.ones(matrix.shape, dtype=bool) if mask is None else mask
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix[mask])
