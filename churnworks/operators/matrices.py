"""Conversions between Spark array columns and NumPy matrices within a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnworks.functions.values import array_of, as_number


def point_sql(
    df: DataFrame, columns: Sequence[str], missing_as_zero: bool = False
) -> str:
    """Build SQL that assembles the columns into an ``array<double>``, with missing values as null or 0."""
    numeric_exprs = [as_number(df, name) for name in columns]
    return array_of(
        f"coalesce({expr}, 0D)" if missing_as_zero else expr for expr in numeric_exprs
    )


def to_matrix(points: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an ``array<double>`` column to a matrix with one row per array; nulls become NaN."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), width)


def select_cells(
    cells: pa.Array, selected_slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter sparse rows of (slot, value) to the nonzero cells in ``selected_slots``, which must be sorted.

    Returns row indices, positions within ``selected_slots`` and values.
    """
    rows = np.repeat(np.arange(len(cells)), cells.value_lengths())
    slots, values = (field.to_numpy() for field in cells.flatten().flatten())
    positions = np.searchsorted(selected_slots, slots)
    is_selected = (np.append(selected_slots, -2)[positions] == slots) & (values != 0)
    return rows[is_selected], positions[is_selected], values[is_selected]


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an array column with one array per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
