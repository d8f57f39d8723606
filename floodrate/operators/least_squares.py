"""Small per-group least-squares fits. Spark aggregates the normal equations and an Arrow UDF solves them."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

# Tolerance for treating an eigenvalue as zero (rank deficiency), after scaling every term to unit norm.
RANK_TOLERANCE = 1e-12


def sum_symmetric_matrix(size: int, entry: Callable[[int, int], Column]) -> Column:
    """Aggregate a symmetric matrix, flattened in row-major order, whose element (i, j) sums ``entry(i, j)``."""
    sums = {(i, j): F.sum(entry(i, j)) for i in range(size) for j in range(i, size)}
    return array(
        *(sums[min(i, j), max(i, j)] for i in range(size) for j in range(size))
    )


def fit_least_squares(
    terms: Sequence[Column], weight: Column, target_sum: Column
) -> Column:
    """Return an aggregate that fits the coefficients of ``terms``. Each row represents ``weight`` observations."""
    gram = sum_symmetric_matrix(len(terms), lambda i, j: terms[i] * terms[j] * weight)
    return solve_normal_equations(
        gram, array(*(F.sum(term * target_sum) for term in terms))
    )


def solve_normal_equations(gram: Column, moments: Column) -> Column:
    """Solve the normal equations. Coefficients that are not identifiable from the data are null."""
    return arrow_udf(_solve_batch, ArrayType(DoubleType()))(gram, moments)


def solve_system(
    gram: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a solution of symmetric normal equations, and a mask of coefficients that are not uniquely determined."""
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    is_nonzero = eigenvalues > RANK_TOLERANCE * len(eigenvalues)
    range_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]
    solution = (
        range_basis
        @ (range_basis.T @ (moments / scale) / eigenvalues[is_nonzero])
        / scale
    )
    return solution, (null_basis**2).sum(axis=1) > RANK_TOLERANCE


def _solve_batch(grams: pa.Array, moments: pa.Array) -> pa.Array:
    solutions = []
    for gram, moment in zip(grams.to_pylist(), moments.to_pylist()):
        solution, is_undetermined = solve_system(
            np.reshape(gram, (len(moment), -1)), np.array(moment)
        )
        solutions.append(np.where(is_undetermined, None, solution).tolist())
    return pa.array(solutions, pa.list_(pa.float64()))
