"""Least squares regression from cross-product sums, which Spark aggregates in a single pass."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np

# Relative singular value cutoff below which features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def column_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Return cross-product pairs in ``solve_normal_equations`` order. The target must be last."""
    return list(combinations_with_replacement(columns, 2))


def solve_normal_equations(
    product_sums: Sequence[float], num_features: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the coefficients, their unscaled variances and the residual sum of squares.

    If a coefficient is not identifiable, one of its least squares solutions is returned and its
    variance is NaN.
    """
    gram_matrix = np.zeros((num_features + 1, num_features + 1))
    gram_matrix[np.triu_indices(num_features + 1)] = product_sums
    gram_matrix += np.triu(gram_matrix, 1).T
    xtx = gram_matrix[:-1, :-1]
    xty = gram_matrix[:-1, -1]
    yty = gram_matrix[-1, -1]
    column_norms = np.sqrt(np.where(np.diag(xtx) > 0, np.diag(xtx), np.inf))
    scale = np.outer(column_norms, column_norms)
    xtx_inv = (
        np.linalg.pinv(xtx / scale, rcond=_COLLINEARITY_TOLERANCE, hermitian=True)
        / scale
    )
    coefficients = xtx_inv @ xty
    is_identifiable = np.isclose(np.diag(xtx_inv @ xtx), 1)
    variances = np.where(is_identifiable, np.diag(xtx_inv), np.nan)
    return coefficients, variances, max(yty - coefficients @ xty, 0.0)
