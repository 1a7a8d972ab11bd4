"""Matrix-free solver for the leading eigenvectors of a covariance matrix.

Uses Chebyshev-filtered subspace iteration, following Zhou, Saad, Tiago and Chelikowsky,
"Self-consistent-field calculations using Chebyshev-filtered subspace iteration" (2006). The matrix
is accessed only through products with tall, skinny blocks. A Chebyshev polynomial damps the
unwanted eigenvalues and amplifies those above them. Its three-term recurrence costs one matrix
product per degree; QR and a Rayleigh-Ritz step then extract eigenvectors from the filtered block.
"""

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np

# Amplifying one direction by more than this would lose the others to rounding error.
MAX_GAIN = 1e8
# Minimum gap from the damped interval to the last requested eigenvalue, relative to interval width.
MIN_MARGIN = 0.1
FILTERS_PER_WIDTH = 10

MatrixProduct = Callable[[np.ndarray], np.ndarray]


class Eigenpairs(NamedTuple):
    """Descending eigenvalues, unit eigenvectors as columns, and the number of matrix products used.

    `residual` is an upper bound on every |Av - value * v|, relative to the largest eigenvalue.
    """

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    products: int


def leading_eigenpairs(
    product: MatrixProduct,
    size: int,
    n_components: int,
    n_oversamples: int,
    degree: int,
    tolerance: float,
    seed: int,
) -> Eigenpairs:
    """Compute the top `n_components` eigenpairs of a non-zero, positive semi-definite matrix.

    The matrix is `size` x `size`. The block has `n_oversamples` extra columns, whose smallest Ritz
    value bounds the damped interval from above. The block width is doubled if clustered eigenvalues
    extend beyond the block and slow convergence.
    """
    rng = np.random.default_rng(seed)
    multiply = _LanczosOperator(product, rng.standard_normal((size, 1)))
    block = rng.standard_normal((size, min(n_components + n_oversamples, size)))
    for iteration in count(1):
        basis = np.linalg.qr(block).Q
        values, vectors, images = _rayleigh_ritz(basis, multiply(basis))
        residual_norms = np.linalg.norm(images - vectors * values, axis=0)
        residual = float(residual_norms[:n_components].max() / values[0])
        if residual <= tolerance:
            return Eigenpairs(
                values[:n_components],
                vectors[:, :n_components],
                residual,
                multiply.calls,
            )
        if len(values) == size:
            raise ArithmeticError(
                f"rounding leaves a residual of {residual:.1e}; allow more"
            )

        low = multiply.lower_edge(below=values[-1])
        high = min(
            values[-1], low + (values[n_components - 1] - low) / (1 + MIN_MARGIN)
        )
        high = max(high, low + values[0] * np.finfo(float).eps)
        block = _apply_chebyshev_filter(
            multiply, vectors, images, (low, high), values[0], degree
        )
        if iteration % FILTERS_PER_WIDTH == 0:
            block = np.hstack([block, rng.standard_normal(block.shape)])[:, :size]


def _rayleigh_ritz(basis: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the descending Ritz values, vectors v and images Av for an orthonormal `basis`."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]


def _apply_chebyshev_filter(
    multiply: MatrixProduct,
    block: np.ndarray,
    images: np.ndarray,
    interval: tuple[float, float],
    max_eigenvalue: float,
    degree: int,
) -> np.ndarray:
    """Filter `block` with a Chebyshev polynomial bounded by 1 on the damped `interval`."""
    center = (interval[1] + interval[0]) / 2
    half_width = (interval[1] - interval[0]) / 2
    growth_rate = np.arccosh(
        max((max_eigenvalue - center) / half_width, 1 + MIN_MARGIN)
    )
    previous = block
    current = (images - center * block) / half_width
    for _ in range(1, min(degree, int(np.log(MAX_GAIN) / growth_rate))):
        previous, current = (
            current,
            2 * (multiply(current) - center * current) / half_width - previous,
        )
    return current


class _LanczosOperator:
    """Matrix product wrapper that appends a Lanczos vector to estimate the smallest eigenvalue.

    For nearly isotropic embeddings, all eigenvalues are far above 0. Excluding the empty range
    below them from the damped interval cuts the number of matrix products by more than half.
    """

    def __init__(self, product: MatrixProduct, start: np.ndarray):
        self.product, self.calls = product, 0
        self.rider = start / np.linalg.norm(start)
        self.basis = self.images = start[:, :0]

    def __call__(self, block: np.ndarray) -> np.ndarray:
        images = self.product(np.hstack([block, self.rider]))
        self.calls += 1
        if self.calls <= len(block):
            self.basis = np.hstack([self.basis, self.rider])
            self.images = np.hstack([self.images, images[:, -1:]])
            self.rider = np.linalg.qr(np.hstack([self.basis, images[:, -1:]])).Q[:, -1:]
        return images[:, :-1]

    def lower_edge(self, below: float) -> float:
        """Return the smallest Ritz value minus the Lanczos residual, or 0 if not in (0, `below`)."""
        values, vectors, images = _rayleigh_ritz(self.basis, self.images)
        lower_bound = values[-1] - np.linalg.norm(images - vectors * values)
        return lower_bound if self.calls > 3 and 0 < lower_bound < below else 0.0
