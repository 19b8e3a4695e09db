"""The largest eigenvalues of a symmetric matrix that can only be multiplied, by the Jacobi-Davidson method."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

SMALLEST_BASIS = 64  # vectors that the search space may always have before it is cut back
INNER_STEPS = 3  # of MINRES for each correction, at most
INNER_SHARE = 0.1  # of a residual that a correction may leave
ROUNDING = 64 * np.finfo(float).eps  # of the largest eigenvalue: a residual as small as this is rounding

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, b: np.ndarray, steps: int, share: float) -> np.ndarray:
    """An x for each column of `b` for which `product(x)` comes near the column; all columns share each product.

    Stops after `steps` products, or when every column's rest is at most `share` of its length.
    """
    length = np.linalg.norm(b, axis=0)
    v, v_before, beta = b / length, np.zeros_like(b), length
    x, w, w_before, rest = np.zeros_like(b), np.zeros_like(b), np.zeros_like(b), length.copy()
    cos, cos_before, sin, sin_before = np.ones_like(length), np.ones_like(length), np.zeros_like(length), np.zeros_like(length)
    for _ in range(steps):
        new = product(v)
        alpha = (v * new).sum(axis=0)
        new -= alpha * v + beta * v_before
        beta_next = np.linalg.norm(new, axis=0)
        # a plane rotation for each step turns the tridiagonal matrix of the products into a triangular one
        first = cos * alpha - cos_before * sin * beta
        diagonal = np.maximum(np.hypot(first, beta_next), 1e-300)
        w, w_before = (v - sin * alpha * w - cos * cos_before * beta * w - sin_before * beta * w_before) / diagonal, w
        cos, cos_before, sin, sin_before = first / diagonal, cos, beta_next / diagonal, sin
        x += cos * rest * w
        rest = -sin * rest
        v, v_before, beta = new / np.maximum(beta_next, 1e-300), v, beta_next
        if (np.abs(rest) <= share * length).all():
            break
    return x


def orthonormal(new: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Orthonormal vectors for what `new` adds to the orthonormal `others`; fewer if it adds less."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):  # the second time removes what rounding left
        for known in others:
            new = new - known @ (known.T @ new)
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-10]
    return new


def largest_eigenpairs(product: Product, dimensions: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues, in falling order, and their unit eigenvectors as columns.

    `product` multiplies the positive semidefinite matrix with a block of
    columns; each call may be a pass over a large table, so all open pairs
    share one. The search space starts at random. In each round its best
    approximations (Ritz pairs) are found; pairs whose residual is mere
    rounding are locked, and for each other one the space gains a correction,
    solved roughly and away from all of them.
    """
    wanted = min(wanted, dimensions)
    most = max(SMALLEST_BASIS, 6 * wanted)
    random = np.random.default_rng(seed)
    basis = orthonormal(random.normal(size=(dimensions, min(2 * wanted, dimensions))))
    images = product(basis)
    locked, values = np.empty((dimensions, 0)), np.empty(0)
    while True:
        small = basis.T @ images
        found, turn = np.linalg.eigh((small + small.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        left = wanted - len(values)
        residuals = images[:, :left] - basis[:, :left] * found[:left]
        residuals -= locked @ (locked.T @ residuals)
        scale = max(found[0], *values, 0.0)
        exact = np.linalg.norm(residuals, axis=0) <= ROUNDING * scale
        if basis.shape[1] + len(values) == dimensions:
            exact[:] = True  # the space is whole, so only rounding is left
        done = int(np.argmin(exact)) if not exact.all() else left  # in falling order, so that none is passed over
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, found[:done])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, images, found, residuals = basis[:, done:], images[:, done:], found[done:], residuals[:, done:]
        left -= done
        known = np.hstack([locked, basis[:, :left]])
        apart = lambda x: x - known @ (known.T @ x)
        unsettled = np.linalg.norm(residuals, axis=0) > ROUNDING * scale
        shifts = found[:left][unsettled]
        correction = minres(lambda x: apart(product(x) - x * shifts), -apart(residuals[:, unsettled]), INNER_STEPS, INNER_SHARE)
        if basis.shape[1] + correction.shape[1] > most:
            kept = max(2 * left, most // 2)
            basis, images = basis[:, :kept], images[:, :kept]
        new = orthonormal(correction, locked, basis)
        if not new.shape[1]:
            new = orthonormal(random.normal(size=(dimensions, 1)), locked, basis)
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
