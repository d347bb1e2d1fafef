"""Leading eigenvectors of a symmetric matrix that is only known by its products (Jacobi-Davidson).

A product may be a pass over a distributed table, so several vectors share each one. The matrix
itself is never formed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve a symmetric system for each column of ``right`` in ``steps`` products (MINRES)."""
    size = np.linalg.norm(right, axis=0)
    found, direction, older = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    v, v_old, beta, left = right / np.where(size > 0, size, 1), np.zeros_like(right), size * 0, size
    cos_old, cos, sin_old, sin = size * 0 + 1, size * 0 + 1, size * 0, size * 0
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_old
        after = np.linalg.norm(p, axis=0)
        # The tridiagonal matrix of the products so far, turned into an upper one by rotations.
        delta, above, far = cos * alpha - cos_old * sin * beta, sin * alpha + cos_old * cos * beta, sin_old * beta
        length = np.hypot(delta, after)
        length = np.where(length > 0, length, 1)
        direction, older = (v - far * older - above * direction) / length, direction
        cos_old, cos, sin_old, sin = cos, delta / length, sin, after / length
        found, left = found + cos * left * direction, -sin * left
        v, v_old, beta = p / np.where(after > 0, after, 1), v, after
    return found


def _orthonormal(vectors: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """A basis of what ``vectors`` add to the orthonormal columns ``against``."""
    basis = np.column_stack(against)
    for _ in range(2):  # the second pass removes what rounding left
        vectors = vectors - basis @ (basis.T @ vectors)
        left, size, _ = np.linalg.svd(vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300),
                                      full_matrices=False)
        vectors = left[:, size > 1e-8]
    return vectors


def leading_eigenpairs(product: Product, dimensions: int, count: int, steps: int = 6, most: int = 48,
                       rounds: int = 200, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors as columns.

    ``product`` maps a block of columns to the matrix times them. Each round solves the
    projected correction equation of the leading Ritz pairs in ``steps`` products and widens the
    search space by the corrections; it starts again from its best vectors beyond ``most``.
    Pairs are locked once their residuals are at the precision of doubles. Raises
    ArithmeticError if ``rounds`` don't suffice.
    """
    count, width = min(count, dimensions), min(count + 2, dimensions)
    values, locked = np.zeros(0), np.zeros((dimensions, 0))
    space = _orthonormal(np.random.default_rng(seed).normal(size=(dimensions, width)), locked)
    image = product(space)
    for _ in range(rounds):
        small = space.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        space, image, theta = space @ turn[:, ::-1], image @ turn[:, ::-1], theta[::-1]
        rest = image - space * theta
        rest -= locked @ (locked.T @ rest)
        norms = np.linalg.norm(rest, axis=0)
        scale = max(np.abs(theta).max(initial=0), np.abs(values).max(initial=0))
        done = norms <= 8 * dimensions * np.finfo(float).eps * scale
        n = 0
        while n < len(done) and done[n] and len(values) + n < count:
            n += 1
        values, locked = np.append(values, theta[:n]), np.column_stack([locked, space[:, :n]])
        space, image, theta, rest, norms = space[:, n:], image[:, n:], theta[n:], rest[:, n:], norms[n:]
        # Nothing that is still outside may be larger than what is locked.
        if len(values) == count and (not len(theta) or done[n] or theta[0] + norms[0] < values.min()):
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if len(values) == count and theta[0] > values.min():
            keep = np.argsort(-values, kind="stable")[:-1]
            values, locked = values[keep], locked[:, keep]
        if space.shape[1] > most:
            space, image = space[:, :2 * width], image[:, :2 * width]
        aims = min(width, space.shape[1])
        aim, shift = space[:, :aims], theta[:aims]

        def project(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - aim * (aim * x).sum(axis=0)

        fix = minres(lambda x: project(product(y := project(x)) - y * shift), -project(rest[:, :aims]), steps)
        new = _orthonormal(fix, locked, space)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(seed + len(values) + 1).normal(size=fix.shape), locked, space)
        if new.shape[1]:
            space, image = np.column_stack([space, new]), np.column_stack([image, product(new)])
    raise ArithmeticError(f"{len(values)} of {count} eigenvectors found in {rounds} rounds")
