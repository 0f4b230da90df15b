"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of ``A - s I`` is +1 on the eigenvectors above the shift ``s`` and -1 on those below, so half of
its sum with the identity projects on the upper ones. Each split leaves two smaller, independent problems. Polar
factors come from the QR-based dynamically weighted Halley iteration, which needs six steps or fewer at any condition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

EPS = float(np.finfo(float).eps)


def polar_factor(matrix: np.ndarray) -> np.ndarray | None:
    """The orthogonal polar factor of a square matrix, or None if the matrix is singular to working precision."""
    size = len(matrix)
    norm = np.linalg.norm(matrix)
    if norm == 0:
        return None
    x, eye = matrix / norm, np.eye(size)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))  # at most the smallest singular value
    except np.linalg.LinAlgError:
        return None
    if not low > size * EPS:
        return None
    while True:
        d = (4 * (1 - low**2) / low**4) ** (1 / 3)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))[0]
        following = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        step = np.linalg.norm(following - x)
        x = following
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
        if step <= EPS ** (1 / 3) and 1 - low <= 10 * EPS:  # convergence is cubic
            return x


def _shifts(block: np.ndarray) -> Iterator[float]:
    """Values between the smallest and largest eigenvalue; at least one of them is no eigenvalue."""
    diagonal, size = np.diag(block), len(block)
    yield float(np.median(diagonal))
    mean = float(diagonal.mean())
    spread = np.linalg.norm(block - mean * np.eye(size)) / size
    for step in range(size + 1):
        yield mean + spread * step / (size + 1)


def split(block: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift, or None if rounding hides them."""
    size = len(block)
    start = np.random.default_rng(size).standard_normal((size, size))
    for shift in _shifts(block):
        factor = polar_factor(block - shift * np.eye(size))
        if factor is None:
            continue
        upper = (factor + factor.T) / 4 + np.eye(size) / 2
        rank = round(float(np.trace(upper)))
        if not 0 < rank < size:
            continue
        basis = start
        for _ in range(2):  # the second pass removes what a badly placed start left
            basis = np.linalg.qr(np.hstack([upper @ basis[:, :rank], basis[:, rank:] - upper @ basis[:, rank:]]))[0]
        above, below = basis[:, :rank], basis[:, rank:]
        if np.linalg.norm(below.T @ block @ above) <= 100 * size * EPS * np.linalg.norm(block):
            return above, below
    return None


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric positive semi-definite matrix and their unit eigenvectors.

    Only subspaces that can hold one of them are split. Eigenvalues that are zero up to rounding are left out.
    """
    size, norm = len(matrix), np.linalg.norm(matrix)
    pending, found, width = [np.eye(size)], [np.zeros((size, 0))], 0
    while pending and width < count:
        basis = pending.pop()
        block = basis.T @ matrix @ basis
        block = (block + block.T) / 2
        mean = np.trace(block) / len(block)
        same = np.linalg.norm(block - mean * np.eye(len(block))) <= EPS * norm
        halves = None if same or len(block) == 1 else split(block)
        if halves is None:
            found.append(basis)
            width += basis.shape[1]
        else:
            pending += [basis @ halves[1], basis @ halves[0]]
    vectors = np.hstack(found)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")[:count]
    order = order[values[order] > size * EPS * norm]
    return values[order], vectors[:, order]
