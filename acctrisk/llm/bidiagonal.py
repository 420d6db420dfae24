"""Singular values and right singular vectors of a small square matrix, computed via bidiagonalisation.

Householder reflections give the bidiagonal B. The dqds algorithm finds its singular values to high relative accuracy
(Fernando and Parlett, 1994), and a twisted factorisation at each value gives its vector (Dhillon and Parlett, 2004).
Both operate on the *qd array* of B: its squared diagonal ``q`` and squared superdiagonal ``e``.
"""

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)

# A larger relative projection onto previous vectors indicates clustered values that one factorisation cannot separate.
_CLUSTER_TOLERANCE = 1e-3
_CLUSTER_SHIFT = 1 + 256 * EPSILON
_CLUSTER_STEPS = 4


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the diagonal and superdiagonal of B, and the orthogonal V, such that ``matrix = U @ B @ V.T``."""
    work = np.array(matrix, np.float64)
    basis = np.eye(len(matrix))
    for step in range(len(work) - 1):
        submatrix = work[step:, step:]
        reflector = _householder_vector(submatrix[:, 0])
        submatrix -= np.outer(reflector, reflector @ submatrix)
        reflector = _householder_vector(submatrix[0, 1:])
        for columns in (submatrix[:, 1:], basis[:, step + 1 :]):
            columns -= np.outer(columns @ reflector, reflector)
    return np.diag(work), np.diag(work, 1), basis


def singular_values(diagonal: np.ndarray, superdiagonal: np.ndarray) -> np.ndarray:
    """Return the singular values of B in descending order."""
    scale = np.abs(np.concatenate([diagonal, superdiagonal])).max() or 1.0
    pending = [((diagonal / scale) ** 2, (superdiagonal / scale) ** 2, 0.0)]
    eigenvalues = []
    while pending:
        q, e, total_shift = pending.pop()
        if len(q) == 1:
            eigenvalues.append(total_shift + q[0])
        else:
            q, e, total_shift, split = _sweep_until_split(q, e, total_shift)
            pending += [
                (q[: split + 1], e[:split], total_shift),
                (q[split + 1 :], e[split + 1 :], total_shift),
            ]
    return scale * np.sqrt(np.sort(eigenvalues)[::-1])


def right_singular_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return one orthonormal column for each of the largest singular ``values`` of B, which must be positive."""
    vectors = np.zeros((len(diagonal), len(values)))
    rng = np.random.default_rng(0)
    for index, value in enumerate(values):
        basis = vectors[:, :index]
        scaled = (diagonal / value, superdiagonal / value)
        vector = _TwistedFactorisation(*scaled, shift=1.0).null_vector()
        if np.linalg.norm(vector @ basis) > _CLUSTER_TOLERANCE * np.linalg.norm(vector):
            shifted_solver = _TwistedFactorisation(*scaled, _CLUSTER_SHIFT)
            vector = rng.normal(size=len(diagonal))
            for _ in range(_CLUSTER_STEPS):
                vector = shifted_solver.solve(_orthonormalise(vector, basis))
        vectors[:, index] = _orthonormalise(vector, basis)
    return vectors


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return ``n`` such that ``I - outer(n, n)`` reflects ``vector`` onto the first axis."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    reflector = vector / np.abs(vector).max()
    reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
    return reflector * np.sqrt(2 / (reflector @ reflector))


def _sweep_until_split(
    q: np.ndarray, e: np.ndarray, total_shift: float
) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Run dqds sweeps until an entry of ``e`` is negligible; return the qd array, total shift and that entry's index.

    Each shift stays a relative ``margin`` below an upper ``bound`` on the smallest eigenvalue. Whether the sweep
    succeeds or fails, the bound is at least halved. After a success, the margin is squared.
    """
    shift, bound, margin = 0.0, np.inf, 0.5
    while True:
        tolerance = EPSILON * total_shift
        negligible = np.flatnonzero(
            (e <= tolerance)
            & (np.sqrt(e) * np.sqrt(np.minimum(q[:-1], q[1:])) <= tolerance)
        )
        if len(negligible):
            return q, e, total_shift, negligible[-1]
        if result := _dqds_sweep(q.tolist(), e.tolist(), shift):
            q, e, min_pivot = result
            total_shift = total_shift + shift
            bound = min(bound - shift, min_pivot)
            margin = max(margin**2, EPSILON)
        else:
            bound, margin = shift, 0.5
        shift = bound * (1 - margin)


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Return the qd array with its eigenvalues reduced by ``shift``, and the minimum pivot.

    Return None if any pivot is negative.
    """
    pivot = min_pivot = q[0] - shift
    for index, off_diagonal in enumerate(e):
        if pivot < 0:
            return None
        q[index] = pivot + off_diagonal
        e[index], pivot = (
            off_diagonal / q[index] * q[index + 1],
            pivot / q[index] * q[index + 1] - shift,
        )
        min_pivot = min(min_pivot, pivot)
    q[-1] = pivot
    return None if pivot < 0 else (np.array(q), np.array(e), min_pivot)


class _TwistedFactorisation:
    """Factorisation of ``B.T @ B - shift * I``, eliminating from both ends to the row with the smallest twist pivot."""

    def __init__(self, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float):
        q = diagonal**2
        e = superdiagonal**2
        size = len(diagonal)
        from_top = np.full(size, -shift)
        from_bottom = np.full(size, q[-1] - shift)
        top_pivots = np.empty(size - 1)
        bottom_pivots = np.empty(size - 1)
        for i, j in zip(range(size - 1), reversed(range(size - 1))):
            top_pivots[i] = q[i] + from_top[i] or EPSILON**2
            from_top[i + 1] += from_top[i] / top_pivots[i] * e[i]
            bottom_pivots[j] = e[j] + from_bottom[j + 1] or EPSILON**2
            from_bottom[j] = from_bottom[j + 1] / bottom_pivots[j] * q[j] - shift
        twist_pivots = from_top + from_bottom + shift
        twist = self._twist = int(np.abs(twist_pivots).argmin())
        self._pivots = np.concatenate(
            [
                top_pivots[:twist],
                [twist_pivots[twist] or EPSILON**2],
                bottom_pivots[twist:],
            ]
        )
        # Each elimination step subtracts a multiple of an outer row from its inner neighbour.
        off_diagonal = diagonal[:-1] * superdiagonal
        self._steps = [
            (row, row + 1, off_diagonal[row] / self._pivots[row])
            for row in range(twist)
        ]
        self._steps += [
            (row, row - 1, off_diagonal[row - 1] / self._pivots[row])
            for row in range(size - 1, twist, -1)
        ]

    def null_vector(self) -> np.ndarray:
        """Return the eigenvector for ``shift``, assuming it is an eigenvalue."""
        return self._outwards(
            (np.arange(len(self._pivots)) == self._twist).astype(np.float64)
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the factored linear system for the right-hand side ``rhs``."""
        rhs = rhs.copy()
        for outer, inner, factor in self._steps:
            rhs[inner] -= factor * rhs[outer]
        return self._outwards(rhs / self._pivots)

    def _outwards(self, vector: np.ndarray) -> np.ndarray:
        for outer, inner, factor in reversed(self._steps):
            vector[outer] -= factor * vector[inner]
        return vector


def _orthonormalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalise ``vector`` against ``basis`` and normalise it. The second pass corrects rounding error."""
    for _ in range(2):
        vector = vector - basis @ (vector @ basis)
    return vector / np.linalg.norm(vector)
