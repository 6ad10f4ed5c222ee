"""Batched ridge regression: one small problem per user or movie in a block of ratings."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np

from reelrank.kernels.arrays import iter_groups, find_runs, iter_slices

Solutions = tuple[np.ndarray, np.ndarray, np.ndarray]

_VALUES_PER_CHUNK = 1 << 16
_MAX_PENDING_VALUES = 1 << 23

# Relative jitter added to the diagonal so the fast Cholesky path handles most singular matrices.
_DIAGONAL_JITTER = 1e-13


class Equations(NamedTuple):
    """Linear equations ``vectors[slot] . x[owner] = target``, where an owner is a user or movie.

    Each row initially represents one rating. ``counts`` tracks how many ratings the rows represent
    after condensing, because the regularization penalty scales with that number.
    """

    owners: np.ndarray
    slots: np.ndarray
    targets: np.ndarray
    counts: np.ndarray
    vectors: np.ndarray


def from_ratings(
    owners: np.ndarray,
    vector_indices: np.ndarray,
    ratings: np.ndarray,
    vectors: np.ndarray,
) -> Equations:
    """Build one equation per rating."""
    return Equations(
        owners, vector_indices, ratings, np.ones(len(owners), dtype=np.int64), vectors
    )


class TriangularSystems(NamedTuple):
    """Each owner's equations reduced to a triangular system with ``n_factors + 1`` rows.

    ``triangles`` stores only the upper triangle, since the remaining entries are zero.
    """

    owners: np.ndarray
    counts: np.ndarray
    targets: np.ndarray
    triangles: np.ndarray

    def equations(self) -> Equations:
        """Expand the packed triangular systems into equation rows."""
        n_owners, n_rows = self.targets.shape
        n_factors = n_rows - 1
        systems = np.zeros((n_owners, n_rows * n_factors), dtype=self.triangles.dtype)
        for system, triangle in zip(systems, self.triangles):
            system[_upper_triangle_indices(n_factors)] = triangle
        counts = np.zeros(self.targets.shape, dtype=np.int64)
        counts[:, 0] = self.counts
        return Equations(
            owners=np.repeat(self.owners, n_rows),
            slots=np.arange(self.targets.size),
            targets=self.targets.ravel(),
            counts=counts.ravel(),
            vectors=systems.reshape(-1, n_factors),
        )


class RatingBlock(NamedTuple):
    """All ratings for a block of users, sorted by user and encoded in a few bytes each."""

    user_ids: np.ndarray
    user_sizes: np.ndarray
    movie_ids: np.ndarray
    movie_slots: np.ndarray
    marks: np.ndarray
    mark_slots: np.ndarray

    @property
    def user_slots(self) -> np.ndarray:
        """The index into ``user_ids`` for each rating."""
        return np.repeat(np.arange(len(self.user_ids), dtype=np.int32), self.user_sizes)

    @property
    def ratings(self) -> np.ndarray:
        """The decoded rating values."""
        return self.marks[self.mark_slots]


def index_ratings(
    users: np.ndarray, movies: np.ndarray, ratings: np.ndarray
) -> RatingBlock:
    """Encode users, movies and rating values as a block. The input must be sorted by user."""
    starts, sizes = find_runs(users)
    return RatingBlock(
        users[starts], _downcast(sizes), *_factorize(movies), *_factorize(ratings)
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    uniques, codes = np.unique(values, return_inverse=True)
    return uniques, _downcast(codes)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def user_equations(block: RatingBlock, movie_vectors: np.ndarray) -> Equations:
    """Build the block's per-user equations from the vectors of its ``movie_ids``."""
    owners = np.repeat(block.user_ids, block.user_sizes)
    return from_ratings(
        owners, block.movie_slots.astype(np.int32), block.ratings, movie_vectors
    )


def movie_equations(block: RatingBlock, user_vectors: np.ndarray) -> Equations:
    """Build the block's per-movie equations from the vectors of its ``user_ids``."""
    order = np.argsort(block.movie_slots, kind="stable")
    owners = block.movie_ids[block.movie_slots[order]]
    return from_ratings(
        owners, block.user_slots[order], block.ratings[order], user_vectors
    )


def select(equations: Equations, rows: np.ndarray | slice) -> Equations:
    """Select the given rows, keeping one copy of each vector they reference."""
    owners, vector_indices, targets, counts, vectors = equations
    used_indices, vector_indices = np.unique(vector_indices[rows], return_inverse=True)
    return Equations(
        owners[rows],
        vector_indices,
        targets[rows],
        counts[rows],
        vectors.take(used_indices, axis=0),
    )


def combine(parts: list[Equations]) -> Equations:
    """Concatenate sets of equations, offsetting their vector indices."""
    offsets = np.cumsum([0] + [len(part.vectors) for part in parts])
    shifted = [
        part._replace(slots=part.slots + offset) for part, offset in zip(parts, offsets)
    ]
    return Equations(*(np.concatenate(arrays) for arrays in zip(*shifted)))


def max_condensed_rows(n_factors: int) -> int:
    """Return the maximum number of rows per owner after :func:`condense`."""
    return max(n_factors + 1, _max_uncondensed_rows(n_factors))


def _max_uncondensed_rows(n_factors: int) -> int:
    """Return the row count up to which condensing saves no memory or is not worth the cost."""
    return max(n_factors // 2, min(2 * (n_factors + 1), 32))


def condense(equations: Equations) -> Equations:
    """Reduce each high-volume owner to a smaller system with the same least-squares solution.

    The triangular factor of an owner's normal equations has ``n_factors + 1`` rows regardless of
    the number of ratings. Condensed rows can be combined with others and condensed again.
    """
    accumulator = EquationAccumulator(max_rows=0)
    accumulator.add(equations)
    return accumulator.total()


class EquationAccumulator:
    """Accumulates equations with memory usage bounded by the number of owners.

    After every ``max_rows`` new rows, each high-volume owner's rows are aggregated into its running
    normal equations and removed from the buffer.
    """

    def __init__(self, max_rows: int) -> None:
        self._max_rows = max_rows
        self._parts: list[Equations] = []
        self._sums: dict[int, np.ndarray] = {}
        self._counts: Counter[int] = Counter()
        self._n_new_rows = self._n_new_values = 0

    def __bool__(self) -> bool:
        return bool(self._parts)

    @property
    def n_values(self) -> int:
        """The total number of elements in the buffered vectors and accumulated Gram matrices."""
        n_gram_values = len(self._sums) * len(next(iter(self._sums.values()), ()))
        return n_gram_values + sum(part.vectors.size for part in self._parts)

    def add(self, part: Equations) -> None:
        """Buffer new equations, aggregating when a buffer limit is exceeded."""
        self._parts.append(part)
        self._n_new_rows += len(part.owners)
        self._n_new_values += part.vectors.size
        if (
            self._n_new_rows > self._max_rows
            or self._n_new_values > _MAX_PENDING_VALUES
        ):
            self._sum_busy_rows()

    def split(self) -> tuple[Equations, np.ndarray]:
        """Return low-volume owners' rows, and high-volume owners' ids to pass to :meth:`roots`."""
        if self._n_new_rows:
            self._sum_busy_rows()
        return self._rows(), self._busy_owners()

    def roots(self, owners: np.ndarray) -> TriangularSystems:
        """Factor the normal equations of the given high-volume owners into triangular systems."""
        vectors = self._parts[0].vectors
        width = vectors.shape[1] + 1
        targets = np.empty((len(owners), width))
        triangles = np.empty(
            (len(owners), len(_upper_triangle_indices(width - 1))), dtype=vectors.dtype
        )
        for i, owner in enumerate(owners.tolist()):
            root = _gram_root(self._sums[owner], width)
            targets[i] = root[:, -1]
            triangles[i] = root[:-1, :-1].take(_upper_triangle_indices(width - 1))
        counts = np.array(
            [self._counts[owner] for owner in owners.tolist()], dtype=np.int64
        )
        return TriangularSystems(owners, counts, targets, triangles)

    def total(self) -> Equations:
        """Return equations with the same solution as all equations added so far."""
        if not self._sums:
            return self._rows()
        return combine([*self._parts, self.roots(self._busy_owners()).equations()])

    def _rows(self) -> Equations:
        if len(self._parts) > 1:
            self._parts = [combine(self._parts)]
        return self._parts[0]

    def _busy_owners(self) -> np.ndarray:
        return np.fromiter(self._sums, dtype=np.int64, count=len(self._sums))

    def _sum_busy_rows(self) -> None:
        owners, vector_indices, targets, counts, vectors = equations = self._rows()
        order = np.argsort(owners, kind="stable")
        starts, sizes = find_runs(owners[order])
        owner_ids = owners[order[starts]]
        n_ratings = np.add.reduceat(counts[order], starts)
        is_high_volume = (sizes > _max_uncondensed_rows(vectors.shape[1])) | np.isin(
            owner_ids, self._busy_owners()
        )
        vector_indices = vector_indices[order]
        targets = targets[order]
        high_volume_columns = (
            column[is_high_volume].tolist()
            for column in (owner_ids, n_ratings, starts, starts + sizes)
        )
        for owner, count, start, end in zip(*high_volume_columns):
            gram = _gram_triangle(
                vectors, vector_indices[start:end], targets[start:end]
            )
            if owner in self._sums:
                self._sums[owner] += gram
            else:
                self._sums[owner] = gram
            self._counts[owner] += count
        self._parts = [select(equations, order[np.repeat(~is_high_volume, sizes)])]
        self._n_new_rows = self._n_new_values = 0


@cache
def _upper_triangle_indices(width: int) -> np.ndarray:
    """Return the flat indices of a square matrix's upper triangle, including the diagonal."""
    return np.flatnonzero(np.tri(width, dtype=bool).T)


def _gram_triangle(
    vectors: np.ndarray, vector_indices: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the upper triangle of ``A'A``, where each row of ``A`` is a vector and its target."""
    width, gram = vectors.shape[1] + 1, None
    for chunk in iter_slices(len(vector_indices), _VALUES_PER_CHUNK // width):
        design = np.concatenate(
            [vectors.take(vector_indices[chunk], axis=0), targets[chunk, None]], axis=1
        )
        gram = design.T @ design if gram is None else gram + design.T @ design
    return gram.take(_upper_triangle_indices(width))


def _gram_root(triangle: np.ndarray, width: int) -> np.ndarray:
    """Return an upper triangular ``R`` such that ``R'R`` has the given upper triangle."""
    gram = np.zeros((width, width))
    gram.ravel()[_upper_triangle_indices(width)] = triangle
    try:
        return np.linalg.cholesky(
            (gram + np.diag(gram.diagonal() * _DIAGONAL_JITTER)).T
        ).T
    except np.linalg.LinAlgError:
        eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="U")
        return np.linalg.qr(
            np.sqrt(eigenvalues.clip(min=0))[:, None] * eigenvectors.T, mode="r"
        )


def solve(
    equations: Equations, penalty: float, base_gram: np.ndarray | None = None
) -> Solutions:
    """Return each owner's id, rating count and ridge solution, sorted by id.

    The solution ``x`` minimizes the sum of squared errors plus ``penalty * count * |x|^2``, plus
    ``x . base_gram . x`` if that matrix is given.
    """
    owners, vector_indices, targets, counts, vectors = equations
    n_factors = vectors.shape[1]
    order = np.argsort(owners, kind="stable")
    starts, sizes = find_runs(owners[order])
    n_ratings = np.add.reduceat(counts[order], starts)
    solutions = np.empty((len(starts), n_factors))
    for size, owner_indices in iter_groups(sizes):
        values_per_owner = n_factors * (
            size if base_gram is None else max(size, n_factors)
        )
        for chunk in iter_slices(
            len(owner_indices), _VALUES_PER_CHUNK // values_per_owner
        ):
            batch_indices = owner_indices[chunk]
            rows = order[starts[batch_indices, None] + np.arange(size)]
            design = vectors.take(vector_indices[rows], axis=0).astype(
                np.float64, copy=False
            )
            penalties = penalty * n_ratings[batch_indices]
            solutions[batch_indices] = _solve_batch(
                design, targets[rows, None], penalties, base_gram
            )
    return owners[order[starts]], n_ratings, solutions


def _solve_batch(
    design: np.ndarray,
    targets: np.ndarray,
    penalties: np.ndarray,
    base_gram: np.ndarray | None,
) -> np.ndarray:
    """Solve a batch of equally sized ridge problems in primal or dual form, whichever is smaller.

    Most users have far fewer ratings than the model has factors. The dual form has one unknown per
    rating rather than per factor, which saves nearly all of the computation. It is only used when
    there is no ``base_gram``.
    """
    design_t = design.transpose(0, 2, 1)
    if base_gram is None and design.shape[1] < design.shape[2]:
        return (design_t @ _solve_regularized(design @ design_t, penalties, targets))[
            :, :, 0
        ]
    grams = design_t @ design
    if base_gram is not None:
        grams += base_gram
    return _solve_regularized(grams, penalties, design_t @ targets)[:, :, 0]


def _solve_regularized(
    grams: np.ndarray, penalties: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    np.einsum("gii->gi", grams)[:] += penalties[:, None]
    try:
        return np.linalg.solve(grams, rhs)
    except np.linalg.LinAlgError:
        # An extreme rating can inflate vector norms until the penalty is lost to rounding.
        return np.linalg.pinv(grams, hermitian=True) @ rhs


def running_predictions(
    vectors: np.ndarray, ratings: np.ndarray, start_row: int, penalty: float
) -> np.ndarray:
    """Predict one owner's ratings from ``start_row`` onward, fitting each on all preceding rows."""
    gram = vectors[:start_row].T @ vectors[:start_row]
    rhs = ratings[:start_row] @ vectors[:start_row]
    predictions = np.full(len(ratings), np.nan)
    for row in range(start_row, len(ratings)):
        vector = vectors[row]
        if row:
            penalties = np.array([penalty * row])
            coefficients = _solve_regularized(
                gram[None].copy(), penalties, rhs[None, :, None]
            )
            predictions[row] = vector @ coefficients.ravel()
        gram += vector[:, None] * vector
        rhs += ratings[row] * vector
    return predictions[start_row:]


def pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays into one opaque binary value for Spark to cache or shuffle."""
    return pickle.dumps(list(arrays), pickle.HIGHEST_PROTOCOL)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize :func:`pack` output. Only for values produced by tasks of the same job."""
    return pickle.loads(packed)
