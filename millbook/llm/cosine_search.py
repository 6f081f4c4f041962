"""Locality-sensitive hashing (LSH) and candidate pair filtering for cosine similarity search.

Embeddings are rarely zero-centred, so they all point in similar directions from the origin. Each vector is therefore
represented by its residual from the *centre* of its pool, split into a *radius* and a *direction*. Two unit vectors meet
the cosine threshold if and only if their Euclidean distance is small enough, and distance is translation invariant, so
the choice of centre affects only performance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from millbook.llm.arrays import sizes_to_offsets
from millbook.llm.binary_codes import BinaryCoder

#: Sentinel cell id for a vector that is not indexed in a hash table.
NO_CELL = -1

# Allows for single-precision rounding error in squared distances.
_ROUNDING_TOLERANCE = 1e-4
# A vector this close to the centre has no well-defined direction.
_EPSILON = 1e-9


@dataclass(frozen=True)
class CosineSearch:
    """Approximate search for vector pairs with a cosine similarity of at least ``threshold``.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no cell (LSH bucket). More similar
    pairs are missed far less often. A pair is verified exactly unless one of its estimates is more than ``deviations``
    standard errors below the required value.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    deviations: float = 6.0
    cell_size: int = 512
    block_size: int = 1024
    seed: int = 0
    #: Approximate maximum number of vectors sampled to fit the clusters of a large label.
    sample_size: int = 2048
    _coders: dict[int, BinaryCoder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must lie between 0 and 1")

    def record(self, dimension: int) -> np.dtype:
        """Return the dtype of an encoded vector: direction ``code``, ``radius`` and ``sine`` of its maximum angle."""
        return np.dtype(
            [
                ("code", self._coder(dimension).record),
                ("radius", "<f4"),
                ("sine", "<f4"),
            ]
        )

    def encode(self, unit_vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a record, given either one centre per vector or a single shared centre."""
        directions, radii, angles = self._seen_from(centres, unit_vectors)
        records = np.empty(len(unit_vectors), self.record(unit_vectors.shape[1]))
        records["code"] = self._coder(unit_vectors.shape[1]).encode(directions)
        records["radius"], records["sine"] = radii, np.sin(
            np.minimum(angles, math.pi / 2)
        )
        return records

    def cells(
        self, unit_vectors: np.ndarray, centres: np.ndarray, planes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash vectors with ``planes`` hyperplanes per table, returning per-vector offsets and the flattened cell ids.

        The hyperplanes pass through the centre. Vectors closer to it are more likely to be separated from a neighbour,
        so they are indexed in more tables. Those for which no number of tables would suffice fall back to the single
        cell of table 0.
        """
        directions, _, angles = self._seen_from(centres, unit_vectors)
        if not planes:
            return np.arange(len(unit_vectors) + 1), np.zeros(
                len(unit_vectors), np.int64
            )
        angle_limit = max(math.pi / 4, 1.25 * math.acos(self.threshold))
        collision_probs = (1 - angles.clip(_EPSILON, angle_limit) / math.pi) ** planes
        num_tables = 1 + np.ceil(
            math.log(self.miss_rate) / np.log1p(-collision_probs)
        ).astype(np.int64)

        offsets = sizes_to_offsets(num_tables)
        rng = np.random.default_rng([self.seed, planes, 1])
        cells = np.empty(offsets[-1], np.int64)
        cells[offsets[:-1]] = np.where(angles > angle_limit, 0, NO_CELL)
        for table in range(1, num_tables.max()):
            normals = rng.standard_normal((unit_vectors.shape[1], planes))
            rows = np.flatnonzero(num_tables > table)
            cells[offsets[rows] + table] = (directions[rows] @ normals > 0) @ (
                1 << np.arange(planes)
            )
        return offsets, cells

    def undecided(
        self, records: np.ndarray, others: np.ndarray, dimension: int
    ) -> np.ndarray:
        """Return a mask of candidate pairs, where the upper confidence bounds of both estimates meet the threshold."""
        forward = self._may_reach(records, others, dimension)
        return (
            forward
            & (
                forward
                if others is records
                else self._may_reach(others, records, dimension)
            ).T
        )

    @property
    def reach(self) -> float:
        """Half the Euclidean distance between two unit vectors exactly at the threshold."""
        return math.sqrt(self._squared_distance) / 2

    @property
    def _squared_distance(self) -> float:
        return 2 - 2 * self.threshold

    def _coder(self, dimension: int) -> BinaryCoder:
        if dimension not in self._coders:
            self._coders[dimension] = BinaryCoder(dimension, self.seed)
        return self._coders[dimension]

    def _seen_from(
        self, centres: np.ndarray, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each residual's direction, radius and maximum angle to the residual of any matching vector."""
        residuals = unit_vectors - centres
        residuals[np.linalg.norm(residuals, axis=1) < _EPSILON] = _EPSILON
        radii = np.linalg.norm(residuals, axis=1)
        # The angle peaks at the tangent to the ball of matching vectors, unless no unit vector is that close to the centre.
        tangent_sq = radii**2 - self._squared_distance
        min_radii = np.maximum(1 - np.linalg.norm(centres, axis=-1), _EPSILON)
        neighbour_radii = np.maximum(np.sqrt(np.maximum(tangent_sq, 0)), min_radii)
        angles = np.arccos(
            ((tangent_sq + neighbour_radii**2) / (2 * radii * neighbour_radii)).clip(
                -1, 1
            )
        )
        return residuals / radii[:, None], radii, angles

    def _may_reach(
        self, records: np.ndarray, queries: np.ndarray, dimension: int
    ) -> np.ndarray:
        coder = self._coder(dimension)
        radii = records["radius"][:, None]
        query_radii = queries["radius"]
        bounds = coder.estimate(records["code"], queries["code"])
        bounds += self.deviations * coder.standard_errors(
            records["code"], queries["code"], records["sine"]
        )
        return (
            2 * radii * query_radii * bounds
            >= radii**2 - self._squared_distance - _ROUNDING_TOLERANCE + query_radii**2
        )
