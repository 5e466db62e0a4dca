"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for unit vectors.

Each hash function rotates a vector and returns the nearest signed axis. The random rotation is
approximated by three rounds of random sign flips and fast Hadamard transforms (Andoni et al.,
"Practical and Optimal LSH for Angular Distance", 2015).
"""

import math
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS

_MIN_WIDTH = 64
_ROTATION_ROUNDS = 3
_CALIBRATION_PAIRS = 2_000
_MAX_BATCH_VALUES = 1 << 20


@dataclass(frozen=True)
class HashFamily:
    """LSH family for fixed-length vectors, with ``tables`` tables of ``hashes`` hashes each."""

    length: int
    hashes: int
    tables: int
    probes: int
    seed: int

    @property
    def width(self) -> int:
        """The padded vector dimension, a power of two."""
        return max(_MIN_WIDTH, 1 << (self.length - 1).bit_length())

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe. Probe 0 is the home bucket.

        Each other probe replaces one hash with a runner-up axis, smallest margin first.
        """
        return np.stack(
            [self._table(unit_vectors, table) for table in range(self.tables)], axis=1
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a sign-bit sketch of ``SKETCH_WORDS`` longs for each vector.

        For two vectors at angle a, the expected fraction of differing bits is a / pi.
        """
        rng = np.random.default_rng([self.seed, self.length])
        rotations = [
            self._rotate(unit_vectors, rng)
            for _ in range(math.ceil(SKETCH_BITS / self.width))
        ]
        signs = np.packbits(np.hstack(rotations)[:, :SKETCH_BITS] > 0, axis=1)
        return np.ascontiguousarray(signs).view(np.int64)

    def _table(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, self.length, table + 1])
        home_keys = np.zeros((len(unit_vectors), 1), np.int64)
        perturbations = []
        margins = []
        for _ in range(self.hashes):
            rotated = self._rotate(unit_vectors, rng)
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            top_coords = np.take_along_axis(rotated, axes, axis=1)
            keys = rng.integers(1 << 63, size=2 * self.width)[
                2 * axes + (top_coords > 0)
            ]
            home_keys ^= keys[:, :1]
            perturbations.append(keys[:, 1:] ^ keys[:, :1])
            margins.append(np.abs(top_coords[:, :1]) - np.abs(top_coords[:, 1:]))
        best_probes = np.argsort(np.hstack(margins), axis=1)[:, : self.probes - 1]
        return np.hstack(
            [
                home_keys,
                home_keys
                ^ np.take_along_axis(np.hstack(perturbations), best_probes, axis=1),
            ]
        )

    def _rotate(self, unit_vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        columns = np.zeros((self.width, len(unit_vectors)), np.float32)
        columns[: self.length] = unit_vectors.T
        for sign_flips in rng.choice(
            np.float32([-1, 1]), (_ROTATION_ROUNDS, self.width, 1)
        ):
            columns = hadamard_transform(columns * sign_flips)
        return columns.T


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n) time."""
    width = len(columns)
    for level in range(width.bit_length() - 1):
        upper, lower = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(width, -1) / columns.dtype.type(math.sqrt(width))


@cache
def choose_family(
    length: int,
    buckets: int,
    min_cosine: float,
    recall: float,
    probes: int,
    seed: int,
    extra_hashes: int = 0,
) -> HashFamily:
    """Choose a family with at least ``buckets`` per table that meets ``recall`` at ``min_cosine``.

    The per-table collision probability is estimated from random pairs at exactly that similarity.
    The random rotation makes it independent of the data, and closer pairs collide more often.
    """
    family = HashFamily(length, 1, 1, probes, seed)
    num_hashes = max(1, math.ceil(math.log(buckets, 2 * family.width)))
    family = replace(family, hashes=num_hashes + extra_hashes)
    rng, collisions = np.random.default_rng(seed), []
    trial_family = replace(family, length=family.width)
    batch_size = min(_CALIBRATION_PAIRS, max(1, _MAX_BATCH_VALUES // family.width))
    while len(collisions) < _CALIBRATION_PAIRS:
        first, noise = rng.standard_normal((2, batch_size, family.width))
        first = normalize_rows(first)
        orthogonal = normalize_rows(
            noise - (noise * first).sum(1, keepdims=True) * first
        )
        second = min_cosine * first + math.sqrt(1 - min_cosine**2) * orthogonal
        keys_a = trial_family.buckets(first)[:, 0]
        keys_b = trial_family.buckets(second)[:, 0]
        collisions.extend(
            ((keys_a == keys_b[:, :1]) | (keys_b == keys_a[:, :1])).any(1)
        )
    miss_rate = (len(collisions) - sum(collisions) + 1) / (len(collisions) + 2)
    return replace(family, tables=math.ceil(math.log(1 - recall, miss_rate)))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, scaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
