"""Compact binary codes for vectors, and hash tables for Hamming-distance search within a single task.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chalkline.llm.words import expand_ranges

CODE_BITS = 64
N_TABLES = 4
SUBSTRING_BITS = CODE_BITS // N_TABLES
_ROTATION_ITERATIONS = 30


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix, zero-padding each row to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as binary codes whose Hamming distance is small when their inner product is large.

    Indexed vectors are divided by the maximum norm (``longest``) and lifted onto the unit sphere with an
    extra coordinate, which is 0 for queries. This reduces maximum inner product search to nearest neighbour
    search. A code consists of the sign bits of the lifted point after centring and a learned rotation.
    """

    longest: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float) -> "Coder":
        """Run PCA on the sample, then learn the rotation that minimizes quantization error (ITQ)."""
        points = _lift_to_unit_sphere(sample / max_norm)
        centre = points.mean(axis=0)
        points -= centre
        principal_axes = np.linalg.eigh(points.T @ points).eigenvectors[:, -CODE_BITS:]
        projected = points @ principal_axes
        rotation = _nearest_rotation(
            np.random.default_rng(0).normal(size=(principal_axes.shape[1], CODE_BITS))
        )
        for _ in range(_ROTATION_ITERATIONS):
            rotation = _nearest_rotation(projected.T @ np.sign(projected @ rotation))
        return cls(max_norm, centre, principal_axes @ rotation)

    @property
    def width(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.centre) - 1

    def row_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors for indexing."""
        return self._signs(_lift_to_unit_sphere(vectors / self.longest))

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode query vectors for searching."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return self._signs(
            np.pad(vectors / np.where(norms > 0, norms, 1), [(0, 0), (0, 1)])
        )

    def _signs(self, points: np.ndarray) -> np.ndarray:
        return (
            np.packbits((points - self.centre) @ self.rotation > 0, axis=1)
            .view(np.int64)
            .ravel()
        )


def substring_radius(radius: int, table: int) -> int:
    """Return the Hamming radius to search in one substring table. If negative, the table can be skipped.

    A code outside this radius in every table differs in more than ``radius`` bits, so there are no false negatives.
    """
    return (radius - table) // N_TABLES


class SubstringTable:
    """A hash table of codes bucketed by one substring. All codes must share its leading ``cell_bits`` bits."""

    def __init__(self, codes: np.ndarray, table: int, cell_bits: int):
        self.table = table
        self.bucket_bits = SUBSTRING_BITS - cell_bits
        self.cell = _extract_substring(int(codes[0]), table) >> self.bucket_bits
        buckets = _extract_substring(codes, table) % (1 << self.bucket_bits)
        self.rows = np.argsort(buckets, kind="stable")
        self.codes = codes[self.rows]
        self.sizes = np.bincount(buckets, minlength=1 << self.bucket_bits)
        self.starts = np.cumsum(self.sizes) - self.sizes
        n_bits_set = np.bitwise_count(np.arange(1 << self.bucket_bits))
        self.flips = [
            np.flatnonzero(n_bits_set <= n_bits) for n_bits in range(SUBSTRING_BITS + 1)
        ]

    def probe(self, code: int, radius: int) -> np.ndarray:
        """Return the row indices this table finds within ``radius`` of ``code``, excluding earlier tables' matches."""
        cell, bucket = divmod(
            _extract_substring(code, self.table), 1 << self.bucket_bits
        )
        remaining_radius = (
            substring_radius(radius, self.table) - (cell ^ self.cell).bit_count()
        )
        if remaining_radius < 0:
            return self.rows[:0]
        probe_buckets = self.flips[remaining_radius] ^ bucket
        indices, _ = expand_ranges(
            self.starts[probe_buckets], self.sizes[probe_buckets]
        )
        indices = indices[hamming_distances(self.codes[indices], code) <= radius]
        for prev_table in range(self.table):
            indices = indices[
                np.bitwise_count(
                    _extract_substring(self.codes[indices] ^ code, prev_table)
                )
                > substring_radius(radius, prev_table)
            ]
        return self.rows[indices]


def hamming_distances(codes: np.ndarray, code: int | np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between ``codes`` and ``code``."""
    return np.bitwise_count((codes ^ code).view(np.uint64))


def _extract_substring(codes, table: int):
    return codes >> SUBSTRING_BITS * table & (1 << SUBSTRING_BITS) - 1


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))]
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
