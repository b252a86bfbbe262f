"""Vectorized tokenization and hashing of text batches with NumPy, avoiding per-word Python loops."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa

NON_SPACE = r"[^\x20\x09-\x0D]"
# Digits, lowercase ASCII letters and all non-ASCII bytes.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_byte_class_table(*patterns: str) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of its first matching character class, or 0."""
    regexes = [re.compile(pattern) for pattern in patterns]
    return bytes(
        next((i for i, regex in enumerate(regexes, 1) if regex.match(chr(byte))), 0)
        for byte in range(256)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each polynomial sequence hash with the corresponding element of ``following``."""
    return hashes * _GOLDEN_RATIO + following.astype(np.uint64, copy=False)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the given ranges, and the range index of each value."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_indices))
        + (starts - np.cumsum(lengths) + lengths)[range_indices],
        range_indices,
    )


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    duplicate_positions = np.flatnonzero(np.diff(values[order]) == 0)
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_positions]] = mask[order[duplicate_positions + 1]] = True
    return mask


class TokenizedTexts:
    """A batch of ``texts`` tokenized into words, which are maximal runs of bytes with the same nonzero class.

    ``data`` holds the concatenated texts with a newline around each. Word ``i`` is
    ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` has the
    words from ``first[t]`` to ``first[t + 1]`` (exclusive). ``lower`` lowercases ASCII letters only.
    """

    def __init__(self, texts: pa.Array, class_table: bytes, lower: bool = False):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Trailing padding makes an 8-byte read safe at any offset within the texts.
        data = b"\n".join([b"", *encoded, b"\n" * 8])
        self.data = data.lower() if lower else data
        self.n_texts = len(encoded)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        byte_classes = self.classify(class_table)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_indices = np.flatnonzero(byte_classes[boundaries])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(self.n_texts), self.counts)

    def classify(self, class_table: bytes) -> np.ndarray:
        """Return the class of every byte in ``data``."""
        return np.frombuffer(self.data.translate(class_table), np.uint8)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each ``data[start:end]``, computed in 8-byte chunks."""
        lengths = ends - starts
        n_chunks = lengths // 8 + 1
        chunk_indices, span_indices = expand_ranges(np.zeros_like(starts), n_chunks)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = (
            uint64_view[starts[span_indices] + 8 * chunk_indices]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - 8 * chunk_indices, 8)]
        )
        sums = np.add.reduceat(
            splitmix64(chain(splitmix64(chunks), chunk_indices)),
            np.cumsum(n_chunks) - n_chunks,
        )
        return splitmix64(chain(sums, lengths))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    def grams(
        self, n: int, of: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every n-gram that lies within a single text.

        ``of`` optionally provides per-word values to hash instead of the words themselves.
        """
        values = self.hashes if of is None else of
        n_positions = max(len(values) - n + 1, 0)
        hashes = values[:n_positions]
        for offset in range(1, n):
            hashes = chain(hashes, values[offset : offset + n_positions])
        positions = np.flatnonzero(
            self.owner[:n_positions] == self.owner[n - 1 : n - 1 + n_positions]
        )
        return positions, splitmix64(hashes[positions])

    def in_repeated_gram(self, n: int) -> np.ndarray:
        """Return a boolean mask of the words covered by an n-gram that occurs more than once in the same text."""
        positions, hashes = self.grams(n)
        repeated_starts = positions[is_duplicated(chain(hashes, self.owner[positions]))]
        is_covered = np.zeros(len(self.starts), bool)
        for offset in range(n):
            is_covered[repeated_starts + offset] = True
        return is_covered

    def spell(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(2 * word_indices).cast(pa.string())
