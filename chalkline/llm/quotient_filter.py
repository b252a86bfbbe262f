"""Counting quotient filters that store full remainders, so n-gram counts are exact and collision-free.

An n-gram's word ids are packed into 64-bit *limbs*, and the first limb is mixed with an
invertible hash to produce the n-gram's *fingerprint*. Its leading bits are the *quotient*,
which is stored implicitly in a bit vector. All other bits are the *remainder*.
Filters are immutable and bulk-built from sorted fingerprints, so they have no empty slots.

See Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter" (2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from chalkline.llm.words import chain, splitmix64

# The multipliers are odd, so they are invertible modulo any power of two.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Enough leading bits to partition even short n-grams across any number of tasks.
_MIN_HEAD_BITS = 32
_LARGE_COUNT = 255


def to_planes(numbers: np.ndarray, bits: int) -> bytes:
    """Serialize ``bits``-bit integers into the fewest possible byte planes, least significant plane first."""
    return (
        numbers.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : -(-bits // 8)]
        .T.tobytes()
    )


def from_planes(data: bytes, count: int) -> np.ndarray:
    """Deserialize ``count`` integers written by ``to_planes``."""
    byte_matrix = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(data, np.uint8).reshape(-1, count)
    ):
        byte_matrix[:, byte_index] = plane
    return byte_matrix.view("<u8").ravel()


@dataclass(frozen=True)
class NgramCodec:
    """Lossless codec between n-grams (``length`` word ids of ``id_bits`` bits each) and fingerprints.

    N-grams are represented as one array per position, and fingerprints as one row per limb.
    """

    length: int
    id_bits: int

    @property
    def widths(self) -> list[int]:
        """The bit width of each limb."""
        per_limb = 64 // self.id_bits
        head, *tails = (
            self.id_bits * min(per_limb, self.length - i)
            for i in range(0, self.length, per_limb)
        )
        return [max(head, _MIN_HEAD_BITS), *tails]

    def fingerprints(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Encode n-grams as fingerprints by packing their ids into limbs and mixing the first limb."""
        limbs = np.zeros((len(self.widths), len(ids[0])), np.uint64)
        for column, (limb, shift) in zip(ids, self._places()):
            limbs[limb] |= column << shift
        limbs[0] = self._scramble(
            limbs[0] ^ self._hash_of_tails(limbs), _HASH_MULTIPLIERS
        )
        return limbs

    def ids(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        """Decode fingerprints back into word ids."""
        inverses = [
            pow(multiplier, -1, 1 << 64) for multiplier in reversed(_HASH_MULTIPLIERS)
        ]
        limbs = [
            self._scramble(fingerprints[0], inverses)
            ^ self._hash_of_tails(fingerprints),
            *fingerprints[1:],
        ]
        return [
            limbs[limb] >> shift & _bit_mask(self.id_bits)
            for limb, shift in self._places()
        ]

    def _places(self) -> Iterator[tuple[int, int]]:
        for position in range(self.length):
            limb, slot = divmod(position, 64 // self.id_bits)
            yield limb, slot * self.id_bits

    def _hash_of_tails(self, limbs: np.ndarray) -> np.ndarray:
        hashes = np.zeros(limbs.shape[1], np.uint64)
        for tail in limbs[1:]:
            hashes = splitmix64(chain(hashes, tail))
        return hashes & _bit_mask(self.widths[0])

    def _scramble(self, heads: np.ndarray, multipliers: Sequence[int]) -> np.ndarray:
        """Apply an xorshift-multiply mix.

        The xorshift is its own inverse, so passing the inverse multipliers in reverse order undoes the mix.
        """
        shift = -(-self.widths[0] // 2)
        for multiplier in multipliers:
            heads = (heads ^ heads >> shift) * np.uint64(multiplier) & _bit_mask(
                self.widths[0]
            )
        return heads ^ heads >> shift


class Tally(NamedTuple):
    """Distinct fingerprints in ascending order, with their counts."""

    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, sort: str = "quicksort"
    ) -> "Tally":
        """Sum the counts by fingerprint. The input must not be empty."""
        order = np.argsort(fingerprints[0], kind=sort)
        changes = np.diff(fingerprints[:, order]) != 0
        if (changes[1:] & ~changes[0]).any():
            order = np.lexsort(fingerprints[::-1])
            changes = np.diff(fingerprints[:, order]) != 0
        group_starts = np.flatnonzero(np.append(True, changes.any(axis=0)))
        return cls(
            fingerprints[:, order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
        )

    @classmethod
    def merged(cls, filters: Sequence["QuotientFilter"]) -> "Tally":
        """Merge filters by summing their counts. Each decodes to a sorted run, which a stable sort merges cheaply."""
        fingerprints, counts = zip(
            *(quotient_filter.read() for quotient_filter in filters)
        )
        return cls.of(np.hstack(fingerprints), np.concatenate(counts), sort="stable")

    def filters(
        self, widths: Sequence[int], prefix_bits: int
    ) -> Iterator["QuotientFilter"]:
        """Yield one filter per distinct value of the leading ``prefix_bits`` bits."""
        bits = widths[0] - prefix_bits
        boundaries = np.flatnonzero(np.diff(self.fingerprints[0] >> bits)) + 1
        for start, end in pairwise([0, *boundaries, len(self.counts)]):
            yield QuotientFilter.of(
                Tally(self.fingerprints[:, start:end], self.counts[start:end]),
                bits,
                widths[1:],
            )


class QuotientFilter(NamedTuple):
    """Counts for ``size`` fingerprints whose first limb consists of ``prefix`` followed by ``bits`` more bits.

    ``occupieds`` has one bit per possible quotient, and ``run_ends`` marks the last remainder of each
    occupied quotient. Counters are one byte each; the few large counts are appended at full width.
    """

    prefix: int
    bits: int
    size: int
    occupieds: bytes
    run_ends: bytes
    remainders: list[bytes]
    counters: bytes

    @classmethod
    def of(
        cls, tally: Tally, bits: int, tail_widths: Sequence[int]
    ) -> "QuotientFilter":
        """Build a filter from sorted fingerprints and their counts."""
        (heads, *tails), counts = tally
        remainder_bits = _remainder_bits(bits, len(counts))
        quotients = (heads & _bit_mask(bits)) >> remainder_bits
        occupieds = np.zeros(1 << bits - remainder_bits, bool)
        occupieds[quotients] = True
        return cls(
            int(heads[0]) >> bits,
            bits,
            len(counts),
            np.packbits(occupieds).tobytes(),
            np.packbits(np.append(np.diff(quotients) != 0, True)).tobytes(),
            [
                to_planes(heads & _bit_mask(remainder_bits), remainder_bits),
                *map(to_planes, tails, tail_widths),
            ],
            np.minimum(counts, _LARGE_COUNT).astype(np.uint8).tobytes()
            + counts[counts >= _LARGE_COUNT].tobytes(),
        )

    def read(self) -> Tally:
        """Decode the fingerprints and counts. The k-th run of remainders belongs to the k-th occupied quotient."""
        occupieds, run_ends = (
            np.unpackbits(np.frombuffer(data, np.uint8))
            for data in (self.occupieds, self.run_ends)
        )
        run_lengths = np.diff(np.flatnonzero(run_ends), prepend=-1)
        quotients = np.repeat(np.flatnonzero(occupieds).astype(np.uint64), run_lengths)
        fingerprints = np.stack(
            [from_planes(limb, self.size) for limb in self.remainders]
        )
        fingerprints[0] |= quotients << _remainder_bits(
            self.bits, self.size
        ) | np.uint64(self.prefix << self.bits)
        counts = np.frombuffer(self.counters, np.uint8, self.size).astype(np.int64)
        counts[counts == _LARGE_COUNT] = np.frombuffer(
            self.counters[self.size :], np.int64
        )
        return Tally(fingerprints, counts)


def _remainder_bits(bits: int, size: int) -> int:
    """Return the remainder width that leaves between one and two possible quotients per fingerprint."""
    return max(bits - size.bit_length(), 0)


def _bit_mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)
