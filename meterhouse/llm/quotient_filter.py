"""A counting quotient filter (Pandey, Bender, Johnson and Patro, SIGMOD 2017), built in bulk."""

import struct
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from meterhouse.llm.support.arrays import sizes_to_bounds, concat_ranges, run_bounds

HEADER = "<BBQ"
MAX_LOAD = 0.95
MIN_REMAINDER_BITS = 2


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints, each ``quotient_bits + remainder_bits`` bits wide (at most 62).

    A fingerprint's high bits (the quotient) index its home slot, and only the remainder is stored.
    Remainders with the same quotient form a sorted run, starting at the first free slot at or after
    the home slot. The n-th set bit in ``occupied`` corresponds to the n-th set bit in ``run_ends``.
    Counts above one are encoded as digits after the remainder, in slots flagged in ``counters``,
    so a billion occurrences need one more slot than a single occurrence.
    """

    quotient_bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> Self:
        """Build a filter from fingerprints of width ``bits``, which need not be sorted."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(cls, filters: Iterable[Self], bits: int) -> Self:
        """Losslessly merge filters of any size, summing their counts.

        Each filter yields sorted fingerprints in slot order, so a stable sort just merges the runs.
        """
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="stable")
        group_starts = run_bounds(fingerprints[order])[:-1]
        totals = np.add.reduceat(counts[order], group_starts)
        return cls._of_sorted(fingerprints[order][group_starts], totals, bits)

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> Self:
        required_slots = int((len(counts) + np.count_nonzero(counts > 1)) / MAX_LOAD)
        quotient_bits = min(required_slots.bit_length(), bits - MIN_REMAINDER_BITS)
        remainder_bits = bits - quotient_bits
        mask = (1 << remainder_bits) - 1
        quotients = fingerprints >> remainder_bits

        n_digits = -(-np.frexp(counts - 1)[1] // remainder_bits)
        packed_offsets = sizes_to_bounds(1 + n_digits)[:-1]
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        last_positions = positions + n_digits
        n_slots = max(1 << quotient_bits, last_positions.max(initial=0) + 1)

        slots = np.zeros(n_slots, np.int64)
        occupied, run_ends, counters = np.zeros((3, n_slots), bool)
        digit_positions = concat_ranges(positions + 1, n_digits)
        digit_shifts = remainder_bits * concat_ranges(0, n_digits)
        slots[positions] = fingerprints & mask
        slots[digit_positions] = np.repeat(counts - 1, n_digits) >> digit_shifts & mask
        counters[digit_positions] = occupied[quotients] = True
        run_ends[last_positions[run_bounds(quotients)[1:] - 1]] = True
        return cls(quotient_bits, remainder_bits, slots, occupied, run_ends, counters)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        runs_ended = np.cumsum(self.run_ends) - self.run_ends
        positions = np.flatnonzero(
            (np.cumsum(self.occupied) > runs_ended) & ~self.counters
        )
        quotients = np.flatnonzero(self.occupied)[runs_ended[positions]]

        digit_positions = np.flatnonzero(self.counters)
        item_indices = np.searchsorted(positions, digit_positions) - 1
        digit_shifts = self.remainder_bits * (
            digit_positions - positions[item_indices] - 1
        )
        counts = np.ones(len(positions), np.int64)
        np.add.at(counts, item_indices, self.slots[digit_positions] << digit_shifts)
        return quotients << self.remainder_bits | self.slots[positions], counts

    def to_bytes(self) -> bytes:
        """Serialise the filter using three metadata bits and one byte-aligned remainder per slot."""
        slot_bytes = -(-self.remainder_bits // 8)
        slots = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :slot_bytes]
        flags = np.packbits([self.occupied, self.run_ends, self.counters])
        header = struct.pack(
            HEADER, self.quotient_bits, self.remainder_bits, len(self.slots)
        )
        return header + slots.tobytes() + flags.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise a filter written by :meth:`to_bytes`."""
        quotient_bits, remainder_bits, n_slots = struct.unpack_from(HEADER, data)
        slot_bytes = -(-remainder_bits // 8)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(HEADER))
        slots = np.zeros((n_slots, 8), np.uint8)
        slots[:, :slot_bytes] = body[: n_slots * slot_bytes].reshape(
            n_slots, slot_bytes
        )
        flags = (
            np.unpackbits(body[n_slots * slot_bytes :], count=3 * n_slots)
            .view(bool)
            .reshape(3, n_slots)
        )
        return cls(quotient_bits, remainder_bits, slots.view("<i8").ravel(), *flags)
