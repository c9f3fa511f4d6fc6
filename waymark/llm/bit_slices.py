"""Bit-sliced arithmetic (Rinfret, O'Neil and O'Neil, 2001).

A column of non-negative integers is held as one bitmap per binary digit, least significant first.
In an array of such numbers the first axis is the digit and the last the 64-bit words of the bitmap,
so one machine instruction works on 64 rows.
"""

from dataclasses import dataclass

import numpy as np

WORD_BITS = 64


@dataclass(frozen=True)
class SlicedBlock:
    """Vectors in the order of their `ids`. `slices` has axes digit, attribute and word.

    Each attribute is stored less its smallest value, which is in `minima`.
    """

    ids: np.ndarray
    minima: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "SlicedBlock":
        """Slice one or more integer vectors, with as many digits as their range needs."""
        order = np.argsort(ids, kind="stable")
        minima = vectors.min(axis=0)
        raised = (vectors[order] - minima).T
        n_digits = max(1, int(raised.max(initial=0)).bit_length())
        slices = np.stack(
            [to_bitmaps(raised >> digit & 1) for digit in range(n_digits)]
        )
        return cls(ids[order], minima, slices)

    def top_k(
        self, weights: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row of `weights`, its k `allowed` vectors with the highest inner product.

        Returns the row of `weights`, the id and the product of each. Ties go to smaller ids.
        """
        sums = weighted_sums(self.slices, weights)
        certain, tied = map(from_bitmaps, select_top(sums, to_bitmaps(allowed), k))
        query, row = np.nonzero(certain | tied)
        # Tied rows agree in every digit, so the first of them by id take the places left.
        is_tied = tied[query, row]
        tied_before = np.cumsum(is_tied) - is_tied
        place = tied_before - tied_before[np.searchsorted(query, query)]
        chosen = ~is_tied | (place < k - np.count_nonzero(certain, axis=1)[query])
        query, row = query[chosen], row[chosen]
        # What was left out of the sums is the same for all rows. It is added in Python's integers,
        # so that only a product that itself passes 64 bits raises OverflowError.
        top = (1 << len(self.slices)) - 1
        exact = weights.astype(object)
        constants = exact @ self.minima.astype(object) + top * np.minimum(exact, 0).sum(
            axis=1
        )
        return (
            query,
            self.ids[row],
            (_values(sums, query, row) + constants[query]).astype(np.int64),
        )


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view("<u8")


def from_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """The flags of `to_bitmaps`, padded with False to whole words."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sum of bit-sliced numbers, by a ripple-carry adder over whole bitmaps."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    carry[:] = 0
    for digit, own in enumerate(left):
        either = own ^ right[digit] if digit < len(right) else own
        np.bitwise_xor(either, carry, out=total[digit])
        carry &= either
        if digit < len(right):
            carry |= own & right[digit]
    return total if carry.any() else total[:-1]


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row of `weights`, the bit-sliced sum of every attribute times its weight's size.

    Under a negative weight the attribute's complement is taken, which orders rows as the true sum
    does. Products are sums too: from the weights' highest bit down, the total is doubled and the
    attributes whose weight has that bit are added.
    """
    n_attributes = slices.shape[1]
    nothing = np.zeros((len(slices), 1, slices.shape[2]), np.uint64)
    terms = np.concatenate([slices, ~slices, nothing], axis=1)
    own_term = np.arange(n_attributes) + n_attributes * (weights < 0)
    sizes = np.abs(weights)
    total = zero = np.zeros((1, len(weights), slices.shape[2]), np.uint64)
    for bit in reversed(range(int(sizes.max(initial=0)).bit_length())):
        has_bit = sizes >> bit & 1
        picks = np.sort(np.where(has_bit, own_term, 2 * n_attributes), axis=1)
        picked = terms.take(picks[:, : max(1, has_bit.sum(axis=1).max())].T, axis=1)
        total = add(np.concatenate([zero, total]), _add_up(picked))
    return total


def select_top(
    sums: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the rows certainly among the k highest, and of those tied for the places left."""
    certain, tied = np.zeros_like(allowed), allowed
    for digit in sums[::-1]:
        ahead = certain | (tied & digit)
        too_many = np.bitwise_count(ahead).sum(axis=-1, keepdims=True) > k
        certain = np.where(too_many, certain, ahead)
        tied = tied & np.where(too_many, digit, ~digit)
    return certain, tied


def _add_up(terms: np.ndarray) -> np.ndarray:
    """The sum over the second axis, by adding one half to the other."""
    half, odd = divmod(terms.shape[1], 2)
    if not half:
        return terms[:, 0]
    total = _add_up(add(terms[:, :half], terms[:, half : 2 * half]))
    return add(total, terms[:, -1]) if odd else total


def _values(sums: np.ndarray, query: np.ndarray, row: np.ndarray) -> np.ndarray:
    digits = sums[:, query, row // WORD_BITS].view(np.int64) >> row % WORD_BITS & 1
    return (1 << np.arange(len(digits), dtype=object)) @ digits.astype(object)
