"""Counting quotient filters of word-id n-grams: exact counts in a few bytes each.

An n-gram of up to three word ids is packed into one number, which an invertible
permutation spreads evenly over its range.  The number is then cut in two.  The high part,
the quotient, is not stored: entries are sorted, and how many belong to each quotient is
enough.  The low part, the remainder, is stored in full, so nothing is lost and the n-gram
can be read back.  Sorted filters of several shards merge into one.  See Pandey et al.,
"A General-Purpose Counting Filter", SIGMOD 2017.

Filters are split into buckets by the highest bits of the permuted number.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from collocate.llm.words import mix, packed, unpacked

LONGEST = 3
MOST_ID_BITS = 31
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _u(x: int) -> np.uint64:
    return np.uint64(x & 0xFFFFFFFFFFFFFFFF)


def _ones(bits: int) -> np.uint64:
    return _u((1 << bits) - 1)


class Permutation(NamedTuple):
    """Packed n-grams of ids of ``id_bits`` bits, permuted and dealt into ``2**bucket_bits`` buckets.

    Numbers of over 64 bits have their ``high`` highest bits in an array of their own;
    these always belong to the bucket, so that within one a number has 64 bits at most.
    """

    id_bits: int
    bucket_bits: int

    @property
    def low_bits(self) -> int:
        return min(64, LONGEST * self.id_bits)

    @property
    def high(self) -> int:
        return LONGEST * self.id_bits - self.low_bits

    @property
    def own_bits(self) -> int:
        """Bits of a number within its bucket."""
        return LONGEST * self.id_bits - self.bucket_bits

    def dealt(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket and number there of each n-gram; ``a`` is 0 for pairs."""
        top = a >> _u(64 - 2 * self.id_bits) if self.high else np.zeros_like(a)
        low = a << _u(2 * self.id_bits) | b << _u(self.id_bits) | c
        if self.high:
            low ^= mix(top)
        half = _u((self.low_bits + 1) // 2)
        for factor in _FACTORS:
            low ^= low >> half
            low = low * _u(factor) & _ones(self.low_bits)
        low ^= low >> half
        if self.high:
            top ^= mix(low) >> _u(64 - self.high)
        spare = self.bucket_bits - self.high
        if spare == 0:
            return top, low
        return top << _u(spare) | low >> _u(self.low_bits - spare), low & _ones(self.low_bits - spare)

    def ids(self, bucket: int, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The n-grams that :meth:`dealt` put into ``bucket`` as ``numbers``."""
        spare = self.bucket_bits - self.high
        top = np.full(len(numbers), bucket >> spare, np.uint64)
        low = numbers | _u((bucket & ((1 << spare) - 1)) << (self.low_bits - spare)) if spare else numbers.copy()
        if self.high:
            top ^= mix(low) >> _u(64 - self.high)
        half = _u((self.low_bits + 1) // 2)
        for factor in reversed(_FACTORS):
            low ^= low >> half
            low = low * _u(pow(factor, -1, 1 << 64)) & _ones(self.low_bits)
        low ^= low >> half
        if self.high:
            low ^= mix(top)
        a = low >> _u(2 * self.id_bits)
        if self.high:
            a |= top << _u(64 - 2 * self.id_bits)
        return a, low >> _u(self.id_bits) & _ones(self.id_bits), low & _ones(self.id_bits)


def permutation(n_words: int, entries: int, per_bucket: int) -> Permutation:
    """One for ids up to ``n_words`` and about ``per_bucket`` of all ``entries`` in a bucket."""
    id_bits = max(n_words.bit_length(), 2)
    if id_bits > MOST_ID_BITS:
        raise ValueError(f"more than 2**{MOST_ID_BITS} words to count")
    buckets = max((entries // per_bucket).bit_length(), LONGEST * id_bits - 64, 0)
    return Permutation(id_bits, min(buckets, LONGEST * id_bits - 1))


def counted(numbers: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers in order, with how often each occurs or the sum of its ``counts``."""
    if counts is None:
        numbers = np.sort(numbers)
    else:
        order = np.argsort(numbers, kind="stable")  # merges runs that are sorted already
        numbers, counts = numbers[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], numbers[1:] != numbers[:-1]))) if len(numbers) else np.zeros(0, np.int64)
    if counts is None:
        return numbers[starts], np.diff(starts, append=len(numbers))
    return numbers[starts], np.add.reduceat(counts, starts) if len(starts) else counts


class Filter(NamedTuple):
    """Sorted numbers of ``bits`` bits with their counts, as compressed bytes."""

    n: int
    quotient_bits: int
    runs: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def of(cls, numbers: np.ndarray, counts: np.ndarray, bits: int) -> Filter:
        q = min(len(numbers).bit_length(), bits)
        left = bits - q
        quotients = numbers >> _u(left) if q else np.zeros(len(numbers), np.uint64)
        runs = np.bincount(quotients.astype(np.int64), minlength=1 << q).astype("<u4")
        remainders = (numbers & _ones(left)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-left // 8)]
        return cls(len(numbers), q, packed(runs), remainders.tobytes(), packed(counts.astype("<u8")))

    def entries(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        left = bits - self.quotient_bits
        runs = unpacked(self.runs, 1 << self.quotient_bits, "<u4")
        quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
        remainders = np.zeros((self.n, 8), np.uint8)
        remainders[:, : -(-left // 8)] = np.frombuffer(self.remainders, np.uint8).reshape(self.n, -1)
        numbers = remainders.view("<u8").ravel()
        if self.quotient_bits:
            numbers = numbers | quotients << _u(left)
        return numbers, unpacked(self.counts, self.n, "<u8").astype(np.int64)
