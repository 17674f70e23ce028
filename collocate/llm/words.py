"""Hashes of words and of word windows, computed for whole batches of texts.

Words are runs of characters other than ASCII white space (space, tab, LF, VT,
FF, CR).  ``bytes.split()`` separates exactly there, so texts are handled as
UTF-8 bytes and no word ever becomes a Python object of its own beyond the
split: all hashing is array arithmetic modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in groups of about this many bytes, which bounds the memory
# of the work arrays (some 60 bytes per byte of text) whatever the batch size.
GROUP_BYTES = 1 << 20

_random = np.random.default_rng(20_240_229)
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. base ** (size - 1)`` modulo 2**64, kept for later calls."""
    table = _tables.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, GROUP_BYTES + (1 << 16)), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        _tables[base] = table
    return table[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(_STEP)
    h ^= h >> np.uint64(29)
    h *= np.uint64(_BASE)
    h ^= h >> np.uint64(32)
    return h


def _hash_group(joined: bytes) -> np.ndarray:
    """Hashes of the words of a text whose words are separated by one space."""
    buf = np.frombuffer(joined, np.uint8)
    spaces = np.flatnonzero(buf == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(buf)]))
    sums = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[buf] * _powers(_BASE, len(buf)), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(buf))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, in order, and each text's word count.

    A null text has no words.
    """
    counts = np.zeros(len(texts), np.int64)
    hashes, group, size = [], [], 0
    for i, text in enumerate(texts):
        words = text.split() if text else []
        if not words:
            continue
        counts[i] = len(words)
        group.append(b" ".join(words))
        size += len(group[-1])
        if size >= GROUP_BYTES:
            hashes.append(_hash_group(b" ".join(group)))
            group, size = [], 0
    if group:
        hashes.append(_hash_group(b" ".join(group)))
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), counts


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, ignoring text borders."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total *= np.uint64(_STEP)
        total += hashes[j : j + n]
    return mix(total)


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Index of each text's first word among the words of all texts."""
    return np.concatenate(([0], np.cumsum(counts)))[: len(counts)]


def inside(counts: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words, of those ``window_hashes`` gives, lie in one text."""
    total = int(counts.sum())
    left = np.repeat(np.cumsum(counts), counts) - np.arange(total)  # words from here to the text's end
    return left[: max(0, total - size + 1)] >= size


def groups(batch_sizes: list[int], most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``most``; at least one item each."""
    start = total = 0
    for i, size in enumerate(batch_sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(batch_sizes):
        yield slice(start, len(batch_sizes))


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """A string or binary column as UTF-8 bytes."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def packed(values: np.ndarray) -> bytes:
    """An integer array as compressed bytes; sorted or repeating values pack well."""
    return pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def rows(found: list[tuple], schema: pa.Schema) -> pa.Table:
    """Tuples as an Arrow table."""
    columns = zip(*found, strict=True) if found else [[]] * len(schema)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
