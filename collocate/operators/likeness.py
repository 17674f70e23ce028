"""Rows of a sparse table that resemble each other, compared block by block.

Writing down every pair of rows that share an entry takes far more room than the table.
Here the rows are dealt into blocks, and each task compares the rows of two blocks in
memory and gives only the best pairs of each row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Profiles:
    """Some rows with their entries: ``keys`` (numbers below ``width``, ascending in a row) and ``weights``."""

    def __init__(self, sizes: np.ndarray, keys: np.ndarray, weights: np.ndarray, width: int, widely: int) -> None:
        self.sizes, self.keys, self.weights, self.width = sizes, keys, weights, width
        self.starts = np.cumsum(sizes) - sizes
        # The same entries by key, to look up who has one; those of many rows are left out.
        by_key = np.argsort(keys, kind="stable")
        self.owners, self.shares = np.repeat(np.arange(len(sizes)), sizes)[by_key], weights[by_key]
        holders = np.bincount(keys, minlength=width)
        self.first = np.cumsum(holders) - holders
        self.holders = np.where(holders <= widely, holders, 0)

    def row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[i], self.starts[i] + self.sizes[i])
        return self.keys[own], self.weights[own]

    def most_alike(self, keys: np.ndarray, weights: np.ndarray, most: int, but: int) -> np.ndarray:
        """The ``most`` rows, except row ``but``, most like the given one in entries that few rows have."""
        sizes = self.holders[keys]
        at = _ranges(self.first[keys], sizes)
        likeness = np.bincount(self.owners[at], self.shares[at] * np.repeat(weights, sizes), len(self.sizes))
        if but >= 0:
            likeness[but] = 0
        found = np.flatnonzero(likeness)
        if len(found) > most:
            least = np.partition(likeness[found], -most)[-most]
            above, equal = found[likeness[found] > least], found[likeness[found] == least]
            found = np.concatenate([above, equal[: most - len(above)]])
        return found

    def products(self, row: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Full inner products of ``row``, a weight for every key, with the rows ``found``.

        Added up in the order of keys, so they are the same in both directions.
        """
        sizes = self.sizes[found]
        at = _ranges(self.starts[found], sizes)
        return np.bincount(np.repeat(np.arange(len(found)), sizes), row[self.keys[at]] * self.weights[at], len(found))


def compare_blocks(rows: pa.Table, most: int, widely: int) -> pa.Table:
    """``corpus, word, neighbour, similarity`` of the pairs between two blocks, or within one.

    ``rows``: corpus, word, block, first_block, second_block, keys (ascending) and weights.
    """
    rows = rows.sort_by("word").combine_chunks()
    lists = rows["keys"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    # Numbers follow the order of the keys, so rows stay ascending.
    names, keys = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    weights = rows["weights"].combine_chunks().flatten().to_numpy()
    blocks = rows["block"].to_numpy()
    sides = []
    for block in np.unique(blocks):
        own = blocks == block
        entries = np.repeat(own, sizes)
        sides.append((np.flatnonzero(own), Profiles(sizes[own], keys[entries], weights[entries], len(names), widely)))
    within = rows["first_block"][0] == rows["second_block"][0]
    pairs, products = [], []
    dense = np.zeros(len(names))
    for (places, side), (other_places, other) in [(sides[0], sides[0])] if within else [sides, sides[::-1]] if len(sides) == 2 else []:
        for i, place in enumerate(places):
            own_keys, own_weights = side.row(i)
            found = other.most_alike(own_keys, own_weights, most, i if within else -1)
            if len(found):
                dense[own_keys] = own_weights
                products.append(other.products(dense, found))
                dense[own_keys] = 0
                pairs.append(np.minimum(place, other_places[found]) * len(blocks) + np.maximum(place, other_places[found]))
    pair, once = np.unique(np.concatenate([*pairs, np.empty(0, np.int64)]), return_index=True)
    similarity = np.concatenate([*products, np.empty(0)])[once]
    first, second = np.divmod(pair, max(len(blocks), 1))
    words = rows["word"].combine_chunks()
    both = np.concatenate([first, second])
    return pa.table({
        "corpus": rows["corpus"].combine_chunks().take(pa.array(np.zeros(len(both), np.int64))),
        "word": words.take(pa.array(both)), "neighbour": words.take(pa.array(np.concatenate([second, first]))),
        "similarity": np.concatenate([similarity, similarity]),
    })
