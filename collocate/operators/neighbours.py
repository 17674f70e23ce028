"""Words that differ by exactly one character, found without comparing all pairs.

Leave one character out of each word: two words are one edit apart exactly when they then
agree, either both without the character at one place (a replacement) or one of them
without a character and the other whole (an insertion or deletion).  So an equality join
on what is left finds them.  What is left is represented by a hash, as a word of n
characters has n such strings; pairs found are compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))

# Besides a place for replacements, what an entry is compared by.
_FIRST_LONGER, _SECOND_LONGER = -1, -2


def _left_out(words: pd.Series) -> pd.Series:
    """Hash of each word, then of the word without its 1st, 2nd, ... character."""
    longest = int(words.str.len().max()) if len(words) else 0
    powers = np.cumprod(np.append(np.uint64(1), np.full(longest, _BASE, np.uint64)))

    def hashes(word: str) -> np.ndarray:
        codes = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
        sums = np.append(np.uint64(0), np.cumsum(codes * powers[: len(codes)]))
        return np.append(sums[-1], sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE).view(np.int64)

    return words.map(hashes)


def _entries(words: DataFrame, word: str, whole: int, cut: int) -> DataFrame:
    """A row for each hash of a word and each way it may match; ``<word>_cut`` is the place left out.

    The word itself, which may be long, is replaced by ``<word>_id``.
    """
    hashes = F.pandas_udf(_left_out, "array<bigint>")(word)
    place = f"{word}_cut"
    ways = F.when(F.col(place) == 0, F.array(F.lit(whole))).otherwise(F.array(F.col(place), F.lit(cut)))
    rest = [c for c in words.columns if c != word]
    return words.select(*rest, F.xxhash64(word).alias(f"{word}_id"), F.posexplode(hashes).alias(place, "_hash")).withColumn("_way", F.explode(ways))


def _without(word: str) -> Column:
    place = F.col(f"{word}_cut")
    shorter = F.concat(F.substr(word, F.lit(1), place - 1), F.substr(word, place + 1))
    return F.when(place == 0, F.col(word)).otherwise(shorter)


def one_edit_apart(first: DataFrame, second: DataFrame, group: list[str], word: str, other: str) -> DataFrame:
    """Pairs of a row of ``first`` and one of ``second`` whose words are one edit apart.

    An edit inserts, deletes or replaces one character (code point).  ``first`` has its
    word in column ``word``, ``second`` in ``other``; both have the columns ``group``, in
    which pairs agree, and no others in common; both are read twice.  A pair may be found more than once, as
    several edits can lead from one word to the other.  Words must not be null.
    """
    left = _entries(first, word, _SECOND_LONGER, _FIRST_LONGER)
    right = _entries(second, other, _FIRST_LONGER, _SECOND_LONGER)
    found = left.join(right, [*group, "_hash", "_way"]).drop("_hash", "_way")
    for table, name in ((first, word), (second, other)):
        found = found.join(table.select(*group, name, F.xxhash64(name).alias(f"{name}_id")), [*group, f"{name}_id"])
    same = (F.col(word) != F.col(other)) & (_without(word) == _without(other))
    return found.filter(same).drop(*(f"{name}_{part}" for name in (word, other) for part in ("id", "cut")))
