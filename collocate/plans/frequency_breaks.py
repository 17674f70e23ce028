"""Years in which a word's use jumps to a lasting new level.

A word's yearly shares are divided into levels so that the squared distances to each
level's mean, weighted by the corpus's size in the year, plus a price for every break are
smallest.  The price grows with how much the word's share varies from one year to the next
anyway.  The best division up to a year extends the best division up to some earlier year,
so it is found exactly by dynamic programming, for many words at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.session import ensure_checkpoint_dir
from collocate.sources import records

SHORTEST = 10  # years a level lasts at least
PRICE = 3.0
PER_MILLION = 1_000_000.0

# Words are dealt into groups of about this many yearly counts.
GROUP_ROWS = 100_000
WORDS_AT_ONCE = 256


def level_starts(uses: np.ndarray, sizes: np.ndarray, shortest: int = SHORTEST) -> list[list[int]]:
    """Where each word's levels begin, the first one included.

    ``uses`` has a row per word and a column per year, ``sizes`` the corpus's size in each
    year, all above 0.  Fewer than ``2 * shortest`` years are one level.
    """
    words, years = uses.shape
    if years < 2 * shortest:
        return [[0]] * words
    shares = uses / sizes
    price = PRICE * np.log(years) * (np.diff(shares) ** 2 / (1 / sizes[1:] + 1 / sizes[:-1])).mean(1)
    total, n = (np.concatenate((np.zeros_like(x[..., :1]), x.cumsum(-1)), -1) for x in (uses, sizes))
    # The weighted distances of years s to t are the sum of uses²/size, which no division
    # changes, less (their uses)² / (their size).
    best = np.full((words, years + 1), np.inf)
    best[:, 0] = -price
    origin = np.zeros((words, years + 1), np.int64)
    for t in range(shortest, years + 1):
        cost = total[:, t, None] - total[:, : t - shortest + 1]
        cost *= cost
        cost /= n[: t - shortest + 1] - n[t]
        cost += best[:, : t - shortest + 1]
        origin[:, t] = cost.argmin(1)
        best[:, t] = cost[np.arange(words), origin[:, t]] + price
    found = []
    for word in range(words):
        starts, t = [], years
        while t:
            t = int(origin[word, t])
            starts.append(t)
        # A share that never varies has one level; its breaks would be free.
        found.append(starts[::-1] if price[word] > 0 else [0])
    return found


_BREAK = pa.schema([("corpus", pa.string()), ("word", pa.string()), ("year", pa.int32()), ("per_million_before", pa.float64()), ("per_million_after", pa.float64())])


def _breaks(uses: pa.Table, sizes: pa.Table) -> Iterator[tuple]:
    sizes = sizes.sort_by("year")
    years, n = sizes["year"].to_numpy(), sizes["n"].to_numpy().astype(float)
    uses = uses.filter(pc.is_in(uses["year"], sizes["year"].combine_chunks()))
    coded = uses["word"].combine_chunks().dictionary_encode()
    word, place, count = coded.indices.to_numpy(), np.searchsorted(years, uses["year"].to_numpy()), uses["count"].to_numpy()
    order = np.argsort(word, kind="stable")
    word, place, count = word[order], place[order], count[order]
    for first in range(0, len(coded.dictionary), WORDS_AT_ONCE):
        a, b = np.searchsorted(word, [first, first + WORDS_AT_ONCE])
        dense = np.zeros((min(WORDS_AT_ONCE, len(coded.dictionary) - first), len(years)))
        dense[word[a:b] - first, place[a:b]] = count[a:b]
        for i, starts in enumerate(level_starts(dense, n)):
            if len(starts) > 1:
                rates = np.add.reduceat(dense[i], starts) / np.add.reduceat(n, starts) * PER_MILLION
                name = coded.dictionary[first + i].as_py()
                yield from ((name, int(years[s]), rates[j], rates[j + 1]) for j, s in enumerate(starts[1:]))


def frequency_breaks(unigrams: DataFrame) -> DataFrame:
    """Breaks in the use of every word; ``unigrams``: corpus, word, year, count.

    See :func:`word_frequency_breaks`.  Groups of words meet their corpus's yearly sizes,
    one row a year, so no task holds more than one group.
    """
    ensure_checkpoint_dir(unigrams.sparkSession)
    uses = unigrams.groupBy("corpus", "word", "year").agg(F.sum("count").alias("count")).checkpoint()
    sizes = uses.groupBy("corpus", "year").agg(F.sum("count").alias("n")).filter("n > 0")
    groups = uses.count() // GROUP_ROWS + 4 * unigrams.sparkSession.sparkContext.defaultParallelism

    def find(uses: pa.Table, sizes: pa.Table) -> pa.Table:
        found = [(uses["corpus"][0].as_py(), *b) for b in _breaks(uses, sizes)] if len(uses) and len(sizes) else []
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True) if found else [[]] * len(_BREAK), _BREAK, strict=True)], schema=_BREAK)

    dealt = uses.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(groups)))
    everywhere = sizes.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    pairs = dealt.groupBy("corpus", "part").cogroup(everywhere.groupBy("corpus", "part"))
    return pairs.applyInArrow(find, "corpus string, word string, year int, per_million_before double, per_million_after double")


def word_frequency_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years in which each word's use changes level, and the level before and after.

    A series holds the years in which a corpus has words at all.  Levels last ten of these
    years or more; corpora of fewer than twenty have no breaks.  A word that does not occur
    in a year has a share of 0 there.  ``year`` is the first of the new level.  Columns:
    corpus, word, year, per_million_before, per_million_after.
    """
    return frequency_breaks(records.parse_unigrams(records.raw_unigrams(spark, data_dir)).select("corpus", "word", "year", "count"))
