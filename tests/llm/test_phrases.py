"""Phrase mining against plain counting.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from collocate.llm.ngram_filters import Filter, Permutation, counted, permutation
from collocate.llm.phrase_mining import mined_phrases


def plain_phrases(rows, least, share, k):
    """The ranking by its definition, on ``(text, lang)`` rows."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(words[i : i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:-1], q[1:]) and 100 * b >= share * a for q, b in often.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (own[p[:i]] * own[p[i:]]), i, own[p[:i]], own[p[i:]]) for i in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:k], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["New", "york", "the", "é", "É", "x.y", "a\tb", "\x00", "ß", "end,", "of\n", "the", "the", " ", "w" * 500]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(60))), rng.choice(["en", "de", None, "und"])) for _ in range(300)]
    return rows + [(None, "en"), ("", None), (" ,.\n", "en"), ("only here", "fr"), ("the the " * 20_000, "de")] + [rows[0]] * 30


def test_phrases_equal_plain_counts(spark, texts):
    docs = spark.createDataFrame([(*r, 1, "clash") for r in texts], "text string, lang string, count int, word string").repartition(5)
    for least, share, k in ((10, 50, 2000), (3, 90, 7)):
        assert sorted(map(tuple, mined_phrases(docs, least, share, k).collect())) == plain_phrases(texts, least, share, k)


def test_no_texts(spark):
    assert mined_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert mined_phrases(spark.createDataFrame([("rare words", "en")], "text string, lang string")).collect() == []


@pytest.mark.parametrize("id_bits,bucket_bits", [(2, 0), (7, 3), (21, 5), (21, 0), (22, 2), (25, 14), (31, 29)])
def test_ngrams_come_back_from_filters(id_bits, bucket_bits):
    rng = np.random.default_rng(id_bits)
    grams = rng.integers(0, 1 << id_bits, (3, 500), np.uint64)
    grams = np.concatenate([grams, grams[:, :200], np.full((3, 9), (1 << id_bits) - 1, np.uint64)], axis=1)
    deal = Permutation(id_bits, bucket_bits)
    buckets, numbers = deal.dealt(*grams)
    assert buckets.max() < 1 << bucket_bits
    found = Counter()
    for bucket in np.unique(buckets):
        own = numbers[buckets == bucket]
        halves = [Filter.of(*counted(h), deal.own_bits).entries(deal.own_bits) for h in (own[::2], own[1::2]) if len(h)]
        merged, counts = counted(*(np.concatenate(x) for x in zip(*halves, strict=True)))
        found.update(dict(zip(zip(*(x.tolist() for x in deal.ids(int(bucket), merged)), strict=True), counts.tolist(), strict=True)))
    assert found == Counter(zip(*grams.tolist(), strict=True))


def test_buckets_grow_with_the_entries():
    assert permutation(1000, 10, 1 << 20).bucket_bits == 0
    assert permutation(1000, 1 << 30, 1 << 20).bucket_bits == 11
    assert permutation(1 << 28, 10, 1 << 20).bucket_bits == 3 * 29 - 64
    with pytest.raises(ValueError):
        permutation(1 << 31, 10, 10)
