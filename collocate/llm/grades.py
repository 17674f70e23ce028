"""Expected grade of every text, from a cumulative-link model of graded examples.

The model is ordinal regression: one weight per hashed word, shared by all grades, and
an ordered threshold between each grade and the next.  With ``s`` the summed weights of
a text's distinct words, the chance of a grade above ``k`` is ``sigmoid(s - t[k])``.

It is fitted in one task on a sample of ``SAMPLE`` examples at most, which bounds the
task's memory and time whatever the corpus; its weights, 1 MB, then score all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm import words as W
from collocate.tables import DOCUMENTS, read_table

SAMPLE = 12_000
BITS = 18
STEPS = 1200
SHRINK = 0.001
BATCH = 128
GROUP_BYTES = 1 << 20


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed distinct words of each text, in lower case, and their number by text."""
    hashes, counts = W.word_hashes([t.lower() if t else t for t in texts])
    slots = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    key = np.unique((np.repeat(np.arange(len(texts)), counts) << BITS) | slots)
    return (key & ((1 << BITS) - 1)).astype(np.int32), np.bincount(key >> BITS, minlength=len(texts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sums(weights: np.ndarray, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(weights[slots], dtype=np.float64)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def fit(slots: np.ndarray, counts: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and the ``n_grades - 1`` thresholds, by AdaGrad on the negative log-likelihood.

    Rare grades count as much as frequent ones in total.
    """
    weights, squares = np.zeros(1 << BITS), np.full(1 << BITS, 1e-6)
    thresholds = np.linspace(-1, 1, n_grades - 1)
    t_squares = np.full(n_grades - 1, 1e-6)
    share = np.bincount(grades, minlength=n_grades)
    importance = np.where(share > 0, len(grades) / np.maximum(share, 1) / max(1, (share > 0).sum()), 0)[grades]
    starts, random = np.cumsum(counts) - counts, np.random.default_rng(7)
    batches = max(1, len(grades) // BATCH)
    for _ in range(-(-steps // batches)):
        for batch in np.array_split(random.permutation(len(grades)), batches):
            own, n = grades[batch], counts[batch]
            slot = slots[np.repeat(starts[batch] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            score = _sums(weights, slot, n)
            edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
            low, high = _sigmoid(score - edges[own]), _sigmoid(score - edges[own + 1])  # chances above the grade's borders
            low, high = np.where(own == 0, 1.0, low), np.where(own == n_grades - 1, 0.0, high)
            # d/ds of -log(low - high) is low + high - 1
            pull = (low + high - 1) * importance[batch] / len(batch)
            gradient = np.bincount(slot, np.repeat(pull, n), 1 << BITS)
            squares += gradient**2
            weights -= 0.1 * gradient / np.sqrt(squares)
            weights = np.sign(weights) * np.maximum(np.abs(weights) - 0.1 * SHRINK / np.sqrt(squares), 0)  # forget what chance suggests
            chance = np.maximum(low - high, 1e-9)
            change = np.zeros(n_grades + 1)
            np.add.at(change, own, importance[batch] * low * (1 - low) / chance / len(batch))
            np.add.at(change, own + 1, -importance[batch] * high * (1 - high) / chance / len(batch))
            t_squares += change[1:-1] ** 2
            thresholds = np.sort(thresholds - 0.1 * change[1:-1] / np.sqrt(t_squares))
    return weights.astype(np.float32), thresholds


def fitted(examples: DataFrame, n_grades: int, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """``fit`` on ``sample`` rows of ``examples`` (``text, grade``), chosen by a hash of the text.

    Grades are integers from 0; null texts and grades are left out.  Without any example
    all chances are one half.
    """
    examples = examples.filter("text is not null and grade is not null").orderBy(F.xxhash64("text", "grade")).limit(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, grades = W.text_bytes(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
            for part in W.groups([len(t) for t in texts], GROUP_BYTES):
                slots, counts = features(texts[part])
                yield pa.RecordBatch.from_arrays([pa.array([slots.tobytes()]), pa.array([counts.tobytes()]), pa.array([grades[part].astype(np.int64).tobytes()])], names=["slots", "counts", "grades"])

    def train(table: pa.Table) -> pa.Table:
        slots, counts, grades = (np.concatenate([np.frombuffer(b, t) for b in table[c].to_pylist()]) for c, t in (("slots", np.int32), ("counts", np.int64), ("grades", np.int64)))
        weights, thresholds = fit(slots, counts, grades, n_grades)
        return pa.table({"weights": [weights.tobytes()], "thresholds": [thresholds.tobytes()]})

    rows = examples.select("text", "grade").mapInArrow(extract, "slots binary, counts binary, grades binary").groupBy().applyInArrow(train, "weights binary, thresholds binary").collect()
    if not rows:
        return np.zeros(1 << BITS, np.float32), np.zeros(n_grades - 1)
    return np.frombuffer(rows[0].weights, np.float32), np.frombuffer(rows[0].thresholds)


def graded(docs: DataFrame, weights: np.ndarray, thresholds: np.ndarray) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``above``, the chances of a grade above 0, 1, ...

    Existing columns of these names are replaced.  A null or empty text has the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((weights, thresholds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in batches:
            texts, sums = W.text_bytes(batch.column(batch.schema.get_field_index("text"))), []
            for part in W.groups([len(t or b"") for t in texts], GROUP_BYTES):
                sums.append(_sums(weights, *features(texts[part])))
            above = _sigmoid(np.concatenate([np.zeros(0), *sums])[:, None] - thresholds)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"expected_grade": pa.array(above.sum(axis=1)), "above": pa.array(list(above), pa.list_(pa.float64()))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(score, docs.withColumns({"expected_grade": F.lit(0.0), "above": F.array(F.lit(0.0))}).schema)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade of every document: 0 toxic, 1 of low quality, 2 good.

    ``doc_id, expected_grade, p_not_toxic, p_good`` and ``kept``: more likely than
    not free of toxic language.
    """
    docs, labels = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text"), read_table(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("toxic") == 0) & (F.col("quality") == 1), 2)
    # The sample is drawn from the labels, so only its few rows go to where the texts are.
    chosen = labels.select("doc_id", grade.alias("grade")).filter("grade is not null and doc_id is not null").orderBy(F.xxhash64("doc_id")).limit(SAMPLE)
    weights, thresholds = fitted(docs.join(F.broadcast(chosen), "doc_id"), 3)
    found = graded(docs, weights, thresholds)
    return found.select("doc_id", "expected_grade", F.col("above")[0].alias("p_not_toxic"), F.col("above")[1].alias("p_good"), (F.col("above")[0] >= 0.5).alias("kept"))
