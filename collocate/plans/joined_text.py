"""Text files with known collocations joined into single tokens, such as ``new_york``.

Later counts and searches then treat each collocation as one word.  Where known pairs
overlap, as in ``new york city``, the choice with the highest total score is taken.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.functions.text import body_lines
from collocate.plans.collocations import collocations_by_decade
from collocate.plans.phrases import mark_pairs
from collocate.plans.text_files import text_files, token_lines
from collocate.session import checkpoint_root, ensure_checkpoint_dir
from collocate.sources.files import write_lines_by_path

LINE = ["path", "line_no"]


def best_places(positions: np.ndarray, scores: np.ndarray) -> list[int]:
    """Positions, no two of them adjacent, with the highest total score.

    ``positions`` ascend; ``scores`` are whole numbers, so that equal totals are equal.  Of
    several best choices the one whose list of positions comes first is taken.
    """
    ahead = [0] * (len(positions) + 2)  # the best total from each place on
    taken = [False] * len(positions)
    after = [i + 1 + (i + 1 < len(positions) and positions[i + 1] == positions[i] + 1) for i in range(len(positions))]
    for i in range(len(positions) - 1, -1, -1):
        with_it, without = int(scores[i]) + ahead[after[i]], ahead[i + 1]
        taken[i] = with_it > without or with_it == without > 0
        ahead[i] = max(with_it, without)
    chosen, i = [], 0
    while i < len(positions):
        if taken[i]:
            chosen.append(int(positions[i]))
        i = after[i] if taken[i] else i + 1
    return chosen


def _chosen(places: pd.Series, scores: pd.Series) -> pd.Series:
    return pd.Series([best_places(p, s) for p, s in zip(places, scores, strict=True)], dtype=object)


def with_joined_pairs(files: DataFrame, known: DataFrame) -> DataFrame:
    """``path, line_no, line, joined``: every line of ``files`` with chosen pairs joined.

    ``files``: path, body.  ``known``: w1, w2 and best_llr, one row per pair.
    """
    score = F.round(F.round("best_llr", 6) * 1_000_000).cast("bigint").alias("score")
    places = mark_pairs(files, known).groupBy(*LINE).agg(F.array_sort(F.collect_list(F.struct("pos", score))).alias("places"))
    chosen = F.pandas_udf(_chosen, "array<int>")("places.pos", "places.score")
    lines = token_lines(files).join(places.select(*LINE, chosen.alias("chosen")), LINE, "left")
    lines = lines.withColumn("chosen", F.coalesce("chosen", F.array().cast("array<int>")))
    tokens = F.col("tokens")

    def since(i):
        """Position after the chosen pair number ``i`` (from 1); 1 for number 0."""
        return F.when(i > 0, F.get("chosen", i - 1) + 2).otherwise(1)

    def up_to(at, i):
        """Tokens after the pair before, then the pair itself."""
        pair = F.concat_ws("_", F.get(tokens, at - 1), F.get(tokens, at))
        return F.concat(F.slice(tokens, since(i), at - since(i)), F.array(pair))

    n = F.size("chosen")
    parts = F.concat(F.flatten(F.transform("chosen", up_to)), F.slice(tokens, since(n), F.size(tokens)))
    return lines.select(*LINE, F.array_join(parts, " ").alias("line"), n.alias("joined"))


def join_collocations_in_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The text files with top collocations of any decade joined into single tokens.

    Every file is also written to ``folder`` (by default a new one under
    ``spark.checkpoint.dir``) under its old path.  Columns: path, line_no, line, joined (the
    number of joined pairs).
    """
    ensure_checkpoint_dir(spark)
    known = collocations_by_decade(spark, data_dir).groupBy("w1", "w2").agg(F.max("llr").alias("best_llr")).checkpoint()
    files = text_files(spark, data_dir)
    lines = with_joined_pairs(files, known).checkpoint()
    empty = files.filter(F.size(body_lines("body")) == 0).select("path", F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("line"))
    write_lines_by_path(lines.select(*LINE, "line").union(empty), folder or f"{checkpoint_root(spark)}/joined-{uuid.uuid4().hex}")
    return lines
