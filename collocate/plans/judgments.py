"""Hand judgments of collocations: precision, per-pair scores, a cut-off and a classifier.

A judged pair is ``(corpus, w1, w2)`` with white space trimmed from both
words (case and Unicode form still matter).  Its verdict is the majority of
its non-null verdicts; a tie or no verdict leaves it undecided (NULL).  The
judgment table is small and fixed in size; the scored pairs it is matched
against are not, so they are semi-joined with the (size-checked, broadcast)
judged keys before anything else is done with them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.functions.text import WS_RUN
from collocate.operators.joins import bounded_broadcast
from collocate.operators.ranking import top_pairs_by_llr
from collocate.plans.collocations import BY_DECADE, TOP_K, ngram_inputs, scored_pairs, slice_counts
from collocate.session import ensure_checkpoint_dir
from collocate.tables import PAIR_JUDGMENTS, read_table

GOOD = "good"
BAD = "bad"
PAIR_KEY = ["corpus", "w1", "w2"]


def strip_ws(col: str):
    return F.regexp_replace(F.col(col), f"^{WS_RUN}|{WS_RUN}\\z", "")


def judged_pairs(judgments: DataFrame) -> DataFrame:
    """``corpus, w1, w2, verdict``: one row per judged pair, majority verdict."""
    votes = judgments.select(
        "corpus", strip_ws("w1").alias("w1"), strip_ws("w2").alias("w2"), "verdict"
    )
    tally = votes.groupBy(*PAIR_KEY).agg(
        F.count_if(F.col("verdict") == GOOD).alias("_good"),
        F.count_if(F.col("verdict") == BAD).alias("_bad"),
    )
    verdict = (
        F.when(F.col("_good") > F.col("_bad"), F.lit(GOOD))
        .when(F.col("_bad") > F.col("_good"), F.lit(BAD))
    )
    return tally.select(*PAIR_KEY, verdict.alias("verdict"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_pairs(slice_counts(ngram_inputs(spark, data_dir), BY_DECADE))


def _scored_and_top(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All scored pairs, saved so that they are scored once, and the flagship top list."""
    ensure_checkpoint_dir(spark)
    scored = _scored(spark, data_dir).checkpoint()
    top = top_pairs_by_llr(scored, BY_DECADE, TOP_K)
    return scored, top


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return judged_pairs(read_table(spark, data_dir, PAIR_JUDGMENTS))


def judged_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus: distinct top pairs, how many are judged, how many judged good."""
    top = top_pairs_by_llr(_scored(spark, data_dir), BY_DECADE, TOP_K)
    candidates = top.select(*PAIR_KEY).distinct()
    judged = bounded_broadcast(_judged(spark, data_dir))
    joined = candidates.join(judged, PAIR_KEY, "left")
    return (
        joined.groupBy("corpus")
        .agg(
            F.count("*").alias("candidates"),
            F.count("verdict").alias("judged"),
            F.count_if(F.col("verdict") == GOOD).alias("good"),
        )
        .withColumn(
            "precision", F.when(F.col("judged") > 0, F.col("good") / F.col("judged"))
        )
    )


def judged_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every judged pair with its verdict and, per scored decade, llr, c12 and rank.

    A judged pair never scored gives one row with decade, llr, c12 and rank NULL.
    """
    scored, top = _scored_and_top(spark, data_dir)
    judged = _judged(spark, data_dir)
    keys = bounded_broadcast(judged.select(*PAIR_KEY))
    hits = scored.join(keys, PAIR_KEY, "left_semi").select(*PAIR_KEY, "decade", "llr", "c12")
    ranks = top.join(keys, PAIR_KEY, "left_semi").select(*PAIR_KEY, "decade", "rank")
    per_decade = hits.join(ranks, [*PAIR_KEY, "decade"], "left")
    return judged.join(per_decade, PAIR_KEY, "left").select(
        *PAIR_KEY, "verdict", "decade", "llr", "c12", F.col("rank").cast("int")
    )


def _best_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided judged pairs with their highest llr over all decades."""
    scored = _scored(spark, data_dir)
    judged = _judged(spark, data_dir).filter(F.col("verdict").isNotNull())
    keys = bounded_broadcast(judged)
    best = (
        scored.join(keys.select(*PAIR_KEY), PAIR_KEY, "left_semi")
        .groupBy(*PAIR_KEY)
        .agg(F.max("llr").alias("score"))
    )
    return best.join(keys, PAIR_KEY)


def fit_threshold(scored_judged: DataFrame) -> DataFrame:
    """The llr cut-off per corpus that best separates good from bad pairs.

    Input: ``corpus, score, verdict``.  Candidates are the distinct scores;
    predicting good for score >= t, the most accurate t wins, ties to the
    smallest.  Accuracy at t is (good at or above t + bad below t) / pairs,
    computed with running sums over the distinct scores.
    """
    per_score = scored_judged.groupBy("corpus", "score").agg(
        F.count_if(F.col("verdict") == GOOD).alias("g"),
        F.count_if(F.col("verdict") == BAD).alias("b"),
    )
    below = Window.partitionBy("corpus").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("corpus")
    stats = per_score.select(
        "corpus",
        "score",
        F.coalesce(F.sum("g").over(below), F.lit(0)).alias("good_below"),
        F.coalesce(F.sum("b").over(below), F.lit(0)).alias("bad_below"),
        F.sum("g").over(whole).alias("good"),
        (F.sum("g").over(whole) + F.sum("b").over(whole)).alias("pairs"),
    ).withColumn("right", F.col("good") - F.col("good_below") + F.col("bad_below"))
    best = Window.partitionBy("corpus").orderBy(F.col("right").desc(), F.col("score").asc())
    return (
        stats.withColumn("_r", F.row_number().over(best))
        .filter(F.col("_r") == 1)
        .select(
            "corpus",
            F.col("score").alias("threshold"),
            (F.col("right") / F.col("pairs")).alias("accuracy"),
            F.col("pairs").cast("bigint"),
            F.col("good").cast("bigint"),
        )
    )


def llr_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, the llr cut-off that best separates pairs judged good and bad."""
    return fit_threshold(_best_scores(spark, data_dir))


# --- classifier --------------------------------------------------------------

FEATURES = [
    "log_llr", "log_c12", "log_c1", "log_c2", "pmi", "dice", "same_word",
    "w1_alpha", "w2_alpha", "w1_capital", "w2_capital", "w1_len", "w2_len",
]


def pair_features(rows: DataFrame) -> DataFrame:
    """Numeric features of a scored pair (counts, association, word shape)."""
    c12, c1, c2, n = (F.col(c).cast("double") for c in ("c12", "c1", "c2", "n"))
    alpha = r"^\p{L}+$"
    capital = r"^\p{Lu}"
    return rows.withColumns({
        "log_llr": F.log1p(F.col("llr")),
        "log_c12": F.log1p(F.greatest(c12, F.lit(0.0))),
        "log_c1": F.log1p(F.greatest(c1, F.lit(0.0))),
        "log_c2": F.log1p(F.greatest(c2, F.lit(0.0))),
        "pmi": F.when((c12 > 0) & (c1 > 0) & (c2 > 0), F.log(c12 * n / (c1 * c2))).otherwise(0.0),
        "dice": F.when(c1 + c2 > 0, 2 * c12 / (c1 + c2)).otherwise(0.0),
        "same_word": (F.col("w1") == F.col("w2")).cast("double"),
        "w1_alpha": F.col("w1").rlike(alpha).cast("double"),
        "w2_alpha": F.col("w2").rlike(alpha).cast("double"),
        "w1_capital": F.col("w1").rlike(capital).cast("double"),
        "w2_capital": F.col("w2").rlike(capital).cast("double"),
        "w1_len": F.length("w1").cast("double"),
        "w2_len": F.length("w2").cast("double"),
    })


def training_rows(scored: DataFrame, judged: DataFrame) -> DataFrame:
    """Decided judged pairs with the statistics of their best-scoring decade."""
    decided = bounded_broadcast(judged.filter(F.col("verdict").isNotNull()))
    best = Window.partitionBy(*PAIR_KEY).orderBy(F.col("llr").desc(), F.col("decade").asc())
    rows = (
        scored.join(decided.select(*PAIR_KEY), PAIR_KEY, "left_semi")
        .withColumn("_r", F.row_number().over(best))
        .filter(F.col("_r") == 1)
        .drop("_r")
        .join(decided, PAIR_KEY)
    )
    return pair_features(rows).withColumn("label", (F.col("verdict") == GOOD).cast("double"))


def train_classifier(training: DataFrame) -> PipelineModel:
    """Fit a scaled logistic regression on :data:`FEATURES` (Spark ML)."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05,
                           elasticNetParam=0.0, maxIter=100),
    ])
    return pipeline.fit(training)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``p_good`` and ``predicted`` (good or bad) to scored pairs."""
    out = model.transform(pair_features(rows))
    p_good = vector_to_array("probability")[1]
    return out.withColumn("p_good", p_good).withColumn(
        "predicted", F.when(F.col("p_good") >= 0.5, F.lit(GOOD)).otherwise(F.lit(BAD))
    )


def collocation_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every top collocation good or bad with a model trained on the judgments.

    Training uses each decided judged pair at its best-scoring decade; the
    model is then applied to every row of the flagship ranking.  Columns:
    corpus, decade, w1, w2, llr, rank, p_good, predicted, verdict (the hand
    verdict where one exists).
    """
    scored, top = _scored_and_top(spark, data_dir)
    judged = _judged(spark, data_dir)
    model = train_classifier(training_rows(scored, judged))
    predicted = predict(model, top)
    return predicted.join(bounded_broadcast(judged), PAIR_KEY, "left").select(
        "corpus", "decade", "w1", "w2", "llr", F.col("rank").cast("int"), "p_good",
        "predicted", "verdict",
    )
