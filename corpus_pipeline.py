"""Raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns documents with the
same columns; the last one returns where each document's tokens stand in the sequences.
``run`` writes every stage's result before the next one reads it, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.contamination import with_contamination
from collocate.llm.host_quality import kept_documents
from collocate.llm.packing import packed_documents
from collocate.llm.set_join import without_similar_documents
from collocate.llm.substring_dedup import without_repeated_passages
from collocate.session import checkpoint_root
from collocate.tables import DOCUMENTS, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from sources that are not rejected."""
    return kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return without_similar_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that one with a smaller id has; a text may become empty."""
    cut = without_repeated_passages(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is text of the benchmark."""
    return with_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(~F.col("contaminated")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1024 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``.

    Results of the stages go to a new folder under ``spark.checkpoint.dir``.
    """
    folder, docs = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}", read_table(spark, sf_dir, DOCUMENTS)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
