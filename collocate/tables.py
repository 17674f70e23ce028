"""Where the input tables live and how to open them.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a directory of part files).  Functions take the folder as an
argument; nothing here names a particular location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UNIGRAM_RECORDS = "unigram_records"
BIGRAM_RECORDS = "bigram_records"
STOP_LIST_LINES = "stop_list_lines"
STAGE_LINES = "stage_lines"
TEXT_FILES = "text_files"
PAIR_JUDGMENTS = "pair_judgments"
DECADE_JUDGMENTS = "decade_judgments"
DOCUMENTS = "documents"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open one input table; columns are pruned and filters pushed by Spark."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files give fewer splits than cores.

    A large input already has many splits and is returned unchanged; a small
    table stored as one row group would otherwise be parsed by one task.
    The round-robin exchange then only moves that small table.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
