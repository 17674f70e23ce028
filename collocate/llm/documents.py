"""Preparation shared by the operators that compare whole documents."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.session import checkpoint_root

KEY = "__key"


class Texts(NamedTuple):
    """Documents ready to be compared.

    ``rows`` are the given rows with ``KEY``, the number of their text; ``distinct`` has
    each numbered text once, its number as ``doc_id``, and ``n_bytes`` is their size.
    ``ids`` leads from ``KEY`` to ``doc_id``; it is None where they are the same.
    """

    rows: DataFrame
    distinct: DataFrame
    n_bytes: int
    ids: DataFrame | None

    def with_ids(self, found: DataFrame, *columns: str) -> DataFrame:
        """``found`` with document ids for the text numbers in ``columns``."""
        for column in columns if self.ids is not None else ():
            ids = self.ids.select(F.col(KEY).alias(column), F.col("doc_id").alias("__id"))
            found = found.join(ids, column, "left").withColumn(column, F.col("__id")).drop("__id").select(found.columns)
        return found


def numbered_texts(docs: DataFrame) -> Texts:
    """The texts of ``docs``, numbered in the order of their ids.

    Null ids and texts get no number.  The number is the id, unless some id stands for
    several texts; then every text gets a number of its own, and those of one id follow
    each other by a hash of the text.  One pass over the ids, the lengths and that hash
    finds whether there are such ids; mostly there are none and no text is moved.
    """
    version = F.xxhash64("text")
    given = docs.filter("doc_id is not null")
    ids = given.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("n"), (F.min(version) != F.max(version)).alias("several"))
    size, repeated, several = ids.agg(F.sum("bytes"), F.count_if(F.col("n") > 1), F.count_if("several")).first()
    if not several:
        distinct = given.select("doc_id", "text").filter("text is not null")
        return Texts(docs.withColumn(KEY, F.col("doc_id")), distinct.dropDuplicates(["doc_id"]) if repeated else distinct, size or 0, None)
    # Range partitions are in the order of their numbers, and so are the ids that rows get there.
    keys = given.filter("text is not null").select("doc_id", version.alias("__version")).distinct().orderBy("doc_id", "__version").withColumn(KEY, F.monotonically_increasing_id())
    keys = saved(keys, "text-numbers")
    rows = docs.withColumn("__version", F.when(F.col("text").isNotNull(), version)).join(keys, ["doc_id", "__version"], "left").select(*docs.columns, KEY)
    distinct = rows.filter(F.col(KEY).isNotNull()).select(F.col(KEY).alias("doc_id"), "text").dropDuplicates(["doc_id"])
    return Texts(rows, distinct, size, keys.select(KEY, "doc_id"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a compressed table in the shared checkpoint folder and read again.

    Smaller than ``checkpoint()`` for rows that compress well, and only the columns that
    a later step needs are read.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
