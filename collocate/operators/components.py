"""Connected components of an undirected graph held as DataFrames.

Minimum-label propagation: every node starts with its own name as label and
repeatedly takes the smallest label among itself and its neighbours.  When
no label changes, each node's label is the smallest node name in its
component.  Every round is a join and a grouped minimum, so the work is
spread over the cluster; lineage is cut with ``checkpoint()`` (into the
session's checkpoint folder) every few rounds so long chains stay cheap to
plan and survive lost executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.session import ensure_checkpoint_dir

CHECKPOINT_EVERY = 4


def connected_components(
    nodes: DataFrame, edges: DataFrame, group: list[str]
) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes``: ``*group, node``; ``edges``: ``*group, src, dst`` (undirected,
    endpoints must be nodes).  Returns ``*group, node, component``.
    Components never cross ``group`` values (one graph per group).
    """
    both = edges.select(*group, "src", "dst").unionByName(
        edges.select(*group, F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).filter(F.col("src") != F.col("dst")).distinct()
    ensure_checkpoint_dir(nodes.sparkSession)
    labels = nodes.select(*group, "node", F.col("node").alias("label")).distinct()
    previous = None
    for i in count():
        from_neighbours = (
            both.join(labels.withColumnRenamed("node", "src"), [*group, "src"])
            .groupBy(*group, F.col("dst").alias("node"))
            .agg(F.min("label").alias("nlabel"))
        )
        updated = labels.join(from_neighbours, [*group, "node"], "left").select(
            *group, "node", F.least("label", F.coalesce("nlabel", "label")).alias("label"),
            (F.coalesce(F.col("nlabel") < F.col("label"), F.lit(False))).alias("_changed"),
        )
        updated = updated.checkpoint() if i % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1 else updated.cache()
        # A full pass, so the cached round is complete before the old one goes.
        changed = updated.filter("_changed").count() > 0
        if previous is not None:
            previous.unpersist()
        previous = updated
        labels = updated.drop("_changed")
        if not changed:
            return labels.withColumnRenamed("label", "component")
