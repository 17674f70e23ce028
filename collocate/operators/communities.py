"""Communities in a weighted graph: groups with more edges inside than chance would give.

The measure is modularity (Newman and Girvan, "Finding and evaluating community structure
in networks", Physical Review E 69, 2004).  No community spans two connected components,
so Spark finds the components and divides each in a task of its own.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.components import connected_components

Graph = dict[object, dict[object, int]]


def _moved(graph: Graph, degree: dict, total: int, community: dict) -> bool:
    """Move single nodes to the neighbouring community that gains most, until none gains."""
    size, moves, before = defaultdict(int), 0, -1
    for node in graph:
        size[community[node]] += degree[node]
    while moves > before:
        before = moves
        for node in sorted(graph):
            own, k = community[node], degree[node]
            size[own] -= k
            links = defaultdict(int, {own: 0, ("alone", moves): 0})
            for other, weight in graph[node].items():
                links[community[other]] += weight
            # Whole numbers: 2 * total ** 2 times the modularity that joining would add.
            gains = {c: 2 * total * weight - k * size[c] for c, weight in links.items()}
            best = max(gains, key=gains.get)
            if gains[best] > gains[own]:
                community[node], moves = best, moves + 1
            size[community[node]] += k
    return moves > 0


def _merged(graph: Graph, degree: dict, total: int, community: dict) -> bool:
    """Treat communities as nodes and move them, which merges them."""
    names = {c: i for i, c in enumerate(dict.fromkeys(community[n] for n in sorted(graph)))}
    whole, links = defaultdict(int), {i: defaultdict(int) for i in names.values()}
    for node, near in graph.items():
        own = names[community[node]]
        whole[own] += degree[node]
        for other, weight in near.items():
            if names[community[other]] != own:
                links[own][names[community[other]]] += weight
    joined = {i: i for i in links}
    changed = _moved(links, whole, total, joined)
    for node in graph:
        community[node] = joined[names[community[node]]]
    return changed


def _split(graph: Graph, community: dict) -> bool:
    """Make every part of a community that its own edges do not connect one of its own."""
    part: dict = {}
    for start in sorted(graph):
        if start not in part:
            part[start], stack = start, [start]
            while stack:
                node = stack.pop()
                for other in graph[node]:
                    if other not in part and community[other] == community[node]:
                        part[other] = start
                        stack.append(other)
    changed = len(set(part.values())) > len(set(community.values()))
    community.update(part)
    return changed


def divide(graph: Graph, total: int) -> dict:
    """Node -> smallest member of its community, for a symmetric ``graph`` without loops.

    ``total`` is the weight of all edges, also those elsewhere.  Every step raises the
    modularity, so the steps end, and then no single move and no merger can raise it.
    """
    degree, community = {n: sum(near.values()) for n, near in graph.items()}, {n: n for n in graph}
    steps = True
    while steps:
        steps = any([_moved(graph, degree, total, community), _merged(graph, degree, total, community), _split(graph, community)])
    return community


def modular_communities(nodes: DataFrame, edges: DataFrame, group: str) -> DataFrame:
    """``group, node, community``: the smallest member of each node's community.

    ``nodes``: group, node; ``edges``: group, src, dst, weight (whole numbers, in any
    direction, loops ignored).  The edges of one connected component must fit into a task.
    """
    edges = edges.filter("src != dst").groupBy(group, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.sum("weight").alias("weight"))
    parts = connected_components(nodes, edges, [group])
    totals = edges.groupBy(group).agg(F.sum("weight").alias("total"))
    rows = edges.join(parts.withColumnRenamed("node", "src"), [group, "src"]).join(totals, group)

    def community(part: pd.DataFrame) -> pd.DataFrame:
        graph: Graph = defaultdict(dict)
        for src, dst, weight in part[["src", "dst", "weight"]].itertuples(index=False):
            graph[src][dst] = graph[dst][src] = int(weight)
        found = divide(graph, int(part["total"].iloc[0]))
        return pd.DataFrame({group: part[group].iloc[0], "node": list(found), "community": list(found.values())})

    linked = rows.groupBy(group, "component").applyInPandas(community, f"{group} string, node string, community string")
    return nodes.distinct().join(linked, [group, "node"], "left").select(group, "node", F.coalesce("community", "node").alias("community"))
