"""Communities of made-up graphs: no small step may improve them."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from collocate.operators.communities import divide, modular_communities
from collocate.plans.trends import word_communities


def modularity(edges, community):
    total, inside, ends = sum(edges.values()), defaultdict(int), defaultdict(int)
    for (a, b), weight in edges.items():
        ends[community[a]] += weight
        ends[community[b]] += weight
        inside[community[a]] += weight * (community[a] == community[b])
    return sum(inside[c] / total - (ends[c] / (2 * total)) ** 2 for c in ends)


def check_division(edges, found):
    best, groups = modularity(edges, found), set(found.values())
    for a, b in combinations(groups, 2):
        assert modularity(edges, {n: a if c == b else c for n, c in found.items()}) <= best + 1e-9
    for node in found:
        for other in [*groups, "a new community"]:
            assert modularity(edges, {**found, node: other}) <= best + 1e-9
    for group in groups:
        members = {n for n, c in found.items() if c == group}
        assert group == min(members)
        reached, stack = {group}, [group]
        while stack:
            node = stack.pop()
            near = {b if a == node else a for a, b in edges if node in (a, b)} & members - reached
            reached |= near
            stack += near
        assert reached == members


@pytest.mark.parametrize("seed", range(12))
def test_small_steps_do_not_improve(seed):
    rng = random.Random(seed)
    nodes = [f"w{i:02}" for i in range(rng.randint(2, 24))]
    edges = {pair: rng.randint(1, 5) for pair in combinations(nodes, 2) if rng.random() < 0.15}
    graph = defaultdict(dict)
    for (a, b), weight in edges.items():
        graph[a][b] = graph[b][a] = weight
    if edges:
        check_division(edges, divide(graph, sum(edges.values())))


def test_two_themes_joined_by_one_link(spark):
    groups = [("a", "b", "c", "d"), ("w", "x", "y", "z")]
    edges = [("eng", *pair, 2) for group in groups for pair in combinations(group, 2)] + [("eng", "w", "d", 1), ("eng", "lone", "lone", 9)]
    nodes = [("eng", n) for n in (*groups[0], *groups[1], "lone")] + [("heb", "a")]
    found = modular_communities(spark.createDataFrame(nodes, "corpus string, node string"), spark.createDataFrame(edges, "corpus string, src string, dst string, weight int"), "corpus")
    expected = {("eng", n): g[0] for g in groups for n in g} | {("eng", "lone"): "lone", ("heb", "a"): "a"}
    assert {(r.corpus, r.node): r.community for r in found.collect()} == expected


def test_words_of_top_collocations(spark, small_dir):
    rows = word_communities(spark, small_dir).collect()
    members = defaultdict(list)
    for r in rows:
        members[r.corpus, r.community].append(r.word)
    assert rows and all(r.size == len(members[r.corpus, r.community]) and min(members[r.corpus, r.community]) == r.community for r in rows)
    assert max(r.size for r in rows) > 2
