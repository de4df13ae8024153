"""Groups of mutually linked pages and clustering, against plain searches over small graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ledgerloom.operators import communities as cm


def _reached(start: str, out: dict[str, set[str]]) -> set[str]:
    seen, waiting = {start}, [start]
    while waiting:
        for n in out[waiting.pop()] - seen:
            seen.add(n)
            waiting.append(n)
    return seen


def python_groups(edges: set[tuple[str, str]]) -> set[tuple]:
    out, back = defaultdict(set), defaultdict(set)
    for a, b in edges:
        out[a].add(b)
        back[b].add(a)
    group = {}
    for node in sorted({n for e in edges for n in e}, key=str.encode):
        if node not in group:
            for n in _reached(node, out) & _reached(node, back):
                group[n] = node
    size = Counter(group.values())
    crossing = [(group[a], group[b]) for a, b in edges if group[a] != group[b]]
    leaving, entering = Counter(a for a, _ in crossing), Counter(b for _, b in crossing)
    return {(n, g, size[g], entering[g], leaving[g]) for n, g in group.items()}


def python_clustering(edges: set[tuple[str, str]]) -> set[tuple]:
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    rows = set()
    for node, own in near.items():
        n = sum(b in near[a] for a, b in combinations(own, 2))
        rows.add((node, len(own), n, round(n / (len(own) * (len(own) - 1) / 2), 9) if len(own) > 1 else None))
    return rows


def _random_edges(seed: int) -> set[tuple[str, str]]:
    rng = random.Random(seed)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(12)] + [("c12", "c0"), ("c5", "d"), ("d", "d"), ("", "c1"), ("é", "z"), ("z", "é")]
    return {(f"n{rng.randint(0, 60)}", f"n{rng.randint(0, 60)}") for _ in range(80)} | {("hub", f"n{i}") for i in range(40)} | set(chain)


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_graphs(spark, seed):
    edges = _random_edges(seed)
    table = spark.createDataFrame(sorted(edges), "src string, dst string")
    assert {tuple(r) for r in cm.mutual_groups(table).collect()} == python_groups(edges)
    turned = {tuple(r) for r in cm.mutual_groups(table.selectExpr("dst src", "src dst")).collect()}
    assert turned == {(n, g, k, o, i) for n, g, k, i, o in python_groups(edges)}
    found = {(r.node, r.n_neighbours, r.n_triangles, r.clustering if r.clustering is None else round(r.clustering, 9)) for r in cm.clustering(table).collect()}
    assert found == python_clustering(edges)


def test_no_links(spark):
    empty = spark.createDataFrame([], "src string, dst string")
    assert cm.mutual_groups(empty).count() == cm.clustering(empty).count() == 0
