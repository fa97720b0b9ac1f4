"""Graph and similarity jobs against brute-force versions computed in plain Python."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from newssignal.operators import articles as A
from newssignal.operators import graph
from newssignal.operators.graph import connected_components


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for n in nodes:
        groups[find(n)].add(n)
    return {n: min(g) for g in groups.values() for n in g}


def utf8_key(s):
    return s.encode("utf-8")


def test_components_of_long_chain_and_star(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("hub", f"s{i}") for i in range(20)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    nodes = {x for e in edges for x in e}
    assert got == components(nodes, edges)


def test_components_of_shuffled_chain_take_few_rounds(spark, monkeypatch):
    rounds = []
    star_round = graph._star_round
    monkeypatch.setattr(graph, "_star_round", lambda edges: rounds.append(1) or star_round(edges))
    rising = list(range(600))
    from_both_ends = [2 * min(i, 599 - i) + (i >= 300) for i in rising]
    for ids in (random.Random(3).sample(rising, 600), from_both_ends):
        rounds.clear()
        chain = spark.createDataFrame(list(itertools.pairwise(ids)), "src long, dst long")
        assert {(r.node, r.component) for r in connected_components(chain).collect()} == {(i, 0) for i in rising}
        assert len(rounds) <= 20


def test_components_ignore_null_ends_and_keep_lone_nodes(spark):
    edges = spark.createDataFrame([(5, 5), (7, 8), (8, 7), (None, 3), (7, None)], "src long, dst long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(5, 5), (7, 7), (8, 7)}
    assert connected_components(edges.limit(0)).count() == 0


def brute_pairs(norm_titles, threshold=0.8):
    sets = {t: frozenset(t.split(" ")) for t in norm_titles}
    sets = {t: s for t, s in sets.items() if len(s) >= 3}
    out = {}
    for a, b in itertools.combinations(sorted(sets, key=utf8_key), 2):
        inter = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if inter * 5 >= union * 4:
            out[(a, b)] = inter / union
    return out


def test_shared_item_counts_across_blocks(spark):
    rng = random.Random(2)
    held = {f"n{i:02d}": {0, *rng.sample(range(60), rng.randint(0, 40))} for i in range(20)}
    carriers = spark.createDataFrame([(f"t{t}", n) for n, ts in held.items() for t in ts], "item string, node string")
    for m, block_nodes, block_rows in ((1, 4, 10_000), (9, 1_000, 50), (1, 1_000, 1_000_000)):
        got = graph.shared_item_counts(carriers, m, block_nodes=block_nodes, block_rows=block_rows).collect()
        want = {(a, b, len(held[a] & held[b])) for a, b in itertools.combinations(sorted(held), 2)}
        assert sorted(map(tuple, got)) == sorted(w for w in want if w[2] >= m)


def test_shared_item_forest_across_blocks(spark):
    import random

    from newssignal.operators.graph import shared_item_forest

    rnd = random.Random(7)
    nodes = [f"d{i:02d}" for i in range(40)]
    rows = set()
    # one item carried by every node, one node carrying every item, a few
    # chained groups, and scattered noise
    rows |= {("everyone", n) for n in nodes}
    for g in range(4):
        members = nodes[g * 6:(g + 1) * 6]
        for t in range(3):
            rows |= {(f"g{g}-t{t}", n) for n in members}
    for t in range(200):
        rows |= {(f"r{t}", n) for n in rnd.sample(nodes, rnd.randint(1, 4))}
    rows |= {(item, "d39") for item, _ in list(rows)}
    carriers = spark.createDataFrame(sorted(rows), "item string, node string")
    per_item = defaultdict(set)
    for item, node in rows:
        per_item[item].add(node)
    for m in (2, 3, 4):
        counts = defaultdict(int)
        for members in per_item.values():
            for a, b in itertools.combinations(sorted(members), 2):
                counts[(a, b)] += 1
        links = [p for p, c in counts.items() if c >= m]
        want = components({x for p in links for x in p}, links)
        for block_nodes, block_rows in ((4, 10_000), (1_000, 50), (1_000, 1_000_000)):
            forest = shared_item_forest(carriers, m, block_nodes=block_nodes, block_rows=block_rows)
            got = {r.node: r.component for r in connected_components(forest).collect()}
            assert got == want, (m, block_nodes, block_rows)
