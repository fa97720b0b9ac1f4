"""Cover trees and hard negatives against a search through all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from newssignal.llm import cover_tree
from newssignal.llm import hard_negatives as operator
from newssignal.llm.hard_negatives import hard_negatives

ROWS = "score string, vec_id long, label int, vector array<double>, rank int"


def clustered(rng, rows, dim):
    """Vectors around a few centres, some of them equal: data in which a tree can skip nodes."""
    centres = rng.integers(-200, 200, (6, dim))
    vectors = centres[rng.integers(0, 6, rows)] + rng.integers(-9, 9, (rows, dim))
    vectors[: rows // 5] = vectors[0]
    return vectors.astype(float)


def test_every_node_covers_its_descendants_once():
    vectors = clustered(np.random.default_rng(1), 300, 5)
    tree = cover_tree.build(vectors)
    assert sorted(tree.order.tolist()) == list(range(300))
    squares = (vectors**2).sum(axis=1)
    lifted = np.column_stack((vectors, np.sqrt(squares.max() - squares)))[tree.order]
    below = [{i} for i in range(300)]
    for node in reversed(range(300)):
        for child in range(tree.first[node], tree.last[node]):
            below[node] |= below[child]
        reach = np.linalg.norm(lifted[sorted(below[node])] - lifted[node], axis=1).max()
        assert reach <= tree.radius[node] + 1e-4
    assert below[0] == set(range(300))


def test_search_finds_the_best_in_every_window_and_skips_nodes():
    rng = np.random.default_rng(2)
    vectors = clustered(rng, 500, 4)
    tree = cover_tree.build(vectors)
    ordered, ids = vectors[tree.order], tree.order * 3
    allowed = rng.random(500) < 0.7
    windows = np.array([(-(2**62), 2**62), (100, 20_000), (5, 5)])
    for query in vectors[::25]:
        scores = (ordered @ query).astype(int)
        expected = [
            sorted((-s, i) for s, i, a in zip(scores.tolist(), ids.tolist(), allowed, strict=True) if a and low <= s <= high)[:4]
            for low, high in windows.tolist()
        ]
        assert cover_tree.search(tree, ordered, ids, allowed, query, windows, 4) == expected

    class Counted(np.ndarray):
        rows = 0

        def __matmul__(self, other):
            Counted.rows += len(self)
            return np.asarray(self) @ other

    cover_tree.search(tree, ordered.view(Counted), ids, allowed, vectors[-1], windows[:1], 1)
    assert 0 < Counted.rows < 350


@pytest.mark.parametrize("tile_rows", [40, 4096])
def test_hard_negatives_equal_those_of_a_full_search(spark, tile_rows):
    rng = np.random.default_rng(3)
    vectors = np.vstack((clustered(rng, 150, 6), rng.integers(-50, 50, (60, 6)))) / 256
    labels = rng.integers(0, 3, len(vectors)).tolist()
    rows = [("x", i, lab, v, 1) for i, (lab, v) in enumerate(zip(labels, vectors.tolist(), strict=True))]
    odd = [
        ("x", 900, None, [1.0] * 6, 1), ("x", 901, 1, None, 1), ("x", 902, 1, [], 1), ("x", None, 1, [1.0] * 6, 1),
        ("x", 903, 1, [float("nan")] * 6, 1), ("x", 904, 1, [None] * 6, 1), ("x", 905, 1, [1e300] * 6, 1), ("x", 906, 7, [1.0] * 5, 1),
    ]
    table = spark.createDataFrame(rows + odd + rows[:7], ROWS).repartition(4)
    anchors = table.where("vec_id % 9 = 0 or vec_id > 899").select("vec_id")
    got = hard_negatives(table, anchors, tile_rows=tile_rows).collect()

    whole = np.floor(256 * vectors).astype(int)
    expected = []
    for anchor in range(0, len(whole), 9):
        scores = (whole @ whole[anchor]).tolist()
        ranked = sorted((i for i in range(len(whole)) if i != anchor), key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if labels[i] == labels[anchor]][:5]:
            near = [
                i for i in ranked
                if labels[i] != labels[anchor] and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]
            ]
            expected += [(anchor, positive, r, i, scores[positive], scores[i]) for r, i in enumerate(near[:3], 1)]
    assert len(expected) > 100
    assert sorted(map(tuple, got)) == sorted(expected)


def test_no_vectors_have_no_hard_negatives(spark):
    table = spark.createDataFrame([], ROWS)
    assert hard_negatives(table, table.select("vec_id")).collect() == []


def test_anchors_repeated_for_every_tile_are_not_broadcast(spark, capsys):
    anchors = spark.createDataFrame(
        [], "vec_id long, label long, dim int, entries binary,"
            " wanted array<struct<lowest: long, highest: long, positive_id: long, score: long>>",
    )
    tiles = spark.createDataFrame([], operator._TILES)
    operator._visit(anchors, 2, tiles, 1000, True, 5).explain()
    assert "Broadcast" not in capsys.readouterr().out
