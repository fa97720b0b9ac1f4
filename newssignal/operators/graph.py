"""Connected components of an undirected graph held as an edge DataFrame.

Two steps alternate: every node hands its larger neighbours to its smallest
neighbour, then its smaller ones. Components keep their nodes and turn into stars
around their smallest node; the number of rounds grows with the logarithm of a
path's length, whatever the order of its ids. Each step is a map-side-combined
``min`` and a join whose other side has one row per node, so the planner can split
the rows of a node with very many neighbours. The edges are checkpointed every round
to keep the lineage (and recovery after executor loss) short.

``shared_item_forest`` builds the edges for graphs whose links are "at least m
shared items" without listing every pair of carriers of an item: it counts
shared items block pair by block pair and keeps a spanning forest of each.
``shared_item_counts`` returns those counts themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newssignal.session import storage_root


def _star_round(edges: DataFrame) -> DataFrame:
    """One round of both steps over distinct edges (a, b) with a > b."""
    ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = ends.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("b"), F.least("a", "low").alias("low")
    )
    outer = edges.join(nearest, "b").select("a", F.col("low").alias("b")).distinct()
    lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
    inner = outer.join(lowest, "a").where(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return inner.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): component is the smallest node of each node's component.

    Edges with a null end are ignored; a node whose only edge leads to itself is its own component.
    """
    storage_root(edges.sparkSession)
    given = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    ends = given.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint()
    links = ends.where(F.col("a") > F.col("b"))
    state = None
    while True:
        links = _star_round(links).checkpoint()
        # an unchanged edge set has an unchanged number of edges and sum of hashes
        now = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == state:
            break
        state = now
    roots = links.select("b").distinct().select(F.col("b").alias("a"), "b")
    alone = ends.where(F.col("a") == F.col("b")).join(links, "a", "left_anti").join(
        roots.select("a"), "a", "left_anti"
    )
    return links.unionByName(roots).unionByName(alone).select(
        F.col("a").alias("node"), F.col("b").alias("component")
    )


# Nodes per block and carrier rows per task of the block-wise shared-item count;
# a task's count matrix is at most BLOCK_NODES x BLOCK_NODES.
BLOCK_NODES = 2048
BLOCK_ROWS = 1_000_000
# Cross pairs enumerated per numpy step inside one task.
PAIRS_PER_STEP = 8_000_000


def _local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label of each of n nodes under edges (a, b): one shared label per component."""
    lab = np.arange(n)
    while True:
        lo = np.minimum(lab[a], lab[b])
        new = lab.copy()
        np.minimum.at(new, a, lo)
        np.minimum.at(new, b, lo)
        new = new[new]
        if np.array_equal(new, lab):
            return lab
        lab = new


def _shared_counts(pdf: pd.DataFrame, bi: int, bj: int):
    """Shared-item count of every (i-side, j-side) node pair of one task, as a flat matrix."""
    item_code, _ = pd.factorize(pdf["item"], sort=False)
    side_i = (pdf["blk"] == bi).to_numpy()
    side_j = (pdf["blk"] == bj).to_numpy()
    names_i, codes_i = np.unique(pdf["node"].to_numpy()[side_i].astype(object), return_inverse=True)
    names_j, codes_j = np.unique(pdf["node"].to_numpy()[side_j].astype(object), return_inverse=True)
    ti, tj = item_code[side_i], item_code[side_j]
    order_j = np.argsort(tj, kind="stable")
    dj = codes_j[order_j]
    per_item_j = np.bincount(tj, minlength=item_code.max() + 1)
    start_j = np.concatenate(([0], np.cumsum(per_item_j)[:-1]))
    n_i, n_j = len(names_i), len(names_j)
    counts = np.zeros(n_i * n_j, dtype=np.int64)
    reps = per_item_j[ti]
    done = np.cumsum(reps)
    lo = 0
    while lo < len(ti):
        # the next run of i-side rows whose cross pairs fit one step
        before = int(done[lo - 1]) if lo else 0
        hi = max(lo + 1, int(np.searchsorted(done, before + PAIRS_PER_STEP, side="right")))
        r = reps[lo:hi]
        total = int(r.sum())
        if total:
            left = np.repeat(codes_i[lo:hi], r)
            offsets = np.arange(total) - np.repeat(np.cumsum(r) - r, r)
            right = dj[np.repeat(start_j[ti[lo:hi]], r) + offsets]
            counts += np.bincount(left * n_j + right, minlength=n_i * n_j)
        lo = hi
    return names_i, names_j, counts


def _block_links(min_shared: int, forest: bool):
    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["bi"].iat[0]), int(pdf["bj"].iat[0])
        whole = forest and int(pdf["chunks"].iat[0]) == 1
        names_i, names_j, counts = _shared_counts(pdf, bi, bj)
        n_i, n_j = len(names_i), len(names_j)
        # a task that sees only a slice of the items reports its partial counts;
        # a task that sees them all keeps the pairs at the threshold
        li, lj = np.divmod(np.flatnonzero(counts >= (min_shared if whole else 1)), n_j)
        if bi == bj:
            keep = li < lj
            li, lj = li[keep], lj[keep]
        if not whole:
            return pd.DataFrame({"src": names_i[li], "dst": names_j[lj],
                                 "shared": counts[li * n_j + lj].astype(np.int64)})
        if bi == bj:
            nodes, a, b = names_i, li, lj
        else:
            nodes, a, b = np.concatenate((names_i, names_j)), li, lj + n_i
        if len(a) == 0:
            return pd.DataFrame({"src": pd.Series([], dtype=object), "dst": pd.Series([], dtype=object),
                                 "shared": pd.Series([], dtype=np.int64)})
        lab = _local_components(len(nodes), a, b)
        linked = np.unique(np.concatenate((a, b)))
        star = linked[lab[linked] != linked]
        return pd.DataFrame({"src": nodes[star], "dst": nodes[lab[star]],
                             "shared": np.full(len(star), min_shared, dtype=np.int64)})

    return links


def _shared_items(carriers: DataFrame, min_shared: int, forest: bool, item: str, node: str,
                  block_nodes: int, block_rows: int) -> DataFrame:
    """(src, dst, shared) from all block pairs, partial counts summed.

    Nodes are hashed into blocks; every carrier row is routed to the block pairs its
    item touches, so an item carried by k nodes costs k * min(k, blocks) routed rows
    instead of k^2 pairs. Each block pair counts shared items for all its node pairs
    at once in numpy (a sparse product of the two blocks' incidence). A block pair
    with more rows than one task should hold (a node carrying a large share of all
    items) is split by item hash into several tasks; those emit partial counts per
    node pair, bounded by the block sizes.
    """
    spark = carriers.sparkSession
    c = carriers.select(F.col(item).alias("item"), F.col(node).alias("node"))
    stats = c.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("node").alias("nodes")).first()
    if not stats["rows"]:
        return spark.createDataFrame([], "src string, dst string, shared long")
    blocks = max(1, math.ceil(stats["nodes"] / block_nodes), math.ceil(stats["rows"] / block_rows))
    blocks = min(blocks, stats["nodes"])
    c = c.withColumn("blk", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int"))
    # rows per block: one small row per block, so the lookup is broadcast by construction
    block_sizes = F.broadcast(c.groupBy("blk").agg(F.count(F.lit(1)).alias("n")))
    touched = c.groupBy("item").agg(F.collect_set("blk").alias("blks"))
    routed = c.join(touched, "item").select(
        "item", "node", "blk", F.explode("blks").alias("other")
    ).select(
        "item", "node", "blk",
        F.least("blk", "other").alias("bi"), F.greatest("blk", "other").alias("bj"),
    )
    routed = (
        routed.join(block_sizes.select(F.col("blk").alias("bi"), F.col("n").alias("ni")), "bi")
        .join(block_sizes.select(F.col("blk").alias("bj"), F.col("n").alias("nj")), "bj")
        .withColumn("chunks", F.greatest(
            F.lit(1), F.ceil((F.col("ni") + F.when(F.col("bi") != F.col("bj"), F.col("nj")).otherwise(0))
                             / F.lit(block_rows))).cast("int"))
        .withColumn("chunk", F.pmod(F.xxhash64("item", F.lit("chunk")), F.col("chunks")).cast("int"))
    )
    links = routed.groupBy("bi", "bj", "chunk").applyInPandas(
        _block_links(min_shared, forest), "src string, dst string, shared long"
    )
    return links.groupBy("src", "dst").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= min_shared)


def shared_item_forest(carriers: DataFrame, min_shared: int, item: str = "item", node: str = "node",
                       block_nodes: int = BLOCK_NODES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(src, dst): edges with the connectivity of the graph linking nodes that share >= min_shared items.

    ``carriers`` holds distinct (item, node) rows. An unsplit block pair emits only a
    star per local component, never its pairs. Such an edge's node pair belongs to one
    block pair, so it never meets partial counts.
    """
    return _shared_items(carriers, min_shared, True, item, node, block_nodes, block_rows).select("src", "dst")


def shared_item_counts(carriers: DataFrame, min_shared: int = 1, item: str = "item", node: str = "node",
                       block_nodes: int = BLOCK_NODES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(src, dst, shared): nodes with src < dst that share at least ``min_shared`` items, and how many.

    ``carriers`` holds distinct (item, node) rows.
    """
    found = _shared_items(carriers, min_shared, False, item, node, block_nodes, block_rows)
    return found.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), "shared")
