"""Connected components of links, inside a task (numpy) and across the cluster (Spark)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import materialize

#: Parts over which the links of one node are spread.
NODE_PARTS = 1024


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the links ``left[i]``-``right[i]``."""
    root = np.arange(n)
    while True:
        a, b = root[left], root[right]
        if (a == b).all():
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def linked_block_forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what a boolean matrix (rows by columns) connects, at most one per row and column.

    A dense group would yield a link for each of its pairs; a spanning forest
    has the same components. Returns row and column indices of the forest.
    """
    rows, cols = np.nonzero(linked.any(axis=1))[0], np.nonzero(linked.any(axis=0))[0]
    dense = linked[np.ix_(rows, cols)]
    out_r, out_c = [], []
    while dense.size:
        # The first remaining row absorbs its columns, and the rows those columns touch, until nothing is added.
        in_row, in_col = np.zeros(len(rows), bool), dense[0].copy()
        in_row[0] = True
        out_r.append(np.full(in_col.sum(), rows[0]))
        out_c.append(cols[in_col])
        fresh = in_col
        while fresh.any():
            first = fresh & True
            hit = dense[:, first].any(axis=1) & ~in_row
            out_r.append(rows[hit])
            out_c.append(cols[first][dense[np.ix_(hit, first)].argmax(axis=1)])
            in_row |= hit
            reached = dense[hit].any(axis=0) & ~in_col if hit.any() else np.zeros_like(in_col)
            if reached.any():
                out_c.append(cols[reached])
                out_r.append(rows[hit][dense[np.ix_(hit, reached)].argmax(axis=0)])
            in_col |= reached
            fresh = reached
        dense = dense[np.ix_(~in_row, ~in_col)]
        rows, cols = rows[~in_row], cols[~in_col]
    return (np.concatenate(out_r), np.concatenate(out_c)) if out_r else (rows[:0], cols[:0])


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one from every node to the smallest node it reaches within the batch."""
    for batch in batches:
        nodes, place = np.unique(np.concatenate([column.to_numpy() for column in batch.columns]), return_inverse=True)
        root = local_roots(len(nodes), *np.split(place, 2))
        moved = root != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["u", "v"])


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with ``m``, the smallest v of each u.

    The pairs of a node are spread over parts; only each part's smallest v ever
    meets by node, so a node that is linked to a third of all others is no
    larger a task than the rest.
    """
    spread = pairs.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(NODE_PARTS)))
    smallest = spread.groupBy("u", "part").agg(F.min("v").alias("m")).select(
        "u", "part", F.min("m").over(Window.partitionBy("u")).alias("m"))
    return spread.join(smallest, ["u", "part"]).select("u", "v", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two bigint columns, ``a`` and ``b``; order, repeats and
    self-links don't matter. Returns (node, root) for nodes with at least one
    link to another node. Links are first thinned out where they lie. Then every
    round hangs all neighbours of a node on its smallest neighbour, first the
    larger ones, then the smaller ones, so the number of rounds grows with the
    logarithm of a component's diameter. The links never leave the cluster; only
    a row count and checksum do.
    """
    edges = materialize(links.where("a <> b").select("a", "b").mapInArrow(_contract, "u bigint, v bigint").distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        larger = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        smaller = _with_smallest(larger).select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = materialize(smaller.distinct(), "links")
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]
