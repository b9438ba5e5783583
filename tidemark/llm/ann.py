"""Approximate nearest neighbours by one navigable small-world graph per shard.

Distinct vectors are dealt to shards at random. Each shard's task builds a
hierarchical graph over its vectors and stores it as flat arrays in one row:
the vectors, and for every layer a matrix of neighbour numbers. Blocks of
queries then walk every shard's graph, and the shards' nearest are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.tables import materialize
from tidemark.llm.vectors import matrix, unit, usable_vector

#: Nodes that are linked by comparing all of them, before the graph grows by searching itself.
SEED_NODES = 128
#: Candidates taken up in one step of a search for each query.
STEP = 4
#: Vectors a shard has at least before there are more shards than tasks that run at once.
FEWEST_NODES = 4096
#: Queries whose candidates are scored at once in double precision.
SCORE_ROWS = 64


@dataclass
class Graph:
    """Unit vectors, and per layer (lowest first) the neighbours of its nodes, -1 where there are fewer.

    Nodes are numbered so that each layer holds the first ones of the layer below.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]


def _search_layer(vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                  width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search for all queries in step: (node numbers, cosines), nearest first, -1 where fewer were found."""
    n_queries, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((n_queries, len(neighbours)), np.int16)
    found = np.full((n_queries, width), -1)
    score = np.full((n_queries, width), -np.inf, np.float32)
    todo = np.zeros((n_queries, width), bool)
    found[:, 0], score[:, 0], todo[:, 0] = entry, np.einsum("qd,qd->q", queries, vectors[entry]), True
    seen[rows, entry] = -1
    while len(rows):
        # The nearest candidates whose neighbours weren't looked at yet.
        order = np.argsort(np.where(todo[rows], -score[rows], np.inf), axis=1)[:, :STEP]
        usable = np.take_along_axis(todo[rows], order, axis=1)
        rows, order, usable = rows[usable[:, 0]], order[usable[:, 0]], usable[usable[:, 0]]
        if not len(rows):
            break
        todo[rows[:, None], order] = False
        fresh = neighbours[np.where(usable, found[rows[:, None], order], 0)]
        fresh = np.where(usable[:, :, None], fresh, -1).reshape(len(rows), -1)
        # A node may be a neighbour of several candidates: the last one to leave its mark counts.
        mark = np.arange(1, fresh.shape[1] + 1, dtype=np.int16)
        new = (fresh >= 0) & (seen[rows[:, None], fresh] == 0)
        r, c = np.nonzero(new)
        seen[rows[r], fresh[r, c]] = mark[c]
        new[r, c] = seen[rows[r], fresh[r, c]] == mark[c]
        near = np.matmul(vectors[np.where(new, fresh, 0)], queries[rows][:, :, None])[:, :, 0]
        all_score = np.concatenate((score[rows], np.where(new, near, -np.inf)), axis=1)
        best = np.argpartition(-all_score, width - 1, axis=1)[:, :width]
        score[rows] = np.take_along_axis(all_score, best, axis=1)
        found[rows] = np.take_along_axis(np.concatenate((found[rows], np.where(new, fresh, -1)), axis=1), best, axis=1)
        todo[rows] = np.take_along_axis(np.concatenate((todo[rows], new), axis=1), best, axis=1)
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(found, order, axis=1), np.take_along_axis(score, order, axis=1)


def _spread(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int) -> np.ndarray:
    """Choose up to ``count`` neighbours of each node: near ones, each nearer to the node than to those chosen before.

    Places left over go to the nearest of the others, so that groups of near copies stay linked.
    """
    near = np.einsum("nd,ncd->nc", vectors[nodes], vectors[candidates]).astype(np.float32)
    near[candidates < 0] = -np.inf
    order = np.argsort(-near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(near, order, axis=1)
    between = np.matmul(vectors[candidates], vectors[candidates].transpose(0, 2, 1))
    chosen = np.zeros(candidates.shape, bool)
    for c in range(candidates.shape[1]):
        rival = np.where(chosen[:, :c], between[:, c, :c], -np.inf).max(axis=1, initial=-np.inf)
        chosen[:, c] = (near[:, c] > rival) & (candidates[:, c] >= 0) & (chosen[:, :c].sum(axis=1) < count)
    rank = np.argsort(np.where(chosen, 0, 2) + (candidates < 0), axis=1, kind="stable")[:, :count]
    out = np.take_along_axis(candidates, rank, axis=1)
    return np.pad(out, ((0, 0), (0, count - out.shape[1])), constant_values=-1)


def _link_back(vectors: np.ndarray, neighbours: np.ndarray, nodes: np.ndarray) -> None:
    """Add each node to its neighbours' lists, choosing anew where a list is full."""
    source = np.repeat(nodes, neighbours.shape[1])
    target = neighbours[nodes].reshape(-1)
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    owners, first = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
    count = neighbours.shape[1]
    incoming = np.full((len(owners), count), -1)
    kept = place < count
    incoming[np.searchsorted(owners, target[kept]), place[kept]] = source[kept]
    for at in range(0, len(owners), 1024):
        part = owners[at:at + 1024]
        neighbours[part] = _spread(vectors, part, np.concatenate((neighbours[part], incoming[at:at + 1024]), axis=1), count)


def build_graph(vectors: np.ndarray, links: int = 16, width: int = 64) -> Graph:
    """A hierarchical navigable small-world graph over distinct unit vectors in random order.

    Each layer holds 1/``links`` of the nodes below and is built from the top,
    in batches of at most as many nodes as it has: these search the graph so
    far, choose their neighbours and are linked back.
    """
    vectors = vectors.astype(np.float32)
    sizes = [len(vectors)]
    while sizes[-1] > SEED_NODES:
        sizes.append(max(sizes[-1] // links, 1))
    graph = Graph(vectors, [])
    for level in range(len(sizes) - 1, -1, -1):
        size, count = sizes[level], links if level else 2 * links
        neighbours = np.full((size, count), -1)
        done = min(size, SEED_NODES)
        seed = np.arange(done)
        others = np.array([np.delete(seed, i) for i in seed]).reshape(done, -1)
        neighbours[:done] = _spread(vectors, seed, others, count)
        while done < size:
            nodes = np.arange(done, min(size, 2 * done, done + 1024))
            entry = _descend(graph, vectors[nodes])
            entry[entry >= done] = 0  # the node isn't in this layer yet
            found, _ = _search_layer(vectors, neighbours[:done], vectors[nodes], entry, width)
            neighbours[nodes] = _spread(vectors, nodes, found, count)
            _link_back(vectors, neighbours, nodes)
            done = int(nodes[-1]) + 1
        graph.layers.insert(0, neighbours)
    return graph


def _descend(graph: Graph, queries: np.ndarray) -> np.ndarray:
    """The nearest node to each query that a walk from the top layer down meets; node 0 without layers."""
    entry = np.zeros(len(queries), int)
    for neighbours in reversed(graph.layers):
        entry = _search_layer(graph.vectors, neighbours, queries, entry, 4)[0][:, 0]
    return entry


def search_graph(graph: Graph, queries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` nearest nodes found for each unit query, nearest first, -1 where there are fewer."""
    upper = Graph(graph.vectors, graph.layers[1:])
    queries = queries.astype(np.float32)
    return _search_layer(graph.vectors, graph.layers[0], queries, _descend(upper, queries), width)[0]


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", ids_per_vector: int = 6,
                shard_size: int = 16384, links: int = 16) -> DataFrame:
    """One row per shard: shard, size (of a vector), ids, vectors and the graph's layers as packed arrays.

    Every row with a usable vector is indexed. Equal vectors make one node with
    their ``ids_per_vector`` smallest distinct ids, enough to answer searches
    for one fewer nearest exactly. Every search visits every shard, so there are
    only as many as ``shard_size`` or the tasks that run at once ask for.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable_vector(F.col("vector")))
    ranked = usable.distinct().withColumn("rank", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    nodes = materialize(ranked.where(F.col("rank") <= ids_per_vector).groupBy("vector").agg(
        F.array_sort(F.collect_list("id")).alias("ids")), "ann-nodes")
    n_nodes, at_once = nodes.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-n_nodes // shard_size), min(-(-n_nodes // FEWEST_NODES), at_once), 1)

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        rows = np.stack(shard["vector"].to_numpy()).astype("<f8")
        ids = np.zeros((len(rows), ids_per_vector), "<i8")
        for row, own in enumerate(shard["ids"]):
            ids[row, :len(own)] = own
        graph = build_graph(unit(rows), links)
        return pd.DataFrame({"shard": [int(shard["shard"].iloc[0])], "size": [rows.shape[1]], "ids": [ids.tobytes()],
                             "n_ids": [shard["ids"].str.len().to_numpy("<i4").tobytes()], "vectors": [rows.tobytes()],
                             "layers": [[layer.astype("<i4").tobytes() for layer in graph.layers]]})

    dealt = nodes.withColumn("size", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    built = dealt.groupBy("shard", "size").applyInPandas(build, "shard int, size int, ids binary, n_ids binary, vectors binary, layers array<binary>")
    return materialize(built, "ann-index")


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            width: int = 128, links: int = 16, block_rows: int = 1024) -> DataFrame:
    """The ``k`` nearest indexed vectors found for each query, by cosine in double precision.

    Returns (query_id, rank, id, score), nearest first and ties to the smaller
    id. A vector with the query's own id is no answer. Queries without a usable
    vector get no rows; a repeated query is answered once; fewer than ``k``
    rows come back when there are fewer candidates. ``width`` sets how many
    candidates a search keeps: more find more, and take longer.
    """
    asked = queries.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable_vector(F.col("vector"))).distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                for at in range(0, len(same), block_rows):
                    part = same.slice(at, block_rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(size)], pa.int32()), pa.array([part.column(0).to_numpy().astype("<i8").tobytes()]),
                         pa.array([matrix(part.column(1)).tobytes()])], ["size", "query_ids", "queries"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = np.frombuffer(row["vectors"], "<f8").reshape(-1, row["size"])
                ids = np.frombuffer(row["ids"], "<i8").reshape(len(raw), -1)
                filled = np.arange(ids.shape[1]) < np.frombuffer(row["n_ids"], "<i4")[:, None]
                layers = [np.frombuffer(x, "<i4").reshape(-1, links * (1 if i else 2)) for i, x in enumerate(row["layers"])]
                asked_ids = np.frombuffer(row["query_ids"], "<i8")
                asked_for = np.frombuffer(row["queries"], "<f8").reshape(len(asked_ids), -1)
                found = search_graph(Graph(unit(raw).astype(np.float32), layers), unit(asked_for), width)
                for at in range(0, len(found), SCORE_ROWS):
                    near, vectors, own_ids = (x[at:at + SCORE_ROWS] for x in (found, asked_for, asked_ids))
                    lengths = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(raw, axis=1)[near]
                    score = np.einsum("qd,qfd->qf", vectors, raw[near]) / lengths
                    q, f, i = np.nonzero(filled[near] & (ids[near] != own_ids[:, None, None]) & (near >= 0)[:, :, None])
                    answer, value = ids[near[q, f], i], score[q, f]
                    order = np.lexsort((answer, -value, q))
                    q, answer, value = q[order], answer[order], value[order]
                    new = np.ones(len(q), bool)  # an id may have several vectors that score alike
                    new[1:] = (q[1:] != q[:-1]) | (answer[1:] != answer[:-1]) | (value[1:] != value[:-1])
                    q, answer, value = q[new], answer[new], value[new]
                    best = np.arange(len(q)) - np.searchsorted(q, q) < k
                    yield pa.RecordBatch.from_arrays([pa.array(own_ids[q[best]]), pa.array(answer[best]), pa.array(value[best])],
                                                     ["query_id", "id", "score"])

    blocks = asked.withColumn("size", F.size("vector")).mapInArrow(pack, "size int, query_ids binary, queries binary")
    # Shards are dealt to as many groups as there are tasks, and every group gets the queries once.
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(min(index.agg(F.max("shard")).first()[0] or 0, tasks - 1), 0) + 1
    sent = materialize(blocks, "ann-queries").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    dealt = index.withColumn("group", F.col("shard") % groups)
    # Spark takes the repeated queries for as small as one copy of them and would collect them all for a broadcast.
    pairs = sent.repartition(tasks, "group").join(dealt.repartition(tasks, "group").hint("merge"), ["group", "size"]).drop("group", "shard")
    found = pairs.mapInArrow(search, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", "id", "score").distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
