"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are sorted by the grid cells of their leading principal components, as
a sequence in which near vectors tend to stand close together. The sequence is
joined with itself by intervals: two intervals whose bounding boxes lie farther
apart than any allowed pair are skipped whole, others are halved and joined
again, down to short runs that are compared by their cosines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, linked_block_forest
from tidemark.llm.tables import materialize
from tidemark.llm.vectors import matrix, unit, usable_vector

#: Vectors the principal directions are fitted on; they only decide the sort order.
DIRECTION_SAMPLE = 4096
#: Sequence blocks in one interval of the first join step.
INTERVAL_BLOCKS = 32
#: Blocks that a partition of the sequence should hold at least.
PARTITION_BLOCKS = 8
#: Sequence runs that are compared directly.
RUN_ROWS = 128


def principal_directions(vectors: np.ndarray, dims: int) -> np.ndarray:
    """The directions of greatest variance, one per column."""
    centred = vectors - vectors.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred)
    return directions[:, np.argsort(-values, kind="stable")[:dims]]


def _apart(low_a: Column, high_a: Column, low_b: Column, high_b: Column) -> Column:
    """The squared distance between two boxes."""
    def between(low: Column, high: Column) -> Column:
        return F.zip_with(low, high, lambda x, y: x - y)

    gaps = F.zip_with(between(low_a, high_b), between(low_b, high_a), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)


def joined_runs(left: np.ndarray, right: np.ndarray, reach: float) -> Iterator[tuple[slice, slice]]:
    """Pairs of runs of two sequences of vectors that may hold pairs within ``reach``, by their bounding boxes."""
    stack = [(0, len(left), 0, len(right))]
    while stack:
        a, b, c, d = stack.pop()
        x, y = left[a:b], right[c:d]
        gap = np.maximum(0, np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)))
        if gap @ gap > reach * reach:
            continue
        if max(b - a, d - c) <= RUN_ROWS:
            yield slice(a, b), slice(c, d)
        elif b - a >= d - c:
            middle = (a + b) // 2
            stack += [(a, middle, c, d), (middle, b, c, d)]
        else:
            middle = (c + d) // 2
            stack += [(a, b, c, middle), (a, b, middle, d)]


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = 0.93, grid_dims: int = 8,
                           block_rows: int = 1024) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``, and group what is linked.

    Returns one row per input row: id, n_links (other rows linked directly),
    component (the smallest id reachable by links) and kept (whether that is
    its own). Rows whose label is null, or whose vector is null, zero or has
    null or non-finite components, link with nothing. Equal vectors are
    compared once and counted as often as they occur. Vectors of different
    lengths never link. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & usable_vector(F.col("vector")))
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    blocks = materialize(_sequence_blocks(nodes, min_cosine, grid_dims, block_rows), "vector-blocks")
    found = materialize(_compare(blocks, _near_blocks(blocks, min_cosine), min_cosine), "vector-links")

    links = found.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    member = connected_components(found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    placed = nodes.join(links, "node", "left").join(member, "node", "left").select(
        "label", "vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("root"))
    names = placed.groupBy("root").agg(F.min("first").alias("component"))
    named = placed.join(names, "root").select(F.col("label").alias("l"), F.col("vector").alias("v"), "n_links", "component")
    return rows.join(named, (rows["label"] == named["l"]) & (rows["vector"] == named["v"]), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"),
        F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept"))


def _sequence_blocks(nodes: DataFrame, min_cosine: float, grid_dims: int, block_rows: int) -> DataFrame:
    """The vectors in epsilon grid order, packed in blocks of one label and length with their bounding boxes."""
    reach = _reach(min_cosine)
    sized = nodes.withColumn("size", F.size("vector"))
    common = sized.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    sample = sized.where(F.col("size") == (common[0] if common else 0)).orderBy(F.xxhash64("node")).limit(DIRECTION_SAMPLE)
    known = principal_directions(unit(matrix(sample.select("vector").toArrow().column(0))), grid_dims) if common else np.zeros((0, 0))

    def places(units: np.ndarray) -> np.ndarray:
        """Projections on the principal directions; vectors of an unusual length all lie at the origin."""
        return units @ known if units.shape[1] == len(known) else np.zeros((len(units), known.shape[1]))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                cells = np.clip(np.floor(places(unit(matrix(part.column(4)))) / reach) + 128, 0, 255).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([c.tobytes() for c in cells], pa.binary())],
                                                 [*part.schema.names, "cell"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        names = ["block", "label", "size", "low", "high", "nodes", "copies", "vectors"]
        for batch in batches:
            spaces = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            cuts = [0, *(i for i in range(1, len(spaces)) if spaces[i] != spaces[i - 1]), len(spaces)]
            for start, end in zip(cuts, cuts[1:]):
                for at in range(start, end, block_rows):
                    part = batch.slice(at, min(block_rows, end - at))
                    units = unit(matrix(part.column(4)))
                    box = places(units)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number]), part.column(0).slice(0, 1), part.column(1).slice(0, 1),
                        pa.array([box.min(axis=0)], pa.list_(pa.float64())), pa.array([box.max(axis=0)], pa.list_(pa.float64())),
                        pa.array([part.column(2).to_numpy().tobytes()]), pa.array([part.column(3).to_numpy().tobytes()]),
                        pa.array([units.tobytes()])], names)
                    number += 1

    label, vector = (nodes.schema[c].dataType.simpleString() for c in ("label", "vector"))
    columns = f"label {label}, size int, node bigint, copies bigint, vector {vector}, cell binary"
    order = ["label", "size", "cell", "node"]
    sequence = sized.select("label", "size", "node", "copies", "vector").mapInArrow(project, columns)
    # Blocks end with their partition, so a partition should fill several; a great many small blocks make as many pairs.
    full = -(-nodes.count() // (PARTITION_BLOCKS * block_rows))
    return sequence.repartitionByRange(*order).sortWithinPartitions(*order).coalesce(max(full, 1)).mapInArrow(
        pack, f"block bigint, label {label}, size int, low array<double>, high array<double>, "
              "nodes binary, copies binary, vectors binary")


def _reach(min_cosine: float) -> float:
    """The distance of unit vectors at that cosine, with room for rounding."""
    return math.sqrt(max(2 - 2 * min_cosine, 0)) + 1e-6


def _near_blocks(blocks: DataFrame, min_cosine: float) -> DataFrame:
    """Pairs (left, right) of blocks that may hold near vectors: first of intervals of the sequence, then within those."""
    limit = _reach(min_cosine) ** 2
    heads = blocks.select("block", "label", "size", "low", "high", F.floor(F.col("block") / INTERVAL_BLOCKS).alias("interval"))

    def corner(smallest: bool) -> Column:
        column, pick = ("low", F.least) if smallest else ("high", F.greatest)
        return F.reduce(F.collect_list(column), F.first(column), lambda a, b: F.zip_with(a, b, lambda x, y: pick(x, y))).alias(column)

    def pairs(boxes: DataFrame, number: str, keys: list[str], other: DataFrame) -> DataFrame:
        a, b = boxes.alias("a"), other.alias("b")
        same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
        near = _apart(F.col("a.low"), F.col("a.high"), F.col("b.low"), F.col("b.high")) <= limit
        return a.join(b, [*same, F.col(f"a.{number}") <= F.col(f"b.{number}"), near])

    intervals = heads.groupBy("label", "size", "interval").agg(corner(True), corner(False))
    near = pairs(intervals, "interval", ["label", "size"], intervals).select(
        F.col("a.label").alias("label"), F.col("a.size").alias("size"), F.col("a.interval").alias("interval"), F.col("b.interval").alias("next"))
    left = heads.join(near, ["label", "size", "interval"]).drop("interval").withColumnRenamed("next", "interval")
    return pairs(left, "block", ["label", "size", "interval"], heads).select(
        F.col("a.block").alias("left"), F.col("b.block").alias("right"))


def _compare(blocks: DataFrame, pairs: DataFrame, min_cosine: float) -> DataFrame:
    """For each pair of blocks: linked nodes with the rows they link to there, and a forest of links (node, other)."""
    reach = _reach(min_cosine)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = [[np.frombuffer(row[f"{side}_{c}"], t) for c, t in (("nodes", "<i8"), ("copies", "<i8"), ("vectors", "<f8"))]
                         for side in "ab"]
                (a, copies_a, x), (b, copies_b, y) = sides
                x, y = x.reshape(len(a), -1), y.reshape(len(b), -1)
                linked = np.zeros((len(a), len(b)), bool)
                for i, j in joined_runs(x, y, reach):
                    linked[i, j] = x[i] @ y[j].T >= min_cosine
                same = row["left"] == row["right"]
                if same:
                    np.fill_diagonal(linked, False)
                counts = [(a, linked @ copies_b)] + ([] if same else [(b, copies_a @ linked)])
                r, c = linked_block_forest(linked)
                for nodes, links in counts:
                    some = links > 0
                    yield _links(nodes[some], links[some], None)
                yield _links(a[r], np.zeros(len(r), np.int64), b[c])

    def side(name: str) -> DataFrame:
        return blocks.select(F.col("block").alias(f"{name}_block"), *(F.col(c).alias(f"{name}_{c}") for c in ("nodes", "copies", "vectors")))

    work = pairs.join(side("a"), F.col("left") == F.col("a_block")).join(side("b"), F.col("right") == F.col("b_block"))
    return work.drop("a_block", "b_block").mapInArrow(compare, "node bigint, links bigint, other bigint")


def _links(nodes: np.ndarray, links: np.ndarray, others: np.ndarray | None) -> pa.RecordBatch:
    other = pa.nulls(len(nodes), pa.int64()) if others is None else pa.array(others, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(links, pa.int64()), other], ["node", "links", "other"])
