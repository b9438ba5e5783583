"""Near-duplicate documents by SimHash fingerprints, found through vantage-point trees.

A document's fingerprint holds the majority bits of its word shingles' hashes,
so similar texts differ in few bits. Distinct fingerprints are partitioned by
their Hamming distance to vantage fingerprints; by the triangle inequality only
fingerprints near a partition's boundary must also be compared beyond it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, linked_block_forest, local_roots
from tidemark.llm.tables import materialize

HASH_SEED = 42
#: Shingles whose bits are counted at once, which bounds memory on very long texts.
COUNT_CHUNK = 1 << 16
#: Fingerprints compared pairwise at the bottom of a tree.
LEAF_SIZE = 256


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, 0 when it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(len(words) - shingle_words, 0) + 1
    spans = list(zip(starts[:last].tolist(), (ends[-last:] - 1).tolist()))
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, last, COUNT_CHUNK):
        part = spans[at:at + COUNT_CHUNK]
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in part), ">u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint is the bigint with the same 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, fingerprint bigint")


@dataclass
class VantageNode:
    """Fingerprints within ``radius`` bits of ``point`` lie on the near side, the others on the far side."""

    point: np.uint64
    radius: int
    near: VantageNode | int
    far: VantageNode | int


def _cut(prints: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that split ``prints`` most evenly, None when they can't be split."""
    best = None
    for point in prints[np.linspace(0, len(prints) - 1, 8).astype(int)]:
        counts = np.cumsum(np.bincount(np.bitwise_count(prints ^ point), minlength=65))
        radius = int(np.argmin(np.abs(counts - len(prints) / 2)))
        balance = min(counts[radius], len(prints) - counts[radius])
        if balance and (best is None or balance > best[0]):
            best = balance, point, radius
    return best and best[1:]


def build_tree(sample: np.ndarray, leaves: int) -> VantageNode | int:
    """A vantage-point tree over a sample, with about ``leaves`` leaves numbered from 0."""
    number = iter(range(2 * leaves + 2))

    def grow(prints: np.ndarray, want: int) -> VantageNode | int:
        cut = _cut(prints) if want > 1 and len(prints) > 1 else None
        if cut is None:
            return next(number)
        near = np.bitwise_count(prints ^ cut[0]) <= cut[1]
        return VantageNode(*cut, grow(prints[near], (want + 1) // 2), grow(prints[~near], want // 2))

    return grow(sample, leaves)


def _sides(distance: np.ndarray, home: np.ndarray, radius: int, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the near and the far side: who goes there, and whether it lives there or only searches there.

    Of a pair split by the boundary, only the near one searches beyond it, so each pair meets once.
    """
    near = distance <= radius
    yield np.where(home, near, distance <= radius + reach), home
    yield np.where(home & ~near, True, distance > radius - reach), home & ~near


def deal(tree: VantageNode | int, prints: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every leaf: indices of the fingerprints to compare there, and whether each lives there."""
    stack = [(tree, np.arange(len(prints)), np.ones(len(prints), bool))]
    while stack:
        node, index, home = stack.pop()
        if not len(index):
            continue
        if isinstance(node, int):
            yield node, index, home
            continue
        distance = np.bitwise_count(prints[index] ^ node.point).astype(int)
        for child, (goes, lives) in zip((node.near, node.far), _sides(distance, home, node.radius, reach)):
            stack.append((child, index[goes], lives[goes]))


def close_links(prints: np.ndarray, home: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links with the components of all pairs within ``reach`` bits of which at least one lives here.

    Descends a vantage-point tree of these fingerprints until few are left, then compares those directly.
    """
    out = []
    stack = [(np.arange(len(prints)), home)]
    while stack:
        index, lives = stack.pop()
        own = index[lives]
        if not len(own) or len(index) < 2:
            continue
        cut = _cut(prints[own]) if len(own) > LEAF_SIZE else None
        if cut is not None:
            distance = np.bitwise_count(prints[index] ^ cut[0]).astype(int)
            stack += [(index[goes], stays[goes]) for goes, stays in _sides(distance, lives, cut[1], reach)]
            continue
        for a in range(0, len(own), LEAF_SIZE):
            for b in range(0, len(index), 4096):
                left, right = own[a:a + LEAF_SIZE], index[b:b + 4096]
                linked = np.bitwise_count(prints[left][:, None] ^ prints[right]) <= reach
                linked &= left[:, None] != right
                r, c = linked_block_forest(linked)
                out.append((left[r], right[c]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int))


def near_fingerprint_links(distinct: DataFrame, max_bits: int, shard_size: int = 50_000,
                           max_shards: int = 16_384) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    The tree that deals them to shards is fitted on at most 16 sampled
    fingerprints a shard; every fingerprint is dealt and compared exactly.
    """
    spark = distinct.sparkSession
    shards = min(max_shards, -(-distinct.count() // shard_size))
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(16 * shards).toPandas()["fingerprint"] if shards > 1 else []
    tree = spark.sparkContext.broadcast(build_tree(np.array(sample, np.int64).view(np.uint64), shards))

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for leaf, index, home in deal(tree.value, prints, max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(index), leaf, np.int32)), pa.array(prints[index].view(np.int64)), pa.array(home)],
                    ["shard", "fingerprint", "home"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        prints = shard["fingerprint"].to_numpy(np.int64)
        a, b = close_links(prints.view(np.uint64), shard["home"].to_numpy(bool), max_bits)
        root = local_roots(len(prints), a, b)
        moved = np.nonzero(root != np.arange(len(root)))[0]
        return pd.DataFrame({"a": prints[moved], "b": prints[root[moved]]})

    dealt = distinct.select("fingerprint").mapInArrow(to_shards, "shard int, fingerprint bigint, home boolean")
    return dealt.groupBy("shard").applyInPandas(search, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most ``max_bits`` bits.

    Returns (id, fingerprint, group) for every input row; ``group`` is the
    smallest id of the group. Texts without words (null, empty, blank) have
    fingerprint 0 and link like any other. Repeated rows stay repeated. A null
    id is never a group's name unless the group has no other. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "simhash-distinct")
    member = connected_components(near_fingerprint_links(distinct, max_bits))
    placed = distinct.join(member, distinct["fingerprint"] == member["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    first = placed.groupBy("root").agg(F.min("first").alias("group"))
    groups = placed.join(first, "root").select("fingerprint", "group")
    return rows.join(groups, "fingerprint").select("id", "fingerprint", "group")


def keep_first_of_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Repeats of a row become one row. Documents of one id with different texts
    are different documents: if their group is named after that id, all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    first = groups.where(F.col("id").eqNullSafe(F.col("group"))).select(F.col("id").alias("__first")).distinct()
    return docs.join(first, docs[id_col].eqNullSafe(first["__first"]), "left_semi").dropDuplicates([id_col, text_col])
