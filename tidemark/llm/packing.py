"""Packing of documents into token sequences under a mixture of sources.

Every source is a queue of documents. Windows of a fixed number of tokens are
filled by deficit round-robin: in each window a queue earns credit for its
share of the window, sends tokens while whole credits last, and carries what is
left into the next window. A queue that runs dry leaves its share to the others
in proportion. As queues are known beforehand, a queue's sent tokens after any
window follow directly from the credits earned, so each task places its own
documents, and deficits carry across partitions as they do across windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.llm.batches import even_slices
from tidemark.llm.tables import materialize
from tidemark.llm.tokens import default_tokenizer_path, worker_tokenizer

#: How the names of queues begin that sources without one of their own share.
SHARED = "\0shared"
#: Shared queues for sources of like weight for their size.
SHARED_QUEUES = 16
#: Bytes of text or ids that a task works on at once.
BATCH_BYTES = 2 << 20


class Mixture:
    """How many tokens each queue has sent after any number of windows."""

    def __init__(self, tokens: list[int], shares: list[float], window_tokens: int) -> None:
        self.tokens = np.array(tokens, np.int64)
        self.shares = np.array(shares, float)
        self.window = window_tokens
        self.total = int(self.tokens.sum())
        # Queue i is dry once each share has been served dry[i] times; between those times the rate is constant.
        self.dry = self.tokens / self.shares
        order = np.argsort(self.dry, kind="stable")
        self.turns = np.concatenate(([0.0], self.dry[order]))
        rates = self.shares[order][::-1].cumsum()[::-1]
        self.sent_at_turn = np.concatenate(([0.0], np.cumsum(np.diff(self.turns) * rates)))
        self.known: dict[int, tuple[list[int], list[int], list[int]]] = {}
        self.latest: dict[int, int] = {}  # the window in which each queue was placed last

    def sent(self, windows: int) -> np.ndarray:
        """Tokens of each queue in the first ``windows`` windows."""
        goal = windows * self.window
        if goal >= self.total:
            return self.tokens
        turn = np.interp(goal, self.sent_at_turn, self.turns)
        return np.minimum(self.tokens, np.floor(self.shares * turn).astype(np.int64))

    def _window(self, number: int) -> tuple[list[int], list[int], list[int]]:
        """Of each queue: tokens sent before a window and after it, and what to add to those to get global positions."""
        if number not in self.known:
            if len(self.known) > 4096:
                self.known.clear()
            before, after = self.sent(number), self.sent(number + 1)
            first = before.sum() + np.cumsum(after - before) - (after - before)
            self.known[number] = before.tolist(), after.tolist(), (first - before).tolist()
        return self.known[number]

    def place(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int]]:
        """(global position, length) of the runs in which a queue's tokens from ``start`` on are sent."""
        number = self.latest.get(queue, -1)
        if number < 0 or not self._window(number)[0][queue] <= start < self._window(number)[1][queue] + self.window:
            # A guess by the queue's rate, which may be one window late.
            turn = np.interp(start / self.shares[queue], self.turns, self.sent_at_turn)
            number = max(int(turn // self.window) - 1, 0)
        end = start + length
        while start < end:
            _, after, shift = self._window(number)
            if after[queue] > start:
                run = min(end, after[queue]) - start
                yield shift[queue] + start, run
                start += run
                self.latest[queue] = number
            number += 1


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, source_col: str,
                     end_id: int) -> DataFrame:
    """Token ids of every document, with its place in its source's queue within the partition.

    ``ids`` holds packed little-endian unsigned integers, 2 or 4 bytes each as the vocabulary needs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, tokenizer, queued = TaskContext.get().partitionId(), worker_tokenizer(tokenizer_path), {}
        end = np.array([end_id], tokenizer.dtype).tobytes()
        for batch in (rows for whole in batches for rows in even_slices(whole, 2, BATCH_BYTES)):
            ids = [code + end for code in tokenizer.encode(batch.column(2).to_pylist())]
            sizes, starts = [len(code) // len(end) for code in ids], []
            for source, n in zip(batch.column(1).to_pylist(), sizes):
                starts.append(queued.get(source, 0))
                queued[source] = starts[-1] + n
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                ["id", "source", "part", "part_start", "doc_tokens", "ids"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                         F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("source", T.StringType()),
        T.StructField("part", T.IntegerType()), T.StructField("part_start", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", proportions: Mapping[str, float] | None = None,
                   sequence_tokens: int = 1024, window_sequences: int = 64, end_id: int = 0,
                   max_queues: int = 1000) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of ``sequence_tokens`` tokens.

    Every window of ``window_sequences`` sequences holds the sources in the
    target ``proportions`` (relative weights by source; by default, and for
    sources without a weight, each source's share of all tokens) until sources
    run dry. The ``max_queues`` largest sources have queues of their own, which
    bounds what the driver and tasks know about queues. The others, and null,
    are dealt to shared queues, which carry the weights of all their sources:
    ``SHARED_QUEUES`` for each ratio of weight to size, in steps of an eighth of
    a doubling.

    Returns one row per piece: id, source, start (the document's tokens before
    it), length, doc_tokens, sequence_id, offset (in the sequence, without
    gaps) and ids (packed little-endian unsigned 32-bit integers). Only the
    last sequence is shorter. Null and empty texts consist of the end id;
    repeated rows are packed each; other columns are ignored; an empty table
    gives an empty result.
    """
    path = tokenizer_path or default_tokenizer_path()
    coded = materialize(encode_documents(docs, path, id_col, text_col, source_col, end_id), "tokens")
    width = worker_tokenizer(path).dtype.itemsize
    parts = materialize(coded.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens")), "queue-parts")
    total = parts.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).withColumn("share", F.col("tokens") / max(total, 1))
    if proportions is not None:
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in proportions.items() if w > 0], "source string, given double")
        sources = sources.join(given, "source", "left").withColumn("share", F.coalesce("given", "share"))
    # Sources that share a queue run dry together, so only those of like weight for their size may.
    rate = F.round(8 * F.log2(F.col("share") / F.col("tokens"))).cast("int")
    own = [r[0] for r in sources.where("source IS NOT NULL").orderBy(F.desc("tokens"), "source").limit(max_queues).select("source").collect()]
    shared = F.concat_ws(" ", F.lit(SHARED), rate, F.pmod(F.xxhash64("source"), F.lit(SHARED_QUEUES)))
    queue_of = materialize(sources.withColumn("queue", F.when(F.col("source").isin(own), F.col("source")).otherwise(shared)), "queues")
    queues = queue_of.groupBy("queue").agg(F.sum("tokens"), F.sum("share")).orderBy("queue").collect()
    mixture = docs.sparkSession.sparkContext.broadcast(
        Mixture([q[1] for q in queues], [q[2] for q in queues], sequence_tokens * window_sequences))
    number = {q[0]: i for i, q in enumerate(queues)}

    # The queue's tokens before this partition's part of it, and within that the tokens of its earlier sources.
    named = queue_of.select(F.col("source").alias("s"), "queue")
    parted = parts.join(named, parts["source"].eqNullSafe(named["s"])).drop("s")
    sums = parted.groupBy("queue", "part").agg(F.sum("tokens").alias("tokens"))
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("queue", "part").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("queue", "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("queue_before"))
    # Written, so that Spark knows how small it is when it chooses the join.
    starts = materialize(parted.withColumn("part_before", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(offsets, ["queue", "part"]).select(
        F.col("source").alias("s"), F.col("part").alias("p"), "queue", (F.col("queue_before") + F.col("part_before")).alias("queue_start")), "queue-starts")
    placed = coded.join(starts, coded["source"].eqNullSafe(starts["s"]) & (coded["part"] == starts["p"]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = mixture.value
        for batch in (rows for whole in batches for rows in even_slices(whole, 5, BATCH_BYTES)):
            rows, out, codes = [], [], []
            names_, starts_, ids_ = (batch.column(i).to_pylist() for i in (2, 3, 5))
            for row, (name, start, n, ids) in enumerate(zip(names_, starts_, batch.column(4).to_pylist(), ids_)):
                at, code = 0, np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()
                for position, run in plan.place(number[name], start, n):
                    while run:
                        sequence, offset = divmod(position, sequence_tokens)
                        length = min(run, sequence_tokens - offset)
                        rows.append(row)
                        out.append((at, length, sequence, offset))
                        codes.append(code[4 * at:4 * (at + length)])
                        at, position, run = at + length, position + length, run - length
            start, length, sequence, offset = (pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * 4))
            doc = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [doc.column(0), doc.column(1), start, length, doc.column(4), sequence, offset, pa.array(codes, pa.binary())],
                ["id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    schema = T.StructType([coded.schema["id"], coded.schema["source"], *(T.StructField(n, T.LongType()) for n in (
        "start", "length", "doc_tokens", "sequence_id", "offset")), T.StructField("ids", T.BinaryType())])
    return placed.select("id", "source", "queue", (F.col("queue_start") + F.col("part_start")).alias("start"),
                         "doc_tokens", "ids").mapInArrow(cut, schema)


def packed_sequences(pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0) -> DataFrame:
    """The sequences themselves: sequence_id, n_tokens and ids, padded to the full length with ``pad_id``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.full((len(batch), sequence_tokens), pad_id, np.int32)
            sizes = []
            for row, parts in enumerate(batch.column(1).to_pylist()):
                code = np.frombuffer(b"".join(p["ids"] for p in parts), "<u4")
                ids[row, :len(code)] = code
                sizes.append(len(code))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int32()), pa.array(list(ids), pa.list_(pa.int32()))],
                                             ["sequence_id", "n_tokens", "ids"])

    gathered = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return gathered.mapInArrow(join, "sequence_id bigint, n_tokens int, ids array<int>")
