"""Token ids in Arrow files: equal-length sequences and masks with zero-copy random access.

A shard is a pair of files in Arrow's IPC file format, written without
compression so that readers can map them into memory:

- ``*.tokens.arrow`` — record batches of ``BATCH_SEQUENCES`` rows (the last may
  be shorter) with ``ids`` and ``mask``, both fixed-size lists of the sequence
  length. The mask is false on padding, which only a shard's last row has. Row
  ``i`` is row ``i % BATCH_SEQUENCES`` of batch ``i // BATCH_SEQUENCES``.
- ``*.docs.arrow`` — id, start and length of each document in the shard's
  stream of ids; documents run on across sequences.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.llm.batches import even_slices
from tidemark.llm.tables import materialize
from tidemark.llm.tokens import default_tokenizer_path, worker_tokenizer

BATCH_SEQUENCES = 1024
#: Bytes of text encoded at once by a task.
ENCODE_BYTES = 2 << 20


class ShardWriter:
    """Writes one shard as documents arrive, holding one batch of sequences in memory."""

    def __init__(self, folder: str, dtype: np.dtype, sequence_tokens: int, id_type: pa.DataType) -> None:
        self.length, self.dtype = sequence_tokens, dtype
        self.path = f"{folder}/{uuid.uuid4().hex}"
        self.store, path = fs.FileSystem.from_uri(self.path)
        self.store.create_dir(path.rpartition("/")[0])
        ids = pa.list_(pa.from_numpy_dtype(dtype), sequence_tokens)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), sequence_tokens))])
        self.doc_schema = pa.schema([("id", id_type), ("start", pa.int64()), ("length", pa.int64())])
        self.out = self.store.open_output_stream(f"{path}.tokens.arrow")
        self.tokens = pa.ipc.new_file(self.out, self.schema)
        self.doc_out = self.store.open_output_stream(f"{path}.docs.arrow")
        self.docs = pa.ipc.new_file(self.doc_out, self.doc_schema)
        self.held, self.n_held, self.n_tokens = [], 0, 0

    def add(self, doc_ids: pa.Array, codes: list[bytes]) -> None:
        """Append documents, given their packed ids."""
        sizes = np.array([len(c) // self.dtype.itemsize for c in codes], np.int64)
        starts = self.n_tokens + np.cumsum(sizes) - sizes
        self.docs.write_batch(pa.record_batch([doc_ids, pa.array(starts), pa.array(sizes)], schema=self.doc_schema))
        self.held += codes
        self.n_held += int(sizes.sum())
        self.n_tokens += int(sizes.sum())
        full = BATCH_SEQUENCES * self.length
        if self.n_held >= full:
            stream = np.frombuffer(b"".join(self.held), self.dtype)
            for at in range(0, self.n_held - full + 1, full):
                self._write(stream[at:at + full], full)
            rest = stream[self.n_held // full * full:]
            self.held, self.n_held = [rest.tobytes()], len(rest)

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        self.tokens.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        if self.n_held:
            stream = np.frombuffer(b"".join(self.held), self.dtype)
            self._write(np.pad(stream, (0, -len(stream) % self.length)), len(stream))
        for stream in (self.tokens, self.out, self.docs, self.doc_out):
            stream.close()


class ShardReader:
    """Random access to a shard; local files are mapped into memory, not read."""

    def __init__(self, path: str) -> None:
        store, inner = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        opened = [pa.memory_map(f) if local else store.open_input_file(f) for f in (f"{inner}.tokens.arrow", f"{inner}.docs.arrow")]
        self.tokens, self.docs = (pa.ipc.open_file(f) for f in opened)

    def _batch(self, number: int) -> tuple[np.ndarray, pa.Array]:
        batch = self.tokens.get_batch(number)
        length = batch.schema.field("ids").type.list_size
        return batch.column(0).values.to_numpy().reshape(-1, length), batch.column(1)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (a view of the file) and mask of one sequence."""
        ids, mask = self._batch(number // BATCH_SEQUENCES)
        row = number % BATCH_SEQUENCES
        return ids[row], np.array(mask[row].as_py())

    def documents(self) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        """Batches of the document index with each document's ids, in order."""
        number, base, held = -1, 0, np.zeros(0)
        for at in range(self.docs.num_record_batches):
            docs, out = self.docs.get_batch(at), []
            for start, length in zip(docs.column(1).to_pylist(), docs.column(2).to_pylist()):
                pieces = []
                while length:
                    if start >= base + held.size:
                        base, number = base + held.size, number + 1
                        held = self._batch(number)[0].reshape(-1)
                        continue
                    piece = held[start - base:start - base + length]
                    pieces.append(piece)
                    start, length = start + len(piece), length - len(piece)
                out.append(np.concatenate(pieces) if len(pieces) != 1 else pieces[0])
            yield docs, out


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", sequence_tokens: int = 1024, end_id: int = 0) -> DataFrame:
    """Encode all documents and write them as shards in ascending order of id.

    ``folder`` is a path or URI that all executors can write to. Returns the
    manifest: shard, path (without the two files' endings), n_docs, n_tokens and
    start (ids in all earlier shards). Only files it names belong to the output;
    a task that was run again leaves its first attempt's files unnamed. Null and
    empty texts consist of the end id; documents of one id follow each other in
    the order of their texts, null ids come first. Other columns are ignored; an
    empty table gives an empty manifest.
    """
    path = tokenizer_path or default_tokenizer_path()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, shard, n_docs = worker_tokenizer(path), None, 0
        end = np.array([end_id], tokenizer.dtype).tobytes()
        for batch in (rows for whole in batches for rows in even_slices(whole, 1, ENCODE_BYTES)):
            shard = shard or ShardWriter(folder, tokenizer.dtype, sequence_tokens, batch.column(0).type)
            shard.add(batch.column(0), [c + end for c in tokenizer.encode(batch.column(1).to_pylist())])
            n_docs += len(batch)
        if shard:
            shard.close()
            yield pa.RecordBatch.from_pylist([{"shard": TaskContext.get().partitionId(), "path": shard.path,
                                               "n_docs": n_docs, "n_tokens": shard.n_tokens}],
                                             pa.schema([("shard", pa.int32()), ("path", pa.string()),
                                                        ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id")
    written = ordered.sortWithinPartitions("id", "text").mapInArrow(
        write, "shard int, path string, n_docs bigint, n_tokens bigint")
    manifest = materialize(written, "token-manifest")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(manifest: DataFrame, id_type: T.DataType) -> DataFrame:
    """The documents of written shards: id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds packed little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for docs, ids in ShardReader(path).documents():
                    start = pa.array(docs.column(1).to_numpy() + base)
                    code = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
                    yield pa.RecordBatch.from_arrays([docs.column(0), start, docs.column(2), code],
                                                     ["id", "start", "n_tokens", "ids"])

    schema = T.StructType([T.StructField("id", id_type), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    shards = max(manifest.count(), 1)
    return manifest.select("path", "start").repartition(shards).mapInArrow(read, schema)
