"""Drawing documents that resemble a target corpus, by importance resampling of hashed word sequences.

A document's features are its runs of one to three words, hashed by CRC-32 into
buckets. Each document is scanned once, keeping the CRC of everything up to
each word's end. Appending bytes shifts a CRC by a linear map over GF(2), so
the CRC of any run of words is the CRC at its end with the shifted CRC at its
beginning cancelled out; no run is ever put together or hashed by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import even_slices
from tidemark.llm.tables import materialize

BATCH_BYTES = 1 << 20
#: Letters, digits and all bytes of other scripts make words; capital letters become small ones, the rest blanks.
WORD_BYTES = bytes(b if chr(b).isdigit() or chr(b).isalpha() else 32 for b in bytes(range(128)).lower()) + bytes(range(128, 256))
#: Shifts by fewer bytes than this have tables of their own.
SHORT = 256


@cache
def _short_shifts() -> np.ndarray:
    """For each number of bytes below SHORT, what each value of each of a CRC's four bytes becomes when shifted."""
    byte = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(SHORT):
        tables.append(byte[tables[-1] & 255] ^ tables[-1] >> 8)
    return np.stack(tables)


def _through(tables: np.ndarray, which: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
    return (tables[which, 0, crc & 255] ^ tables[which, 1, crc >> 8 & 255] ^ tables[which, 2, crc >> 16 & 255] ^ tables[which, 3, crc >> 24])


def shift(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """What ``crc`` contributes to a CRC-32 after ``n_bytes`` more bytes."""
    tables = _short_shifts()
    crc = _through(tables, n_bytes % SHORT, crc)
    longer, step = n_bytes // SHORT, tables[SHORT:]
    while longer.any():
        crc = np.where(longer & 1, _through(step, 0, crc), crc)
        longer, step = longer >> 1, _through(step, 0, step[0])[None]
    return crc


def word_run_crcs(texts: list[str | None], longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text, and per length of run the text and the CRC of each run of that many words."""
    split = [(t or "").encode().translate(WORD_BYTES).split() for t in texts]
    n_words = np.array([len(words) for words in split], np.int64)
    words = list(chain.from_iterable(split))
    # One scan over all words, each with a blank before it.
    ends = np.array(list(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0)), np.uint32)
    starts = shift(ends[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    text = np.repeat(np.arange(len(split)), n_words)
    until = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)  # bytes scanned up to each word's end
    runs = []
    for n in range(1, longest + 1):
        first = np.flatnonzero(text[:len(text) - n + 1] == text[n - 1:]) if len(text) >= n else np.zeros(0, np.int64)
        runs.append((text[first], ends[first + n] ^ shift(starts[first], until[first + n] - until[first] - 1)))
    return n_words, runs


def feature_counts(texts: DataFrame, text_col: str = "text", buckets: int = 10_000, longest: int = 3) -> DataFrame:
    """How often the features of all texts fall into each bucket: bucket and n, without empty buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for whole in batches:
            for batch in even_slices(whole, 0, BATCH_BYTES):
                for _, crcs in word_run_crcs(batch.column(0).to_pylist(), longest)[1]:
                    counts += np.bincount(crcs % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["bucket", "n"])

    return texts.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text", buckets: int = 10_000, longest: int = 3) -> np.ndarray:
    """A thousandfold log ratio of each bucket's smoothed share in ``target`` to that in ``docs``, rounded down."""
    source, wanted = (np.zeros(buckets, np.int64), np.zeros(buckets, np.int64))
    for table, counts in ((docs, source), (target, wanted)):
        for row in feature_counts(table, text_col, buckets, longest).collect():  # at most ``buckets`` rows
            counts[row["bucket"]] = row["n"]
    all_source, all_wanted = float(source.sum() + buckets), float(wanted.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_wanted)))
                     for s, t in zip(source.tolist(), wanted.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 3) -> DataFrame:
    """id, n_words, n_features and weight (the sum of its features' gains) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in even_slices(whole, 1, BATCH_BYTES):
                n_words, runs = word_run_crcs(batch.column(1).to_pylist(), longest)
                weight = np.zeros(len(batch), np.int64)
                for text, crcs in runs:
                    total = np.concatenate(([0], np.cumsum(gains[crcs % len(gains)])))
                    ends = np.searchsorted(text, np.arange(len(batch) + 1))
                    weight += np.diff(total[ends])
                features = sum(np.maximum(n_words - n, 0) for n in range(longest))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(features), pa.array(weight)],
                                                 ["id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), *(T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight"))]))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                     id_col: str = "doc_id", text_col: str = "text", buckets: int = 10_000, longest: int = 3) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words without replacement, likelier the more they resemble ``target``.

    Returns one row per document: id, n_features, weight, score (the weight plus
    noise that depends on ``seed`` and the id alone) and rank: 1, 2, 3... by
    falling score, ties to the smaller id, null for documents not drawn. Null
    and empty texts have no features and weigh 0. Repeated rows are documents
    of their own; null ids share one noise and lose ties. ``target`` may be
    empty. Other columns are ignored; an empty table gives an empty result.
    """
    gains = bucket_gains(docs, target, text_col, buckets, longest)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(uniform))).cast("long")
    weighed = weigh_documents(docs, gains, id_col, text_col, longest).withColumn("score", F.col("weight") + noise)
    scored = materialize(weighed, "importance")

    # Ranks without gathering all rows: sorted ranges, numbered within, plus the rows of the ranges before.
    order = [F.desc("score"), F.asc_nulls_last("id")]
    able = scored.where(F.col("n_words") >= min_words)
    placed = materialize(able.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "importance-order")
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())  # a row per range
    drawn = sum(n for _, n in sizes) * percent // 100
    starts = docs.sparkSession.createDataFrame(list(zip((p for p, _ in sizes), accumulate((n for _, n in sizes), initial=0))), "part long, before long")
    position = F.col("before") + within + 1
    ranked = placed.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", F.when(position <= drawn, position))
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(rest.select(columns))
