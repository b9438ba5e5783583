"""Runs of words that repeat with a period, such as a phrase said over and over.

A run of period q spans at least four periods. At the scale B (a power of two)
with B <= q < 2B it therefore covers two neighbouring aligned blocks of B words
which both occur again q words later. So each block is compared with all
places at distance B to 2B - 1 at once: the sum of squared differences between
word numbers comes from a convolution by a number-theoretic transform, without
rounding, and is zero exactly where the block occurs. Distances shared by
neighbouring blocks are checked word by word and extended to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import even_slices

#: A prime below 2**32 for transforms of up to 2**30 numbers, and a generator of its multiplicative group.
PRIME, GENERATOR = 3 * 2**30 + 1, 5
P = np.uint64(PRIME)
#: Numbers transformed at once, so that they stay in the processor's cache.
TRANSFORMED = 1 << 15
BATCH_BYTES = 1 << 21
#: Periods a run spans at least, and words if that is more.
MIN_PERIODS, MIN_WORDS = 4, 6


def _rest(x: np.ndarray) -> np.ndarray:
    return x - x // P * P


def _below(x: np.ndarray) -> np.ndarray:
    """The remainder of numbers below twice the prime; smaller ones wrap around and stay."""
    return np.minimum(x, x - P)


@cache
def _factors(half: int, inverse: bool) -> np.ndarray:
    """Powers of the root of unity of order ``2 * half``, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half) * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate((powers, _rest(powers * np.uint64(pow(root, len(powers), PRIME)))))
    return powers[:, None]


def transform(columns: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each column followed by as many zeros, in bit-reversed order."""
    half, n = columns.shape
    out = np.concatenate((columns, _rest(columns * _factors(half, False))))
    half //= 2
    while half:
        pairs = out.reshape(-1, 2, half, n)
        a, b = pairs[:, 0], pairs[:, 1]
        difference = a + P
        difference -= b
        a += b
        np.minimum(a, a - P, out=a)
        b[...] = _rest(_below(difference) * _factors(half, False))
        half //= 2
    return out


def transform_back(columns: np.ndarray) -> np.ndarray:
    """The first half of each column whose transform is given, times the column's length. Overwrites its input."""
    size, n = columns.shape
    half = 1
    while half < size:
        pairs = columns.reshape(-1, 2, half, n)
        a, b = pairs[:, 0], _rest(pairs[:, 1] * _factors(half, True))
        if 2 * half < size:
            pairs[:, 1] = _below(a + P - b)
        a += b
        np.minimum(a, a - P, out=a)
        half *= 2
    return columns[:size // 2]


@cache
def _negated(size: int) -> np.ndarray:
    """Where the transform holds the value of the negated index, in bit-reversed order."""
    index = reduce(lambda known, _: np.concatenate((2 * known, 2 * known + 1)), range(size.bit_length() - 1), np.zeros(1, np.int64))
    place = np.empty_like(index)
    place[index] = np.arange(size)
    return place[-index % size]


def block_matches(words: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(distance, number of the block) for all blocks that occur again ``block`` to ``2 * block - 1`` words later.

    The last two blocks only serve as windows of those before.
    """
    n_blocks = len(words) // block - 2
    columns = words[:(n_blocks + 2) * block].astype(np.uint64).reshape(-1, block).T
    squares = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_rest(words.astype(np.uint64)**2))))
    size, found = 2 * block, []
    step = max(TRANSFORMED // size, 1)
    for at in range(0, n_blocks, step):
        n = min(step, n_blocks - at)
        spectra = transform(columns[:, at:at + n + 2])
        # A window is two blocks; moving the second one up by half a column changes the sign of every other value.
        near, far = spectra[:, 1:-1], spectra[:, 2:]
        window = np.concatenate((_below(near[:block] + far[:block]), _below(near[block:] + P - far[block:])))
        products = transform_back(_rest(spectra[_negated(size), :-2] * window))
        start = (at + np.arange(n)) * block
        moved = start + block + np.arange(block)[:, None]
        both = squares[start + block] - squares[start] + squares[moved + block] - squares[moved]
        distance, number = np.nonzero(_rest(_rest(both) * np.uint64(size)) == _rest(2 * products))
        found.append((distance + block, number + at))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _stretches(words: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, distance) of two or more neighbouring blocks that all occur again at one distance."""
    distance, number = block_matches(words, block)
    if not len(number):
        return number, number, distance
    order = np.lexsort((number, distance))
    distance, number = distance[order], number[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(distance) != 0) | (np.diff(number) != 1))))
    last = np.append(first[1:], len(number)) - 1
    long = last > first if block > 1 else last >= first
    return number[first[long]] * block, (number[last[long]] + 1) * block, distance[first[long]]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs in several texts, by start, then period.

    ``words`` numbers equal words alike; each text is preceded by a number that
    occurs nowhere else, and ``sizes`` counts its words without it.
    """
    runs = np.zeros((3, 0), np.int64)
    extent = np.repeat(sizes, sizes + 1)
    outside = words.max(initial=0) + 1
    block = 1
    while True:
        at = np.flatnonzero(extent >= max(MIN_PERIODS * block, MIN_WORDS))
        if not len(at):
            return runs[:, np.lexsort((runs[2], runs[0]))]
        own = np.append(words[at], np.full(4 * block, outside))
        start, end, period = _stretches(own[:len(at) + -len(at) % block + 2 * block], block)
        # Multiples of a smaller period: such a stretch lies in a run that is known already, and in one alone,
        # as two long runs of small periods share less than two blocks.
        long = runs[:, runs[1] - runs[0] >= 3 * block]
        long = long[:, np.argsort(long[0], kind="stable")]
        if long.size:
            before = np.searchsorted(long[0], at[start], side="right") - 1
            new = (before < 0) | (long[1][before] < at[start] + end - start + period)
            start, end, period = start[new], end[new], period[new]
        if len(start):
            runs = np.concatenate((runs, _extended(own, at, start, end, period, block)), axis=1)
        block *= 2


def _extended(own: np.ndarray, at: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray, block: int) -> np.ndarray:
    """Whole runs around stretches, each less than a block longer on either side; those long enough are returned."""
    sizes = end - start
    offsets = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) + np.repeat(start - offsets, sizes)
    same = np.logical_and.reduceat(own[place] == own[place + np.repeat(period, sizes)], offsets)
    start, end, period = start[same], end[same], period[same]
    steps = np.arange(block)
    left = np.maximum(start[:, None] - 1 - steps, 0)
    right = end[:, None] + steps
    start = start - (own[left] != own[left + period[:, None]]).argmax(axis=1)
    end = end + (own[right] != own[right + period[:, None]]).argmax(axis=1) + period
    enough = end - start >= np.maximum(MIN_PERIODS * period, MIN_WORDS)
    start = start[enough]
    return np.stack((at[start], at[start] + (end[enough] - start), period[enough]))


def _runs_of_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Runs of each text as (start, length, period), how many each has, and the texts without repeats."""
    split = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    number = pa.array(list(chain.from_iterable(split)), pa.binary()).dictionary_encode()
    heads = np.cumsum(sizes + 1) - sizes - 1
    words = np.empty(sizes.sum() + len(sizes), np.int64)
    words[heads] = len(number.dictionary) + np.arange(len(sizes))
    plain = np.ones(len(words), bool)
    plain[heads] = False
    words[plain] = number.indices.to_numpy()
    start, end, period = find_runs(words, sizes)
    text = np.searchsorted(heads, start, side="right") - 1
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, end, -1)
    kept = np.cumsum(cover) == 0
    repeats = np.bincount(text, minlength=len(sizes))
    collapsed = [b" ".join(compress(w, kept[h + 1:h + 1 + len(w)].tolist()) if n else w).decode() for w, h, n in zip(split, heads.tolist(), repeats)]
    return np.stack((start - heads[text] - 1, end - start, period)), repeats, collapsed


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every whole text: id, runs and collapsed.

    A run is a longest stretch of words in which words one period apart are
    equal, for its smallest period, that spans four periods and six words at
    least. ``runs`` holds start (word number from 0), length and period of each,
    by start, then period; ``collapsed`` is the text without the words that a
    run holds after its first period, joined by single blanks. Words are
    separated by ASCII white space. Null and empty texts have no words; every
    row gives a row; other columns are ignored; an empty table gives an empty
    result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in even_slices(whole, 1, BATCH_BYTES):
                runs, repeats, collapsed = _runs_of_texts(batch.column(1).to_pylist())
                ends = pa.array(np.concatenate(([0], np.cumsum(repeats))), pa.int32())
                fields = pa.StructArray.from_arrays([pa.array(x) for x in runs], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, fields), pa.array(collapsed, pa.string())],
                                                 ["id", "runs", "collapsed"])

    found = T.StructType().add("start", "long").add("length", "long").add("period", "long")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("runs", T.ArrayType(found)), T.StructField("collapsed", T.StringType())]))


def strongest_run(runs: Column) -> Column:
    """The run that spans most periods, compared exactly; ties go to the smaller start, then period. Null without runs."""

    def before(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        by = [more, a["start"] - b["start"], a["period"] - b["period"]]
        return F.coalesce(*(F.when(x != 0, F.signum(x).cast("int")) for x in by), F.lit(0))

    return F.get(F.array_sort(runs, before), F.lit(0))
