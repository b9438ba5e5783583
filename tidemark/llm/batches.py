"""Cutting Arrow batches and texts so that tasks work on even amounts of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_bytes(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; null counts as empty."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def even_slices(batch: pa.RecordBatch, text_column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows holding about ``max_bytes`` of text each, or one row that is longer."""
    ends = np.cumsum(text_bytes(batch.column(text_column)) + 1)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + max_bytes, side="right")), start + 1)
        yield batch.slice(start, end - start)
        start = end
