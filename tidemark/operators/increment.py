"""Watermark, increment selection, arrival stamping and run profiling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.masks import any_bit_set
from tidemark.spec import ChangeSpec


def high_watermark(target: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One row: ``watermark``, the greatest target-arrival time (NULL when empty).

    A global ``max`` is aggregated partially on every partition, so only one
    value per partition crosses the network.
    """
    return target.agg(
        F.max(F.col(spec.target_arrival).try_cast("timestamp_ntz")).alias("watermark")
    )


def read_watermark(target: DataFrame, spec: ChangeSpec) -> dt.datetime | None:
    """The watermark as a Python value, so it can be inlined into the log scan
    as a literal and pushed down to the Parquet reader."""
    return high_watermark(target, spec).first()["watermark"]


def ts_literal(value: dt.datetime | str) -> F.Column:
    """A time literal as ``timestamp_ntz``, from a datetime without zone or ISO text.

    It goes through text, as Spark would shift a Python datetime from the
    driver's time zone to the session's.
    """
    text = value.isoformat(" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def filter_increment(log: DataFrame, watermark: dt.datetime | None, spec: ChangeSpec,
                     before: dt.datetime | None = None) -> DataFrame:
    """Rows whose log arrival is at or after the watermark (inclusive).

    With no watermark (an empty or new target) every row is selected. ``before``
    optionally bounds the read from above, as a scheduled run that only sees
    rows landed before its start does.
    """
    out = log
    if watermark is not None:
        out = out.where(F.col(spec.arrival) >= ts_literal(watermark))
    if before is not None:
        out = out.where(F.col(spec.arrival) < ts_literal(before))
    return out


def stamp_arrival(df: DataFrame, spec: ChangeSpec, run_ts: dt.datetime | str) -> DataFrame:
    """Set (or add, last) the target-arrival column to the run time."""
    return df.withColumn(spec.target_arrival, ts_literal(run_ts))


def profile_increment(increment: DataFrame, key_bits: Iterable[int], spec: ChangeSpec) -> DataFrame:
    """One aggregate: rows, non-delete rows and key-change rows of the increment."""
    oper = F.col(spec.oper)
    is_key_change = (oper == spec.update_op) & any_bit_set(spec.mask, key_bits)
    return increment.agg(
        F.count(F.lit(1)).alias("increment_rows"),
        F.count_if(oper != spec.delete_op).alias("non_delete_rows"),
        F.count_if(is_key_change).alias("key_change_rows"),
    )
