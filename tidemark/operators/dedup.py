"""Top-1 change per key.

Written as ``row_number() == 1`` over a key window: Spark plans a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key and a hot key cannot flood a single reducer. This holds as long as
the input isn't partitioned by the bare key already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.changes import seq_number
from tidemark.spec import ChangeSpec


def _row_hash(df: DataFrame) -> F.Column:
    """A deterministic tie-breaker over the whole row."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def _top_one(df: DataFrame, spec: ChangeSpec, descending: bool) -> DataFrame:
    cols = df.columns
    ts = F.col(f"`{spec.change_ts}`")
    seq = F.col("__seq_num")
    arrival, load = F.col(f"`{spec.arrival}`"), F.col(f"`{spec.load_ts}`")
    if descending:
        order = [ts.desc_nulls_last(), seq.desc_nulls_last(),
                 arrival.desc_nulls_last(), load.desc_nulls_last(), F.col("__tie").desc()]
    else:
        order = [ts.asc_nulls_first(), seq.asc_nulls_first(),
                 arrival.asc_nulls_first(), load.asc_nulls_first(), F.col("__tie").asc()]
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in spec.keys]).orderBy(*order)
    return (
        df.withColumn("__seq_num", seq_number(spec))
        .withColumn("__tie", _row_hash(df))
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .select(*[F.col(f"`{c}`") for c in cols])
    )


def latest_change_per_key(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The newest ``I``/``U``/``D`` row per key: change time, then sequence,
    both descending with NULLs last. The raw change time is used, not the
    load-time fallback. Ties on both go to the copy that arrived (then loaded)
    last, and finally to a hash of the row, so results are deterministic."""
    applied = changes.where(F.col(spec.oper).isin(list(spec.apply_ops)))
    return _top_one(applied, spec, descending=True)


def earliest_before_image_per_key(before: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The earliest before image per old key: ascending, NULLs first."""
    b = before.where(F.col(spec.oper) == spec.before_op)
    return _top_one(b, spec, descending=False)
