"""Monitoring of change logs: volumes, hot keys, arrival lag, increment size,
which columns change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.masks import decode_mask, is_valid_mask
from tidemark.spec import ChangeSpec


def volume_by_day(log: DataFrame, spec: ChangeSpec, table_name: str) -> DataFrame:
    """Rows per calendar day of log arrival and operation code (NULL its own value)."""
    return log.groupBy(
        F.lit(table_name).alias("table_name"),
        F.to_date(F.col(spec.arrival)).alias("day"),
        F.col(spec.oper).alias(spec.oper),
    ).agg(F.count(F.lit(1)).alias("rows"))


def top_keys(log: DataFrame, spec: ChangeSpec, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most applied changes, ranked 1..k (ties by key).

    Counting folds map-side; the top-k is taken per partition and merged, so
    only ``k`` rows per partition move and the final ranking window sees ``k`` rows.
    """
    keys = list(spec.keys)
    counts = log.where(F.col(spec.oper).isin(list(spec.apply_ops))) \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("changes"))
    order = [F.col("changes").desc(), *[F.col(c).asc_nulls_first() for c in keys]]
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *keys, "changes")


def lag_seconds(spec: ChangeSpec) -> F.Column:
    """Seconds from source change to log arrival, fractions kept, time-zone free."""
    return F.expr(
        f"timestampdiff(MICROSECOND, `{spec.change_ts}`, `{spec.arrival}`)").cast("double") / 1e6


def arrival_lag_quantiles(log: DataFrame, spec: ChangeSpec, table_name: str,
                          accuracy: int = 200_000) -> DataFrame:
    """Per operation: exact row count and approximate p50/p90/p99 of arrival lag.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; ``accuracy`` bounds the rank error at 1/accuracy.
    """
    lag = lag_seconds(spec)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return log.where(F.col(spec.change_ts).isNotNull()).groupBy(
        F.lit(table_name).alias("table_name"), F.col(spec.oper).alias(spec.oper)
    ).agg(F.count(F.lit(1)).alias("rows"), q.alias("__q")).select(
        "table_name", spec.oper, "rows",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def approx_distinct_keys(increment: DataFrame, spec: ChangeSpec, table_name: str,
                         rsd: float = 0.004) -> DataFrame:
    """Exact increment rows and a HyperLogLog++ estimate of its distinct keys
    (NULL keys not counted); ``rsd`` is the relative standard deviation."""
    keys = [F.col(f"`{k}`") for k in spec.keys]
    all_set = None
    for k in keys:
        all_set = k.isNotNull() if all_set is None else all_set & k.isNotNull()
    return increment.agg(
        F.count(F.lit(1)).alias("increment_rows"),
        F.approx_count_distinct(F.when(all_set, F.struct(*keys)), rsd).cast("double").alias("distinct_keys"),
    ).select(F.lit(table_name).alias("table_name"), "increment_rows", "distinct_keys")


def column_change_counts(log: DataFrame, columns: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Per metadata column (``col_name``, ``ordinal``): how many updates with a
    valid mask mark it as changed. Masks are decoded into ordinals, exploded and
    counted with map-side partial aggregation; columns never marked get 0."""
    marked = log.where((F.col(spec.oper) == spec.update_op) & is_valid_mask(spec.mask)) \
        .select(F.explode(decode_mask(spec.mask)).alias("__o")) \
        .groupBy(F.col("__o").cast("bigint").alias("ordinal")).agg(F.count(F.lit(1)).alias("updates"))
    return columns.select("col_name", "ordinal").join(marked, "ordinal", "left").select(
        "col_name", "ordinal", F.coalesce(F.col("updates"), F.lit(0)).cast("bigint").alias("updates"))
