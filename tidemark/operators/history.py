"""History of a keyed table from its change log: validity intervals per key
and chains of key changes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.changes import effective_time, seq_number
from tidemark.functions.masks import any_bit_set
from tidemark.spec import ChangeSpec

# Width of the time buckets that split one key's history across tasks.
DEFAULT_BUCKET = "hour"


def validity_intervals(changes: DataFrame, spec: ChangeSpec, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Per key, when each image became current and when the next one replaced it.

    Rows are ordered per key by effective time, then sequence, NULLs first.
    ``valid_to`` is the next row's effective time, NULL for the last row.

    A plain ``lead`` over a key window sorts a key's whole history in one
    task, which a key holding a third of the log cannot afford. Instead each
    key's rows are split into time buckets (``date_trunc(bucket, eff)``):
    ``lead`` runs inside a (key, bucket) window, and the last row of every
    bucket takes the first time of the key's next non-empty bucket, found by
    a small window over one row per bucket.
    """
    keys = [F.col(f"`{k}`") for k in spec.keys]
    df = (changes
          .withColumn("__eff", effective_time(spec))
          .withColumn("__seq", seq_number(spec))
          .withColumn("__tie", F.xxhash64(*[F.col(f"`{c}`") for c in changes.columns]))
          .withColumn("__bucket", F.date_trunc(bucket, F.col("__eff"))))
    order = [F.col("__eff").asc_nulls_first(), F.col("__seq").asc_nulls_first(), F.col("__tie").asc()]
    w = Window.partitionBy(*keys, "__bucket").orderBy(*order)
    df = (df.withColumn("__next", F.lead("__eff").over(w))
          .withColumn("__last", F.lead(F.lit(True)).over(w).isNull()))
    # Within a bucket the earliest time comes first; the NULL-time bucket sorts first.
    firsts = df.groupBy(*keys, "__bucket").agg(F.min("__eff").alias("__first"))
    wb = Window.partitionBy(*keys).orderBy(F.col("__bucket").asc_nulls_first())
    nxt = firsts.withColumn("__next_first", F.lead("__first").over(wb)).drop("__first").alias("n")
    cond = F.col("d.__bucket").eqNullSafe(F.col("n.__bucket"))
    for k in spec.keys:
        cond = cond & F.col(f"d.`{k}`").eqNullSafe(F.col(f"n.`{k}`"))
    j = df.alias("d").join(nxt, cond, "left")
    valid_to = F.when(F.col("d.__last"), F.col("n.__next_first")).otherwise(F.col("d.__next"))
    return j.select(
        *[F.col(f"d.`{c}`").alias(c) for c in changes.columns],
        F.col("d.__eff").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def key_change_edges(log: DataFrame, key_bits: Iterable[int] | None, spec: ChangeSpec) -> DataFrame:
    """Distinct edges old key -> new key, one per key change (a before image and
    a key-changing update sharing a non-NULL sequence, with different keys).
    With ``key_bits`` None the masks aren't looked at."""
    oper, seq = F.col(spec.oper), F.col(spec.seq)
    b = log.where((oper == spec.before_op) & seq.isNotNull()).select(
        seq.alias("__s"), *[F.col(f"`{k}`").alias(f"src_{k}") for k in spec.keys])
    marked = F.lit(True) if key_bits is None else any_bit_set(spec.mask, key_bits)
    u = log.where((oper == spec.update_op) & seq.isNotNull() & marked).select(
        seq.alias("__s"), seq_number(spec).alias("seq"),
        *[F.col(f"`{k}`").alias(f"dst_{k}") for k in spec.keys])
    differ = None
    for k in spec.keys:
        term = ~F.col(f"src_{k}").eqNullSafe(F.col(f"dst_{k}"))
        differ = term if differ is None else differ | term
    return b.join(u, "__s").where(differ).drop("__s").distinct()


def follow_key_changes(edges: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Map every key with an outgoing edge to the key it finally carries.

    From the start key take its greatest-sequence edge; from each reached key
    take its greatest-sequence edge if that came later than the last one, until
    none does. As only a key's greatest edge is ever taken, the log is read
    once. Every round doubles the hops that a walk has made by appending the walk
    of the key it reached, so rounds grow with the logarithm of the longest
    chain; each is checkpointed.
    """
    ks = list(spec.keys)
    greatest = F.max(F.struct("seq", *[F.col(f"dst_{k}") for k in ks])).alias("e")
    best = edges.groupBy(*[f"src_{k}" for k in ks]).agg(greatest).select(
        *[F.col(f"src_{k}").alias(f"start_{k}") for k in ks], *[F.col(f"e.dst_{k}").alias(f"final_{k}") for k in ks],
        F.col("e.seq").alias("seq")).checkpoint()

    def append(walks: DataFrame, onward: DataFrame, condition: Column, how: str) -> DataFrame:
        for k in ks:
            condition = condition & (F.col(f"w.final_{k}") == F.col(f"o.start_{k}"))
        return walks.alias("w").join(onward.alias("o"), condition, how)

    own = [F.col(f"w.{side}_{k}") for side in ("start", "final") for k in ks]
    walks = append(best, best, F.col("o.seq") > F.col("w.seq"), "left").select(
        *own, F.lit(1).alias("hops"), F.col("o.seq").isNotNull().alias("goes_on")).checkpoint()
    while not walks.where("goes_on").isEmpty():
        walks = append(walks, walks, F.col("w.goes_on"), "left").select(
            *[F.col(f"w.start_{k}") for k in ks],
            *[F.when(F.col("w.goes_on"), F.col(f"o.final_{k}")).otherwise(F.col(f"w.final_{k}")).alias(f"final_{k}") for k in ks],
            (F.col("w.hops") + F.coalesce("o.hops", F.lit(0))).alias("hops"),
            F.coalesce("o.goes_on", F.lit(False)).alias("goes_on")).checkpoint()
    return walks.drop("goes_on")
