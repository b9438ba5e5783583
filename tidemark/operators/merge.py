"""The three merges of a refresh, separately and fused into one plan.

1. Delete target rows whose key was changed away after the row was written
   (the earliest before image of the key is strictly newer than the row).
2. Replace target rows by the newest change of their key when that change is
   strictly newer; the whole row is replaced, a ``D`` making a tombstone.
3. Insert the newest change of every key the target does not hold.

Keys match with ``=`` unless the spec asks for null-safe matching, so a NULL
key never matches and its change is inserted each time it is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.changes import effective_time, key_condition, seq_number
from tidemark.operators.increment import ts_literal
from tidemark.operators.schema import conform_changes
from tidemark.spec import ChangeSpec


def _zero_seq() -> Column:
    return F.lit(0).cast("decimal(38,0)")


def _newer(spec: ChangeSpec) -> Column:
    """Whether change ``l`` replaces target row ``t`` (both carry helper columns)."""
    newer = F.col("t.__t_eff") < F.col("l.__l_eff")
    if spec.tie_break_on_seq:
        newer = newer | (
            (F.col("t.__t_eff") == F.col("l.__l_eff"))
            & (F.coalesce(F.col("l.__l_seq"), _zero_seq()) > F.coalesce(F.col("t.__t_seq"), _zero_seq()))
        )
    return F.coalesce(newer, F.lit(False))


def _with_t(target: DataFrame, spec: ChangeSpec) -> DataFrame:
    return (target.withColumn("__t_eff", effective_time(spec))
            .withColumn("__t_seq", seq_number(spec))
            .withColumn("__t_present", F.lit(True)))


def _with_l(latest: DataFrame, target: DataFrame, spec: ChangeSpec) -> DataFrame:
    shaped = conform_changes(latest, target, spec)
    return (shaped.withColumn("__l_eff", effective_time(spec))
            .withColumn("__l_seq", seq_number(spec))
            .withColumn("__l_present", F.lit(True)))


def merge_delete_old_keys(target: DataFrame, earliest_before: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Target rows except those whose key matches an earliest before image ``b``
    with ``eff(row) < eff(b)``. ``earliest_before`` has one row per key, so the
    anti-join compares each target row with at most one image."""
    b = earliest_before.select(*[F.col(f"`{k}`") for k in spec.keys],
                               effective_time(spec).alias("__b_eff")).alias("b")
    t = target.alias("t")
    cond = key_condition(spec, "t", "b") & (effective_time(spec, "t") < F.col("b.__b_eff"))
    return t.join(b, cond, "left_anti")


def merge_update_newer(target: DataFrame, latest: DataFrame, spec: ChangeSpec,
                       run_ts: dt.datetime | str) -> DataFrame:
    """Each target row whose key has a strictly newer latest change becomes that
    change, stamped with ``run_ts``; other rows are unchanged. No row is added."""
    t = _with_t(target, spec).alias("t")
    l = _with_l(latest, target, spec).alias("l")
    joined = t.join(l, key_condition(spec, "t", "l"), "left")
    take = _newer(spec)
    return joined.select(*_pick(target, spec, take, run_ts))


def merge_insert_missing(target: DataFrame, latest: DataFrame, spec: ChangeSpec,
                         run_ts: dt.datetime | str) -> DataFrame:
    """Target rows plus every latest change whose key no target row holds."""
    l = conform_changes(latest, target, spec).alias("l")
    missing = l.join(target.alias("t"), key_condition(spec, "l", "t"), "left_anti")
    stamped = missing.withColumn(spec.target_arrival, ts_literal(run_ts))
    return target.unionByName(stamped.select(*target.columns))


def _pick(target: DataFrame, spec: ChangeSpec, take: Column, run_ts) -> list[Column]:
    out = []
    for name in target.columns:
        if name == spec.target_arrival:
            out.append(F.when(take, ts_literal(run_ts))
                       .otherwise(F.col(f"t.`{name}`")).alias(name))
        else:
            out.append(F.when(take, F.col(f"l.`{name}`"))
                       .otherwise(F.col(f"t.`{name}`")).alias(name))
    return out


OUTCOME = "__outcome"


def merge_outcome(target: DataFrame, earliest_before: DataFrame, latest: DataFrame,
                  spec: ChangeSpec, run_ts: dt.datetime | str) -> DataFrame:
    """The merged rows plus ``__outcome``: ``kept`` (target row unchanged),
    ``updated`` (replaced by a strictly newer change) or ``inserted`` (a change
    for a key no surviving target row holds). Target rows removed by the
    delete step are not in it."""
    survivors = merge_delete_old_keys(target, earliest_before, spec)
    t = _with_t(survivors, spec).alias("t")
    l = _with_l(latest, target, spec).alias("l")
    joined = t.join(l, key_condition(spec, "t", "l"), "full_outer")
    inserted = F.col("t.__t_present").isNull()
    updated = F.col("l.__l_present").isNotNull() & _newer(spec)
    take = inserted | updated
    outcome = (F.when(inserted, F.lit("inserted")).when(updated, F.lit("updated"))
               .otherwise(F.lit("kept")).alias(OUTCOME))
    return joined.select(*_pick(target, spec, take, run_ts), outcome)


def merge_changes(target: DataFrame, earliest_before: DataFrame, latest: DataFrame,
                  spec: ChangeSpec, run_ts: dt.datetime | str) -> DataFrame:
    """The three merges in one plan and one write.

    The anti-join of the delete step keeps the target hash-partitioned by key,
    so the full outer join with the latest changes reuses that partitioning.
    A change is taken when the key has no surviving target row (insert) or is
    strictly newer (update); presence is marked with literal flags because
    keys can be NULL.
    """
    return merge_outcome(target, earliest_before, latest, spec, run_ts).drop(OUTCOME)
