"""Checks of change logs and current-state tables: rule violations,
duplicates, unpaired key-change halves, stale or lost changes, stranded keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.changes import effective_time, key_condition, seq_number
from tidemark.functions.masks import any_bit_set, is_valid_mask
from tidemark.operators.increment import ts_literal
from tidemark.spec import ChangeSpec


def _cols(df: DataFrame, alias: str | None = None) -> list:
    pre = f"{alias}." if alias else ""
    return [F.col(f"{pre}`{c}`") for c in df.columns]


def change_log_violations(log: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Every row of ``log`` plus ``reason``: the first rule of the log it breaks,
    or NULL when it passes all of them.

    Rules in order: the operation is one of I, U, D, B; no key column is NULL;
    a sequence, when present, is made only of digits; an update carries a valid
    mask; load and arrival times are present.
    """
    oper = F.col(spec.oper)
    key_null = None
    for k in spec.keys:
        term = F.col(f"`{k}`").isNull()
        key_null = term if key_null is None else (key_null | term)
    seq = F.col(spec.seq)
    reason = (
        F.when(oper.isNull() | ~oper.isin("I", "U", "D", "B"), F.lit("bad_oper"))
        .when(key_null, F.lit("null_key"))
        .when(seq.isNotNull() & ~seq.rlike(r"^[0-9]+\z"), F.lit("bad_seq"))
        .when((oper == spec.update_op) & ~F.coalesce(is_valid_mask(spec.mask), F.lit(False)),
              F.lit("bad_mask"))
        .when(F.col(spec.load_ts).isNull() | F.col(spec.arrival).isNull(), F.lit("no_load_time"))
    )
    return log.withColumn("reason", reason)


def quarantine_changes(log: DataFrame, spec: ChangeSpec, quarantine_path: str) -> DataFrame:
    """Write the rows that break the log's rules, with their reason, to a
    quarantine table at ``quarantine_path`` and return the valid rows as they
    were. The rules are evaluated once, in the write; the valid rows are a
    lazy filter of the same checks for the next step to consume."""
    checked = change_log_violations(log, spec)
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    return checked.where(F.col("reason").isNull()).drop("reason")


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Distinct rows occurring two or more times, with ``copies``. NULL equals
    NULL; partial aggregation folds copies map-side, so a hot group of copies
    never reaches one reducer whole."""
    return (log.groupBy(*_cols(log)).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def unpaired_key_change_halves(increment: DataFrame, key_changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Before images without an update of the same sequence, and key changes
    without a before image, each with ``problem``. A NULL sequence never pairs."""
    oper, seq = F.col(spec.oper), F.col(spec.seq)
    u_seqs = increment.where((oper == spec.update_op) & seq.isNotNull()) \
        .select(seq.alias("__s")).distinct()
    b_seqs = increment.where((oper == spec.before_op) & seq.isNotNull()) \
        .select(seq.alias("__s")).distinct()
    b_rows = increment.where(oper == spec.before_op)
    lonely_b = b_rows.join(u_seqs, F.col(spec.seq) == F.col("__s"), "left_anti") \
        .withColumn("problem", F.lit("before_without_update"))
    lonely_u = key_changes.join(b_seqs, F.col(spec.seq) == F.col("__s"), "left_anti") \
        .withColumn("problem", F.lit("key_change_without_before"))
    return lonely_b.unionByName(lonely_u)


def stale_changes(target: DataFrame, latest: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Pairs of a latest change ``L`` and a target row ``T`` of its key with
    ``eff(T) >= eff(L)``: changes a refresh ignores."""
    l = latest.select(*[F.col(f"`{k}`") for k in spec.keys], F.col(spec.seq).alias("change_seq"),
                      effective_time(spec).alias("change_eff")).alias("l")
    t = target.select(*[F.col(f"`{k}`") for k in spec.keys],
                      effective_time(spec).alias("target_eff")).alias("t")
    j = l.join(t, key_condition(spec, "l", "t") & (F.col("t.target_eff") >= F.col("l.change_eff")))
    return j.select(
        *[F.col(f"l.`{k}`").alias(k) for k in spec.keys],
        "l.change_seq", "l.change_eff", "t.target_eff",
        (F.col("t.target_eff") == F.col("l.change_eff")).alias("same_time"),
    )


def key_change_pairs(log: DataFrame, key_bits: Iterable[int], spec: ChangeSpec) -> DataFrame:
    """Every (before image, key-changing update) pair sharing a non-NULL sequence:
    old key columns, new key columns (prefixed ``new_``), ``change_seq`` and the
    before image's effective time ``b_eff``. Sequences are per change, so the
    join is one-to-few."""
    oper, seq = F.col(spec.oper), F.col(spec.seq)
    u = log.where((oper == spec.update_op) & seq.isNotNull() & any_bit_set(spec.mask, key_bits)) \
        .select(seq.alias("__u_seq"), *[F.col(f"`{k}`").alias(f"new_{k}") for k in spec.keys])
    b = log.where((oper == spec.before_op) & seq.isNotNull()) \
        .select(seq.alias("change_seq"), *[F.col(f"`{k}`") for k in spec.keys],
                effective_time(spec).alias("b_eff"))
    return b.join(u, F.col("change_seq") == F.col("__u_seq")).drop("__u_seq")


def stranded_keys(target: DataFrame, pairs: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Target rows whose key a later key change moved away: the row is older
    than the before image that carries its key."""
    t = target.select(*[F.col(f"`{k}`") for k in spec.keys], F.col(spec.oper).alias("target_oper"),
                      effective_time(spec).alias("__t_eff")).alias("t")
    p = pairs.alias("p")
    j = t.join(p, key_condition(spec, "t", "p") & (F.col("t.__t_eff") < F.col("p.b_eff")))
    return j.select(*[F.col(f"t.`{k}`").alias(k) for k in spec.keys],
                    *[F.col(f"p.new_{k}") for k in spec.keys], "p.change_seq", "t.target_oper")


def unapplied_changes(log: DataFrame, target: DataFrame, watermark, spec: ChangeSpec) -> DataFrame:
    """Changes that arrived before the watermark yet never reached the target.

    A change counts as applied when its key has a target row at least as new;
    changes whose key a later key change moved away are left out. Both sides
    are reduced to one row per key first, so a hot key costs one comparison
    per change.
    """
    keys = [F.col(f"`{k}`") for k in spec.keys]
    if watermark is None:
        # Nothing arrived before a watermark the target does not have.
        return log.limit(0)
    cand = log.where(F.col(spec.oper).isin(list(spec.apply_ops))) \
        .where(F.col(spec.arrival) < ts_literal(watermark))
    newest = target.groupBy(*keys).agg(F.max(effective_time(spec)).alias("__t_eff")).alias("t")
    b_seq = log.where(F.col(spec.oper) == spec.before_op) \
        .groupBy(*keys).agg(F.max(seq_number(spec)).alias("__b_seq")).alias("b")
    c = cand.alias("c")
    kept = c.join(newest, key_condition(spec, "c", "t")
                  & (F.col("t.__t_eff") >= effective_time(spec, "c")), "left_anti").alias("c")
    return kept.join(b_seq, key_condition(spec, "c", "b")
                     & (F.col("b.__b_seq") > seq_number(spec, "c")), "left_anti")


def image_columns(df: DataFrame, spec: ChangeSpec) -> list[str]:
    return [c for c in df.columns if c != spec.target_arrival]


def reconcile(target: DataFrame, replay: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Keys where the target and a replay of the log disagree.

    Rows are compared on every log column, NULL equal to NULL, the
    target-arrival stamp ignored. A key is reported unless both sides hold it
    and every target row of it equals the replay row.
    """
    cols = image_columns(replay, spec)
    keys = list(spec.keys)
    t = target.select(*[F.col(f"`{k}`").alias(f"__k_{k}") for k in keys],
                      F.struct(*[F.col(f"`{c}`") for c in cols]).alias("__img")).alias("t")
    r = replay.select(*[F.col(f"`{k}`").alias(f"__k_{k}") for k in keys],
                      F.struct(*[F.col(f"`{c}`") for c in cols]).alias("__img")).alias("r")
    cond = None
    for k in keys:
        term = F.col(f"t.__k_{k}").eqNullSafe(F.col(f"r.__k_{k}"))
        cond = term if cond is None else cond & term
    j = t.join(r, cond, "full_outer")
    same = F.col("t.__img").eqNullSafe(F.col("r.__img"))
    g = j.groupBy(*[F.coalesce(F.col(f"t.__k_{k}"), F.col(f"r.__k_{k}")).alias(k) for k in keys]).agg(
        F.max(F.col("t.__img").isNotNull()).alias("in_target"),
        F.max(F.col("r.__img").isNotNull()).alias("in_replay"),
        F.max(same & F.col("t.__img").isNotNull() & F.col("r.__img").isNotNull()).alias("same_image"),
        F.min(same).alias("__all_same"),
    )
    return g.where(~(F.col("in_target") & F.col("in_replay") & F.col("__all_same"))).select(
        *keys, "in_target", "in_replay", "same_image")


def changed_keys(before: DataFrame, after: DataFrame, spec: ChangeSpec, run_ts) -> DataFrame:
    """Per key, what a refresh did: deleted, inserted, or updated (stamped with
    the run time). Untouched keys give no row."""
    keys = list(spec.keys)
    stamp = ts_literal(run_ts)
    b = before.select(*keys).distinct().withColumn("__in_b", F.lit(True)).alias("b")
    stamped = F.col(spec.target_arrival) == stamp
    a = after.groupBy(*keys).agg(
        F.max(stamped).alias("__stamped"),
        F.max(F.when(stamped, F.col(spec.oper))).alias("__oper"),
        F.max(F.when(stamped, F.col(spec.target_arrival))).alias("__silver"),
        F.max_by(F.col(spec.oper), F.col(spec.target_arrival)).alias("__any_oper"),
        F.max(F.col(spec.target_arrival)).alias("__any_silver"),
    ).withColumn("__in_a", F.lit(True)).alias("a")
    cond = None
    for k in keys:
        term = F.col(f"b.`{k}`").eqNullSafe(F.col(f"a.`{k}`"))
        cond = term if cond is None else cond & term
    j = b.join(a, cond, "full_outer")
    kind = (F.when(F.col("__in_a").isNull(), F.lit("deleted"))
            .when(F.col("__in_b").isNull(), F.lit("inserted"))
            .when(F.col("__stamped"), F.lit("updated")))
    return j.select(
        *[F.coalesce(F.col(f"b.`{k}`"), F.col(f"a.`{k}`")).alias(k) for k in keys],
        kind.alias("change_kind"),
        F.when(kind == "inserted", F.col("__any_oper")).when(kind == "updated", F.col("__oper"))
        .alias("new_oper"),
        F.when(kind == "inserted", F.col("__any_silver")).when(kind == "updated", F.col("__silver"))
        .alias("new_silver"),
    ).where(F.col("change_kind").isNotNull())
