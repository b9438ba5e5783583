"""The few changes of a log that later arrivals can still make matter."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.changes import effective_time, seq_number
from tidemark.functions.masks import any_bit_set
from tidemark.operators.dedup import earliest_before_image_per_key
from tidemark.spec import ChangeSpec


def _undominated(rows: DataFrame, spec: ChangeSpec, *within: str) -> DataFrame:
    """Rows of each key without those that an at least as new row of the key outlives.

    A key change purges every row of its old key up to its own time and
    sequence. So a row that comes after another one in the choice of the newest
    change, and is no later than it by time nor by sequence, is never chosen:
    whatever purges the other purges it as well.
    """
    columns = rows.columns
    eff, seq = effective_time(spec), F.coalesce(seq_number(spec), F.lit(0).cast("decimal(38,0)"))
    newest_first = [F.col(f"`{spec.change_ts}`").desc_nulls_last(), seq_number(spec).desc_nulls_last(), F.col(f"`{spec.arrival}`").desc_nulls_last(),
                    F.col(f"`{spec.load_ts}`").desc_nulls_last(), F.xxhash64(*(F.col(f"`{c}`") for c in columns)).desc()]
    before = Window.partitionBy(*(F.col(f"`{k}`") for k in spec.keys), *within).orderBy(*newest_first).rowsBetween(Window.unboundedPreceding, -1)
    outlived = (F.col("__top.seq") >= seq) & (F.col("__top.eff") >= eff)
    return rows.withColumn("__top", F.max(F.struct(seq.alias("seq"), eff.alias("eff"))).over(before)).where(
        ~F.coalesce(outlived, F.lit(False))).select(*(F.col(f"`{c}`") for c in columns))


def changes_to_carry(changes: DataFrame, key_bits: Iterable[int], spec: ChangeSpec) -> DataFrame:
    """Reduce a log to the rows that decide a refresh, now or together with any later changes.

    Refreshing with the result, and whatever rows are added to it later, gives
    the same table as refreshing with all rows. Kept are, per key, the newest
    change and those that it could give way to (about one row); of its before
    images the earliest and those that purge most, each with its update; and
    halves of key changes whose partner hasn't arrived. Repeated rows are kept
    once.

    A key's rows are thinned out by hour first, so a hot key doesn't gather in
    one task.
    """
    key_bits = list(key_bits)
    is_before = (F.col(spec.oper) == spec.before_op) & F.col(spec.seq).isNotNull()
    is_key_change = (F.col(spec.oper) == spec.update_op) & any_bit_set(spec.mask, key_bits) & F.col(spec.seq).isNotNull()
    before, moves = changes.where(is_before), changes.where(is_key_change)

    def partnered(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        return rows.join(others.select(spec.seq).distinct(), spec.seq, how).select(changes.columns)

    def newest(rows: DataFrame) -> DataFrame:
        hourly = _undominated(rows.withColumn("__hour", F.date_trunc("hour", effective_time(spec))), spec, "__hour")
        return _undominated(hourly.drop("__hour"), spec)

    paired = partnered(before, moves, "left_semi")
    images = newest(paired).union(earliest_before_image_per_key(paired, spec))
    parts = [newest(changes.where(F.col(spec.oper).isin(list(spec.apply_ops)))), images, partnered(moves, images, "left_semi"),
             partnered(before, moves, "left_anti"), partnered(moves, before, "left_anti")]
    kept = parts[0]
    for part in parts[1:]:
        kept = kept.union(part)
    return kept.distinct()
