"""Primary-key change repair.

When a source row's key changes, the log carries a before image (``B``) with
the old key and an update (``U``) with the new key, sharing one sequence. A
plain upsert would insert the new key and strand the old one. These operators
find the key changes from the change masks, pair each with its before image,
and drop increment rows that a later key change made obsolete.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.changes import effective_time, key_condition, seq_number
from tidemark.functions.masks import any_bit_set, is_valid_mask, mask_bit_width
from tidemark.spec import ChangeSpec, KeyLayout

# Parts in which the purge joins the rows of each key.
PURGE_PARTS = 32


def fixed_key_bits(key_ordinals: Iterable[int], bit_offset: int = 0) -> list[int]:
    """Ordinal ``i`` is tested at bit ``i - 1 + bit_offset``."""
    return sorted({int(i) - 1 + bit_offset for i in key_ordinals if i is not None})


def batch_relative_key_bits(key_ordinals: Iterable[int], max_ordinal: int | None,
                            width: int | None) -> tuple[int | None, list[int]]:
    """Key bits relative to the widest mask of the batch.

    Returns ``(m, bits)`` with ``m = min(max_ordinal, width)``; each key
    ordinal ``i < m`` gives bit ``(i - 1) + (width - m)``. With no width (no
    valid mask in the batch) nothing is tested.
    """
    if width is None or max_ordinal is None:
        return None, []
    m = min(int(max_ordinal), int(width))
    bits = sorted({(int(i) - 1) + (int(width) - m) for i in key_ordinals
                   if i is not None and int(i) < m})
    return m, bits


def mask_width(increment: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One row: ``max_mask``, the greatest valid non-delete mask in binary string
    order, and ``width``, the bit length of its value (1 for zero)."""
    valid = increment.where((F.col(spec.oper) != spec.delete_op) & is_valid_mask(spec.mask))
    top = valid.agg(F.max(F.col(spec.mask)).alias("max_mask"))
    return top.select("max_mask", mask_bit_width(F.col("max_mask")).alias("width"))


def key_bits_for(increment: DataFrame, spec: ChangeSpec, key_ordinals: Iterable[int],
                 max_ordinal: int | None) -> list[int]:
    """The mask bits that flag a key change under the spec's layout."""
    if spec.layout == KeyLayout.FIXED:
        return fixed_key_bits(key_ordinals, spec.bit_offset)
    width = mask_width(increment, spec).first()["width"]
    return batch_relative_key_bits(key_ordinals, max_ordinal, width)[1]


def detect_key_changes(increment: DataFrame, key_bits: Iterable[int], spec: ChangeSpec) -> DataFrame:
    """Update rows whose valid mask sets at least one key bit."""
    return increment.where(
        (F.col(spec.oper) == spec.update_op) & any_bit_set(spec.mask, key_bits)
    )


def pair_before_images(increment: DataFrame, key_changes: DataFrame, spec: ChangeSpec,
                       scope: tuple[str, ...] = ()) -> DataFrame:
    """The before image of every key change: ``B`` rows sharing a non-NULL sequence.

    A left semi-join keeps each ``B`` row once however many key-change rows
    share its sequence. Sequences are per change, so the join has no hot keys.
    ``scope`` names extra columns both halves must share (a run, a batch).
    """
    before = increment.where(
        (F.col(spec.oper) == spec.before_op) & F.col(spec.seq).isNotNull()
    )
    seqs = key_changes.select(F.col(spec.seq).alias("__pair_seq"),
                              *[F.col(c).alias(f"__pair_{c}") for c in scope]) \
        .where(F.col("__pair_seq").isNotNull())
    cond = F.col(spec.seq) == F.col("__pair_seq")
    for c in scope:
        cond = cond & (F.col(c) == F.col(f"__pair_{c}"))
    return before.join(seqs, cond, "left_semi")


def _before_frontier(before: DataFrame, spec: ChangeSpec, bucket: str = "hour") -> DataFrame:
    """Reduce before images to the points that can purge anything.

    A row ``r`` is purged by a before image ``b`` of its key when
    ``eff(r) <= eff(b)`` and ``seq(r) < seq(b)``. A ``b`` that another ``b'``
    of the same key dominates (``eff' >= eff`` and ``seq' >= seq``) purges
    nothing more, so only the staircase of undominated points is kept. Since
    sequences grow with time this is about one point per key, which bounds the
    pairs the purge join compares even for a key holding a third of the log.

    The images are read once and thinned out twice by a running maximum, first
    within each (key, time bucket), so that a hot key's images are spread over
    many tasks and few of them are left to compare over the whole key.
    """
    keys = list(spec.keys)
    pts = (
        before.select(*[F.col(f"`{k}`") for k in keys],
                      effective_time(spec).alias("__b_eff"),
                      F.coalesce(seq_number(spec), F.lit(0).cast("decimal(38,0)")).alias("__b_seq"))
        .where(F.col("__b_eff").isNotNull())
    )
    if not spec.null_safe_keys:
        for k in keys:
            pts = pts.where(F.col(f"`{k}`").isNotNull())
    # Partial aggregation first: duplicate and same-time images collapse map-side.
    pts = (pts.groupBy(*keys, "__b_eff").agg(F.max("__b_seq").alias("__b_seq"))
           .withColumn("__bucket", F.date_trunc(bucket, F.col("__b_eff"))))
    for parts in ([*keys, "__bucket"], keys):
        later = Window.partitionBy(*parts).orderBy(F.col("__b_eff").desc()).rowsBetween(Window.unboundedPreceding, -1)
        pts = pts.withColumn("__later", F.max("__b_seq").over(later)).where(
            F.col("__later").isNull() | (F.col("__b_seq") > F.col("__later"))).drop("__later")
    return pts.drop("__bucket")


def purge_superseded_changes(increment: DataFrame, before: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Drop increment rows made obsolete by a later key change of the same key.

    Row ``r`` is dropped when some before image ``b`` has the same key,
    ``eff(r) <= eff(b)`` and ``seq(r) < seq(b)`` (a NULL sequence counting as
    0). A later change that reuses the old key survives, and so does ``b``.

    Each key's rows are spread over ``PURGE_PARTS`` parts and its few before
    images repeated for each, so a hot key doesn't meet in one task. What
    follows by key shuffles anew, after a partial top-1, which also lets
    adaptive execution split parts that are still too large.
    """
    parts = F.sequence(F.lit(0), F.lit(PURGE_PARTS - 1))
    frontier = _before_frontier(before, spec).withColumn("__b_part", F.explode(parts)).alias("b")
    part = F.pmod(F.xxhash64(f"`{spec.seq}`", f"`{spec.change_ts}`", f"`{spec.arrival}`"), F.lit(PURGE_PARTS))
    r = increment.withColumn("__part", part.cast("int")).alias("r")
    cond = (
        key_condition(spec, "r", "b")
        & (F.col("r.__part") == F.col("b.__b_part"))
        & (effective_time(spec, "r") <= F.col("b.__b_eff"))
        & (F.coalesce(seq_number(spec, "r"), F.lit(0).cast("decimal(38,0)")) < F.col("b.__b_seq"))
    )
    return r.join(frontier, cond, "left_anti").drop("__part")
