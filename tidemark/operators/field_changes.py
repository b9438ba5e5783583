"""Audit trail: which fields each update changed, from what to what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tidemark.functions.changes import effective_time, seq_number
from tidemark.spec import ChangeSpec

# Width of the time buckets that split one key's history across tasks.
DEFAULT_BUCKET = "hour"


def value_text(value: Column, time: bool) -> Column:
    """A field's value as text; times always show microseconds."""
    text = value.cast("string")
    if not time:
        return text
    return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")


def field_changes(log: DataFrame, spec: ChangeSpec, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """One row per update and payload column that the update changed.

    Returns the update's keys and sequence, ``changed_at`` (its effective time),
    ``col_name``, ``old_value`` and ``new_value``. An update is compared with the
    before image of its sequence, which also holds the old key of a renumbered
    row; without one, with the previous insert, update or delete of its key.
    Without that either it gives nothing, nor does a NULL in the key lead to a
    previous row. Change masks play no part, so wrong ones do no harm. Rows that
    were loaded again count once, with their first load time.

    A key's rows are compared within time buckets, and only the last row of each
    bucket is passed on to the next one, so a key that holds a third of the log
    is spread over many tasks.
    """
    keys = list(spec.keys)
    payload = [c for c in log.columns if not c.startswith(spec.header_prefix) and c not in spec.control_columns]
    once = [F.col(f"`{c}`") for c in log.columns if c not in (spec.load_ts, spec.arrival)]
    rows = log.groupBy(*once).agg(F.min(spec.load_ts).alias(spec.load_ts)).withColumns({
        "__eff": effective_time(spec), "__seq": seq_number(spec), "__bucket": F.date_trunc(bucket, effective_time(spec)).cast("timestamp_ntz")})
    # Rows in order of change; the payload settles ties, and the operation those of equal payloads.
    order = [F.col(f"`{c}`") for c in ("__eff", "__seq", *payload, spec.oper)]
    image = F.struct(*order)

    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(f"`{k}`").isNotNull()
    within = Window.partitionBy(*keys, "__bucket").orderBy(*order)
    states = rows.where(F.col(spec.oper).isin(list(spec.apply_ops))).withColumns({
        "__previous": F.when(has_key, F.lag(image).over(within)), "__last": F.lead(F.lit(True)).over(within).isNull()})
    carried = states.where(F.col("__last") & has_key).select(
        *keys, "__bucket", F.lag(image).over(Window.partitionBy(*keys).orderBy("__bucket")).alias("__carried"))
    before = rows.where((F.col(spec.oper) == spec.before_op) & F.col(spec.seq).isNotNull()).groupBy(
        F.col(spec.seq).alias("__pair")).agg(F.min(image).alias("__before"))

    # Updates without a sequence have no partner; a hash keeps them from meeting in one task.
    pair = F.coalesce(spec.seq, F.concat(F.lit("none "), F.xxhash64(*order).cast("string")))
    updates = states.where(F.col(spec.oper) == spec.update_op).join(carried, [*keys, "__bucket"], "left")
    compared = updates.withColumn("__pair", pair).join(before, "__pair", "left").withColumn(
        "__old", F.coalesce("__before", "__previous", "__carried")).where("__old IS NOT NULL")

    def change(name: str) -> Column:
        new, old = F.col(f"`{name}`"), F.col("__old").getField(name)
        time = isinstance(log.schema[name].dataType, (TimestampType, TimestampNTZType))
        return F.when(~new.eqNullSafe(old), F.struct(
            F.lit(name).alias("col_name"), value_text(old, time).alias("old_value"), value_text(new, time).alias("new_value")))

    return compared.select(*keys, spec.seq, F.col("__eff").alias("changed_at"), F.inline(F.array_compact(F.array(*map(change, payload)))))
