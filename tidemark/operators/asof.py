"""As-of join: give each event the image of a keyed row that was current at its time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets that split one key's history across tasks.
DEFAULT_BUCKET = "hour"


def as_of_join(events: DataFrame, images: DataFrame, on: Mapping[str, str], event_time: Column, image_time: Column,
               image_order: Sequence[Column] = (), bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Each event's columns plus ``image``: the last image of its key at or before its time, as a struct.

    ``on`` maps key columns of ``events`` to those of ``images``. Among images
    of one time the greatest by ``image_order`` is last, NULLs lowest. Every
    event comes out once; ``image`` is NULL when its key has no image by then,
    or when its key or time is NULL.

    Neither side is ever sorted by key as a whole: both are dealt by key and
    time bucket, and an event that finds no image within its bucket takes the
    last one of the key's earlier buckets, of which there is one row per bucket.
    So a key that holds a third of all events is spread over as many tasks as
    it has buckets, and no pair of an event and an image is ever built.
    """
    keys = [f"__k{i}" for i in range(len(on))]
    order = [f"__o{i}" for i in range(len(image_order))]
    seen = images.select(
        *(F.col(f"`{c}`").alias(k) for c, k in zip(on.values(), keys)), image_time.alias("__at"),
        *(c.alias(o) for c, o in zip(image_order, order)),
        F.struct(*(F.col(f"`{c}`") for c in images.columns)).alias("__image")).dropna(subset=[*keys, "__at"])
    asked = events.select(
        *(F.col(f"`{c}`").alias(k) for c, k in zip(on, keys)), event_time.alias("__at"),
        F.struct(*(F.col(f"`{c}`") for c in events.columns)).alias("__event"))
    rows = asked.unionByName(seen, allowMissingColumns=True).withColumn("__bucket", F.date_trunc(bucket, "__at").cast("timestamp_ntz"))

    # Images come before the events of their time.
    is_event = F.col("__event").isNotNull()
    within = Window.partitionBy(*keys, "__bucket").orderBy("__at", is_event, *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("__own", F.last("__image", ignorenulls=True).over(within)).where(is_event)

    last = F.max_by("__image", F.when(~is_event, F.struct("__at", *order)))
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.dropna(subset=keys).groupBy(*keys, "__bucket").agg(last.alias("__last")).select(
        *keys, "__bucket", F.last("__last", ignorenulls=True).over(earlier).alias("__carried"))
    return found.join(carried, [*keys, "__bucket"], "left").select(
        "__event.*", F.coalesce("__own", "__carried").alias("image"))
