"""The refresh as one lazily built plan.

``RefreshPlan`` exposes every stage (increment, key changes, before images,
purged increment, latest changes, the three merges) as a DataFrame, so
monitoring and audit jobs reuse exactly the logic the refresh applies. Only
two small values reach the driver: the watermark (inlined as a literal so it
is pushed into the log scan) and the key bits (a handful of integers).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import earliest_before_image_per_key, latest_change_per_key
from tidemark.operators.increment import filter_increment, read_watermark, stamp_arrival
from tidemark.operators.keychange import (
    detect_key_changes,
    key_bits_for,
    pair_before_images,
    purge_superseded_changes,
)
from tidemark.operators.merge import (
    OUTCOME,
    merge_delete_old_keys,
    merge_insert_missing,
    merge_outcome,
    merge_update_newer,
)
from tidemark.operators.schema import (
    dropped_columns,
    evolve_schema,
    normalize_column_names,
    soft_drop_columns,
)
from tidemark.spec import ChangeSpec

#: The watermark is the target's own.
FROM_TARGET = object()


@dataclass(frozen=True)
class KeyMetadata:
    """Ordinals of the key columns and the greatest ordinal of any column the
    log and its metadata share."""

    key_ordinals: tuple[int, ...]
    max_ordinal: int | None


class RefreshPlan:
    """All stages of one refresh of ``target`` from ``log``.

    ``target`` None means the table does not exist yet: the whole log is the
    increment and every latest change is inserted.
    """

    def __init__(self, target: DataFrame | None, log: DataFrame, spec: ChangeSpec,
                 run_ts: dt.datetime | str, key_meta: KeyMetadata, watermark=FROM_TARGET,
                 read_before: dt.datetime | None = None, key_bits: list[int] | None = None) -> None:
        self.spec = spec
        self.run_ts = run_ts
        self.key_meta = key_meta
        self.target = target
        self.log = normalize_column_names(log)
        if watermark is FROM_TARGET:
            watermark = read_watermark(target, spec) if target is not None else None
        self.watermark = watermark
        self.increment = filter_increment(self.log, watermark, spec, read_before)
        self._key_bits = key_bits

    @cached_property
    def key_bits(self) -> list[int]:
        if self._key_bits is not None:
            return list(self._key_bits)
        return key_bits_for(self.increment, self.spec, self.key_meta.key_ordinals,
                            self.key_meta.max_ordinal)

    @cached_property
    def key_changes(self) -> DataFrame:
        return detect_key_changes(self.increment, self.key_bits, self.spec)

    @cached_property
    def before_images(self) -> DataFrame:
        return pair_before_images(self.increment, self.key_changes, self.spec)

    @cached_property
    def cleaned(self) -> DataFrame:
        if not self.key_bits:
            return self.increment
        return purge_superseded_changes(self.increment, self.before_images, self.spec)

    @cached_property
    def latest(self) -> DataFrame:
        return latest_change_per_key(self.cleaned, self.spec)

    @cached_property
    def earliest_before(self) -> DataFrame:
        return earliest_before_image_per_key(self.before_images, self.spec)

    def is_empty(self) -> bool:
        return self.increment.isEmpty()

    @cached_property
    def dropped(self) -> list[str]:
        if self.target is None:
            return []
        return dropped_columns(self.target.columns, self.log.columns, self.spec)

    @cached_property
    def aligned_target(self) -> DataFrame:
        """The target with soft-dropped columns nulled and new columns added."""
        if self.target is None:
            empty = self.log.limit(0)
            return stamp_arrival(empty, self.spec, self.run_ts)
        t = soft_drop_columns(self.target, self.dropped, self.spec)
        return evolve_schema(t, self.log)

    # The three merges, one after the other, each on the result of the one before.
    @cached_property
    def after_delete(self) -> DataFrame:
        return merge_delete_old_keys(self.aligned_target, self.earliest_before, self.spec)

    @cached_property
    def after_update(self) -> DataFrame:
        return merge_update_newer(self.after_delete, self.latest, self.spec, self.run_ts)

    @cached_property
    def after_insert(self) -> DataFrame:
        return merge_insert_missing(self.after_update, self.latest, self.spec, self.run_ts)

    @cached_property
    def outcome(self) -> DataFrame:
        """The new state with each row's ``__outcome``: kept, updated or inserted."""
        if self.target is None:
            shaped = self.latest.select(*[F.col(f"`{c}`") for c in self.log.columns])
            return stamp_arrival(shaped, self.spec, self.run_ts).withColumn(OUTCOME, F.lit("inserted"))
        return merge_outcome(self.aligned_target, self.earliest_before, self.latest,
                             self.spec, self.run_ts)

    @cached_property
    def result(self) -> DataFrame:
        """The new state: the three merges fused into one plan."""
        return self.outcome.drop(OUTCOME)
