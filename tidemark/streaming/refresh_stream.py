"""Refreshing a current-state table continuously from a change-log stream.

Between micro-batches the stream keeps, per key, the few changes that can still
matter (``tidemark.operators.carry``): each batch reduces them and its own rows
to a new such set, once per batch id, and publishes the start state refreshed
with that set as a new table version. So a batch never reads the rows of
earlier ones again, and the result doesn't depend on how rows fall into
micro-batches: a before image and its update may land in different ones. Rows
whose image did not change keep the arrival stamp of the batch that first wrote
them.

The Structured Streaming checkpoint records which batches were committed; the
kept changes and the table's commit records make every step of a batch
idempotent, so a restart resumes without losing or repeating a change.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.carry import changes_to_carry
from tidemark.operators.increment import filter_increment, read_watermark, ts_literal
from tidemark.operators.keychange import fixed_key_bits
from tidemark.plans.refresh import KeyMetadata, RefreshPlan
from tidemark.sources.versioned import VersionedTable
from tidemark.spec import ChangeSpec, KeyLayout

_BASE_SCHEMA = "version BIGINT, data_path STRING, fmt STRING, watermark TIMESTAMP_NTZ"
_EPOCH_SCHEMA = "epoch BIGINT, data_path STRING"


class StreamingRefresh:
    """Keeps ``table`` in step with a change-log stream via ``foreachBatch``."""

    def __init__(self, spark: SparkSession, table: VersionedTable, spec: ChangeSpec,
                 key_meta: KeyMetadata, state_root: str) -> None:
        self.spark = spark
        self.table = table
        self.spec = spec
        self.key_meta = key_meta
        self.root = state_root.rstrip("/")
        self.base = self._load_or_record_base()

    # -- start state -------------------------------------------------------
    def _load_or_record_base(self) -> dict:
        try:
            row = self.spark.read.schema(_BASE_SCHEMA).json(f"{self.root}/base/*.json").first()
        except AnalysisException:
            row = None
        if row is not None:
            return row.asDict()
        commit = self.table.latest_commit()
        if commit is None:
            base = {"version": None, "data_path": None, "fmt": None, "watermark": None}
        else:
            target = self.table.read(commit)
            base = {"version": commit.version, "data_path": commit.data_path, "fmt": commit.fmt,
                    "watermark": read_watermark(target, self.spec)}
        self.spark.createDataFrame([tuple(base.values())], _BASE_SCHEMA) \
            .coalesce(1).write.mode("errorifexists").json(f"{self.root}/base")
        return base

    def _base_state(self) -> DataFrame | None:
        if self.base["data_path"] is None:
            return None
        return self.spark.read.format(self.base["fmt"]).load(self.base["data_path"])

    # -- kept changes --------------------------------------------------------
    def _kept_changes(self) -> dict[int, str]:
        """Where each batch left the changes that still matter after it."""
        try:
            rows = self.spark.read.schema(_EPOCH_SCHEMA).json(f"{self.root}/epoch_commits/*/*.json") \
                .groupBy("epoch").agg(F.max("data_path").alias("data_path")).collect()
        except AnalysisException:
            return {}
        return {int(r["epoch"]): r["data_path"] for r in rows}

    def _keep(self, batch: DataFrame, epoch: int) -> DataFrame:
        """The changes that matter after this batch, worked out once."""
        kept = self._kept_changes()
        if epoch not in kept:
            earlier = max((e for e in kept if e < epoch), default=None)
            rows = filter_increment(batch, self.base["watermark"], self.spec)
            if earlier is not None:
                rows = self.spark.read.schema(batch.schema).parquet(kept[earlier]).union(rows)
            # Bits that move with the widest mask of all changes need all of them.
            if self.spec.layout == KeyLayout.FIXED:
                rows = changes_to_carry(rows, fixed_key_bits(self.key_meta.key_ordinals, self.spec.bit_offset), self.spec)
            attempt = uuid.uuid4().hex[:12]
            kept[epoch] = f"{self.root}/epochs/e{epoch:09d}-{attempt}"
            rows.write.mode("errorifexists").parquet(kept[epoch])
            self.spark.createDataFrame([(epoch, kept[epoch])], _EPOCH_SCHEMA).coalesce(1) \
                .write.mode("errorifexists").json(f"{self.root}/epoch_commits/e{epoch:09d}-{attempt}")
        return self.spark.read.schema(batch.schema).parquet(kept[epoch])

    # -- one micro-batch -----------------------------------------------------
    def apply_batch(self, batch: DataFrame, epoch: int) -> None:
        latest = self.table.latest_commit()
        if latest is not None and latest.note == f"stream epoch {epoch}":
            return
        if filter_increment(batch, self.base["watermark"], self.spec).isEmpty():
            return  # nothing to apply: the table stays as it is
        changes = self._keep(batch, epoch)
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        plan = RefreshPlan(self._base_state(), changes, self.spec, run_ts, self.key_meta, watermark=None)
        state = plan.result
        previous = self.table.read(latest) if latest is not None else None
        if previous is not None:
            state = keep_earlier_stamps(state, previous, self.spec, run_ts)
        self.table.publish(state, run_ts, note=f"stream epoch {epoch}")

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = False,
              processing_time: str | None = None):
        writer = stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()


def keep_earlier_stamps(state: DataFrame, previous: DataFrame, spec: ChangeSpec,
                        run_ts: dt.datetime) -> DataFrame:
    """Rows stamped ``run_ts`` whose whole image already stood in ``previous``
    take back the earlier stamp, so a row counts as written only by the batch
    that actually changed it."""
    cols = [c for c in state.columns if c != spec.target_arrival]
    img = F.struct(*[F.col(f"`{c}`") for c in cols])
    prev = previous.select(img.alias("__img"), F.col(spec.target_arrival).alias("__prev_ts")) \
        .groupBy("__img").agg(F.max("__prev_ts").alias("__prev_ts"))
    now = ts_literal(run_ts)
    fresh = state.where(F.col(spec.target_arrival) == now).withColumn("__img", img)
    fixed = fresh.join(prev, fresh["__img"].eqNullSafe(prev["__img"]), "left").select(
        *[fresh[f"`{c}`"] for c in cols],
        F.coalesce(F.col("__prev_ts"), now).alias(spec.target_arrival))
    untouched = state.where(~F.col(spec.target_arrival).eqNullSafe(now))
    return untouched.unionByName(fixed.select(*state.columns))
