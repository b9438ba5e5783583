"""The streaming refresh equals one batch refresh, however rows are batched."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tidemark.plans.catalog import ACCOUNT, Lake
from tidemark.plans.keys import key_metadata_for_keys
from tidemark.plans.refresh import RefreshPlan
from tidemark.sources.versioned import VersionedTable
from tidemark.streaming.refresh_stream import StreamingRefresh

RUN = __import__("datetime").datetime(2026, 7, 1)


def test_stream_in_many_batches_equals_batch_refresh(spark, sf001):
    lake = Lake(spark, sf001)
    spec = ACCOUNT.spec()
    log = lake.log(ACCOUNT)
    meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, log.columns)
    work = tempfile.mkdtemp(prefix="tidemark-stream-")
    # Rows are spread over files by a hash of the whole row, so a before image
    # and its update usually land in different micro-batches.
    bucket = F.abs(F.xxhash64(*log.columns)) % 5
    for b in range(5):
        log.where(bucket == b).coalesce(1).write.parquet(os.path.join(work, "log", f"part{b}"))
    table = VersionedTable(spark, os.path.join(work, "table"))
    table.adopt(lake.path(ACCOUNT.target))
    refresher = StreamingRefresh(spark, table, spec, meta, os.path.join(work, "state"))
    stream = (spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(os.path.join(work, "log")))
    q = refresher.start(stream, os.path.join(work, "checkpoint"), available_now=True)
    q.awaitTermination()
    assert table.latest_commit().version >= 5

    streamed = table.read()
    batch = RefreshPlan(lake.target(ACCOUNT), log, spec, RUN, meta).result
    cols = [c for c in batch.columns if c != spec.target_arrival]
    assert sorted(map(repr, streamed.select(*cols).collect())) == sorted(map(repr, batch.select(*cols).collect()))

    # Untouched rows keep their stamp; written rows carry a batch's processing time.
    original = {tuple(r) for r in lake.target(ACCOUNT).collect()}
    w = lake.target(ACCOUNT).agg(F.max(spec.target_arrival)).first()[0]
    for r in streamed.collect():
        if tuple(r) not in original:
            assert r[spec.target_arrival] > w

    # Restarting from the checkpoint applies nothing twice.
    before = table.latest_commit()
    again = StreamingRefresh(spark, table, spec, meta, os.path.join(work, "state"))
    q = again.start(spark.readStream.schema(log.schema).option("recursiveFileLookup", "true")
                    .parquet(os.path.join(work, "log")), os.path.join(work, "checkpoint"), available_now=True)
    q.awaitTermination()
    assert table.latest_commit() == before
