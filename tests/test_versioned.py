"""Atomic publication, stopped runs and compaction."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans.catalog import ACCOUNT, Lake
from tidemark.plans.keys import key_metadata_for_keys
from tidemark.sources.versioned import VersionedTable, compact_by_size, compact_table

RUN = dt.datetime(2026, 7, 1)


def _table(spark, lake):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="tidemark-table-"))
    assert not table.exists()
    table.adopt(lake.path(ACCOUNT.target))
    return table


def test_reapplying_a_batch_changes_nothing_for_non_null_keys(spark, sf001):
    lake = Lake(spark, sf001)
    spec = ACCOUNT.spec()
    log = lake.log(ACCOUNT)
    meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, log.columns)
    from tidemark.plans.refresh import RefreshPlan
    once = RefreshPlan(lake.target(ACCOUNT), log, spec, RUN, meta)
    w = once.watermark
    twice = RefreshPlan(once.result, log, spec, RUN, meta, watermark=w)
    nn = "branch_id IS NOT NULL AND account_no IS NOT NULL"
    assert sorted(map(repr, once.result.where(nn).collect())) == \
        sorted(map(repr, twice.result.where(nn).collect()))


def test_compaction_keeps_rows(spark, sf001):
    lake = Lake(spark, sf001)
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="tidemark-table-"))
    table.publish(lake.target(ACCOUNT).repartition(12))
    assert table.file_count() > 3
    compact_table(table, 3)
    assert table.file_count() <= 3
    assert sorted(map(repr, table.read().collect())) == sorted(map(repr, lake.target(ACCOUNT).collect()))
    assert table.read().columns == lake.target(ACCOUNT).columns
    assert os.path.isdir(table.root)


def test_files_are_merged_when_less_than_half_full(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="tidemark-table-"))
    rows = spark.range(40_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256)).repartition(12)
    table.publish(rows)
    size = table.data_bytes()
    assert compact_by_size(table, size // 8) == table.latest_commit() and table.file_count() == 12
    compact_by_size(table, size // 4)
    assert 4 <= table.file_count() <= 5 and table.read().count() == 40_000
