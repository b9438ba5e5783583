"""Cases outside the usual set-up: logs stored as folders, other time zones, long chains, empty targets, odd masks."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from tests.builders import log_rows
from tidemark.functions.masks import decode_mask, is_valid_mask
from tidemark.operators.history import follow_key_changes
from tidemark.operators.keychange import purge_superseded_changes
from tidemark.plans import accounts, reports
from tidemark.spec import ChangeSpec

SPEC = ChangeSpec(keys=("id",))


def _lake(spark, source: str, **changed) -> str:
    """A copy of a lake by links, but for the tables given, which are written as folders."""
    folder = tempfile.mkdtemp(prefix="tidemark-lake-")
    for name in os.listdir(source):
        if name.split(".")[0] not in changed:
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    for name, table in changed.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_stream_reads_a_log_stored_as_a_folder(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "acct_changes.parquet"))
    folder = _lake(spark, sf001, acct_changes=log.repartition(3))
    batch = accounts.refresh_accounts_ods(spark, folder).drop("data_entrada_silver_utc")
    streamed = accounts.stream_refresh_accounts(spark, folder).drop("data_entrada_silver_utc")
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_time_literals_do_not_move_with_the_time_zone():
    code = """
import datetime as dt
from pyspark.sql import SparkSession
from tidemark.operators.increment import ts_literal
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
print(spark.range(1).select(ts_literal(dt.datetime(2026, 7, 1, 0, 0, 1, 5)).cast("string")).first()[0])
"""
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": "America/Sao_Paulo", "PYTHONPATH": os.getcwd()},
                         capture_output=True, text=True, check=True).stdout
    assert out.strip().endswith("2026-07-01 00:00:01.000005")


def test_long_key_chains_resolve(spark):
    edges = spark.range(1, 1301).select(F.col("id").alias("src_id"), F.col("id").cast("decimal(38,0)").alias("seq"), (F.col("id") + 1).alias("dst_id"))
    # A key that is left again earlier than it was reached ends the walk.
    late = spark.createDataFrame([(5000, 9, 5001), (5001, 8, 5002)], "src_id long, seq long, dst_id long")
    found = {r["start_id"]: (r["final_id"], r["hops"]) for r in follow_key_changes(edges.union(late), SPEC).collect()}
    assert found == {i: (1301, 1301 - i) for i in range(1, 1301)} | {5000: (5001, 1), 5001: (5002, 1)}


def test_nothing_to_reconcile_with_an_empty_target(spark, sf001):
    target = spark.read.parquet(os.path.join(sf001, "acct_ods.parquet")).limit(0)
    assert reports.reconcile_target_with_log(spark, _lake(spark, sf001, acct_ods=target)).count() == 0


def test_masks_with_a_line_break_are_invalid(spark):
    masks = spark.createDataFrame([("FF\n",), ("0f",), ("",)], "m string")
    assert [tuple(r) for r in masks.select(is_valid_mask("m"), decode_mask("m")).collect()] == [
        (False, None), (True, [1, 2, 3, 4]), (False, [])]


def test_null_keys_are_purged_when_they_match(spark):
    log = log_rows(spark, [(None, "a", "U", "02", 19, 1, 60), (None, "a", "B", "", 20, 2, 60), (1, "b", "U", "02", 19, 1, 60)])
    before = log.where("header__change_oper = 'B'")
    kept = purge_superseded_changes(log, before, ChangeSpec(keys=("id",), null_safe_keys=True))
    assert sorted(r["name"] + r["header__change_oper"] for r in kept.collect()) == ["aB", "bU"]
    assert purge_superseded_changes(log, before, SPEC).count() == 3
