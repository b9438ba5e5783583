"""Account refresh jobs and the views of each refresh stage.

Every function takes the Spark session and the lake folder and returns a
DataFrame. Jobs that publish a table write under the cluster's shared work
folder (``spark.checkpoint.dir``) and return what they published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.increment import (
    filter_increment,
    high_watermark,
    profile_increment,
    read_watermark,
    stamp_arrival,
)
from tidemark.operators.merge import OUTCOME
from tidemark.operators.merge import merge_insert_missing as merge_insert_missing_op
from tidemark.operators.merge import merge_update_newer as merge_update_newer_op
from tidemark.operators.schema import conform_changes
from tidemark.plans.catalog import ACCOUNT, DEFAULT_RUN_TS, Lake
from tidemark.plans.job import RunStopped, bootstrap_table, run_refresh
from tidemark.plans.keys import key_metadata_for_keys, key_metadata_from_params
from tidemark.plans.refresh import RefreshPlan
from tidemark.plans.replay import replay_until
from tidemark.sources.named import NamedTable
from tidemark.sources.versioned import VersionedTable, compact_table, new_work_dir
from tidemark.streaming.refresh_stream import StreamingRefresh
from tidemark.spec import ChangeSpec, KeyLayout

def account_plan(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                 spec: ChangeSpec | None = None, keys_from_params: bool = False) -> RefreshPlan:
    """The account refresh of the lake's current ``acct_ods`` by ``acct_changes``."""
    lake = Lake(spark, root)
    spec = spec or ACCOUNT.spec()
    log = lake.log(ACCOUNT)
    if keys_from_params:
        meta = key_metadata_from_params(lake, ACCOUNT)
    else:
        meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, log.columns)
    return RefreshPlan(lake.target(ACCOUNT), log, spec, run_ts, meta)


def _adopted_account_table(spark: SparkSession, root: str, label: str) -> VersionedTable:
    table = VersionedTable(spark, new_work_dir(spark, label))
    table.adopt(Lake(spark, root).path(ACCOUNT.target), new=True)
    return table


def refresh_accounts(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                     spec: ChangeSpec | None = None, table: VersionedTable | None = None,
                     max_files: int | None = None, **options) -> DataFrame:
    """Refresh the account table once and return the published state.

    The lake's ``acct_ods`` becomes the first version of a versioned table
    (unless ``table`` is given); the run reads the whole change log with schema
    merging, finds the table's newest column metadata, stops without writing on
    an empty increment, writes the new state once as a new version and
    compacts it: to ``max_files`` files when given, otherwise when its files
    are less than half full. ``options`` are those of ``run_refresh``.
    """
    lake = Lake(spark, root)
    spec = spec or ACCOUNT.spec()
    table = table or _adopted_account_table(spark, root, "acct_ods")
    log = lake.log(ACCOUNT)
    meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, log.columns)
    current = table.latest_commit(cached=True)
    return run_refresh(table, log, spec, run_ts, meta, max_files=max_files, current=current, **options).state


def refresh_accounts_ods(spark: SparkSession, root: str) -> DataFrame:
    """One refresh run: key-change repair, newest change per key, strict-time
    upserts, tombstones kept."""
    return refresh_accounts(spark, root)


def refresh_accounts_seq_tiebreak(spark: SparkSession, root: str) -> DataFrame:
    """As the refresh, but a change with the target's exact effective time wins
    when its sequence is higher."""
    return refresh_accounts(spark, root, spec=ACCOUNT.spec(tie_break_on_seq=True))


def refresh_accounts_batch_relative(spark: SparkSession, root: str) -> DataFrame:
    """As the refresh, with key changes classified relative to the widest mask
    in the batch, reproducing pipelines that rely on that layout."""
    return refresh_accounts(spark, root, spec=ACCOUNT.spec(layout=KeyLayout.BATCH_RELATIVE))


def refresh_accounts_lookback_watermark(spark: SparkSession, root: str,
                                        lookback: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """A refresh taking its increment from the log's own arrival times minus a
    look-back, so rows landing while a run is in flight are not lost.

    Rows read again only change the target under the usual rules.
    """
    spec = ACCOUNT.spec()
    newest = Lake(spark, root).target(ACCOUNT).agg(F.max(F.col(spec.arrival)).alias("w")).first()["w"]
    return refresh_accounts(spark, root, watermark=None if newest is None else newest - lookback)


def bootstrap_accounts_ods(spark: SparkSession, root: str) -> DataFrame:
    """First load: the table does not exist, so it is created from the whole
    change log and the run ends there."""
    lake = Lake(spark, root)
    spec = ACCOUNT.spec()
    table = VersionedTable(spark, new_work_dir(spark, "acct_ods_bootstrap"))
    if table.exists():
        raise RuntimeError("the account table already exists")
    log = lake.log(ACCOUNT)
    meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, log.columns)
    return run_refresh(table, log, spec, DEFAULT_RUN_TS, meta).state


# The two runs of the refresh by name: the first creates the table, the second updates it.
NAMED_RUNS = (dt.datetime(2026, 6, 1, 2), dt.datetime(2026, 8, 1))


def refresh_accounts_by_table_name(spark: SparkSession, root: str) -> DataFrame:
    """Two refreshes of the account table by its catalog name, as the control list spells it.

    No such table exists at first, so the first run creates it from the changes
    that had arrived by then; the second finds it and applies the rest. The
    table is returned as read by name, and its catalog entry is removed again.
    """
    lake, spec = Lake(spark, root), ACCOUNT.spec()
    listed = lake.params.where(F.col("table_id") == ACCOUNT.table_id).select("ods_database", "table_name").first()
    folder = new_work_dir(spark, "acct_ods_named")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{listed['ods_database']}` LOCATION '{folder}/database'")
    table = NamedTable(spark, f"{listed['ods_database']}.{listed['table_name']}", spec.keys, folder)
    if table.exists():
        raise RuntimeError(f"table {table.name} already exists")
    log = lake.log(ACCOUNT)
    meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, log.columns)
    try:
        bootstrap_table(table, log, spec, NAMED_RUNS[0], meta, read_before=NAMED_RUNS[0])
        return run_refresh(table, log, spec, NAMED_RUNS[1], meta).state
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table.name}")


def rerun_refresh_after_stop(spark: SparkSession, root: str, stop_at: str = "written") -> DataFrame:
    """A refresh stopped after writing its data but before publishing it, then
    started again with the same inputs.

    The stopped run leaves the old state current (checked here); the rerun
    recomputes from that unchanged state and publishes the full result.
    """
    table = _adopted_account_table(spark, root, "acct_ods_rerun")
    before = table.latest_commit()

    def stop(stage: str) -> None:
        if stage == stop_at:
            raise RunStopped(stage)

    try:
        refresh_accounts(spark, root, table=table, stop=stop)
    except RunStopped:
        pass
    if table.latest_commit() != before:
        raise RuntimeError("a stopped run changed the published state")
    return refresh_accounts(spark, root, table=table)


# The day whose load was faulty.
FAULTY_LOAD = dt.date(2026, 5, 20)


def withdraw_faulty_load(spark: SparkSession, root: str, day: dt.date = FAULTY_LOAD) -> DataFrame:
    """Take the changes loaded on ``day`` out of the account table and publish it as one new version.

    Every key that the load touched gets back the row that the rest of the log
    gives it, or none. Those rows carry the table's watermark, so the next
    refresh reads the same increment as before. A copy of a change that was
    loaded on another day still counts.
    """
    lake, spec = Lake(spark, root), ACCOUNT.spec()
    log, target = lake.log(ACCOUNT), lake.target(ACCOUNT)
    watermark = read_watermark(target, spec)
    faulty = F.coalesce(F.to_date(spec.load_ts) == F.lit(day), F.lit(False))
    touched = log.where(faulty).select(*spec.keys).distinct()
    # Only the touched keys' changes are replayed: nothing in a refresh crosses from one key to another but a
    # key change, whose update is found by its sequence.
    moved = log.where(F.col(spec.oper) == spec.update_op).join(
        log.where(F.col(spec.oper) == spec.before_op).join(touched, list(spec.keys), "left_semi").select(spec.seq), spec.seq, "left_semi")
    needed = log.join(touched, list(spec.keys), "left_semi").unionByName(moved).distinct()
    meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, log.columns)
    plan = RefreshPlan(None, needed.where(~faulty), spec, watermark or DEFAULT_RUN_TS, meta, watermark=None, read_before=watermark)
    restored = conform_changes(plan.latest, target, spec).join(touched, list(spec.keys), "left_semi")
    state = target.join(touched, list(spec.keys), "left_anti").select(target.columns).unionByName(
        stamp_arrival(restored, spec, watermark or DEFAULT_RUN_TS))
    table = _adopted_account_table(spark, root, "acct_ods_withdrawn")
    return table.read(table.publish(state, note=f"without the load of {day}", after=table.latest_commit(cached=True)))


def live_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Readers' view: live rows (operation exactly I or U), tombstones left out."""
    spec = ACCOUNT.spec()
    return Lake(spark, root).target(ACCOUNT).where(F.col(spec.oper).isin("I", "U"))


def high_watermark_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The account table's watermark: the arrival time of its newest run."""
    return high_watermark(Lake(spark, root).target(ACCOUNT), ACCOUNT.spec())


def increment_since_watermark(spark: SparkSession, root: str) -> DataFrame:
    """The log rows a run must apply (arrival at or after the watermark), stamped
    with the run time."""
    lake, spec = Lake(spark, root), ACCOUNT.spec()
    watermark = read_watermark(lake.target(ACCOUNT), spec)
    return stamp_arrival(filter_increment(lake.log(ACCOUNT), watermark, spec), spec, DEFAULT_RUN_TS)


def profile_account_increment(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-delete rows and key changes of the account increment."""
    plan = account_plan(spark, root, keys_from_params=True)
    return profile_increment(plan.increment, plan.key_bits, plan.spec)


def detect_key_changes(spark: SparkSession, root: str) -> DataFrame:
    """Key-changing updates of the increment, fixed layout."""
    return account_plan(spark, root, keys_from_params=True).key_changes


def detect_key_changes_batch_relative(spark: SparkSession, root: str) -> DataFrame:
    """Key-changing updates of the increment, batch-relative layout."""
    spec = ACCOUNT.spec(layout=KeyLayout.BATCH_RELATIVE)
    return account_plan(spark, root, spec=spec, keys_from_params=True).key_changes


def pair_before_images(spark: SparkSession, root: str) -> DataFrame:
    """The before image (old key) of every key change in the increment."""
    return account_plan(spark, root, keys_from_params=True).before_images


def purge_superseded_changes(spark: SparkSession, root: str) -> DataFrame:
    """The increment without rows made obsolete by a later key change of their key."""
    return account_plan(spark, root, keys_from_params=True).cleaned


def latest_change_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The newest insert, update or delete per key of the purged increment."""
    return account_plan(spark, root, keys_from_params=True).latest


def earliest_before_image_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The earliest before image per old key, which guards that key's deletion."""
    return account_plan(spark, root, keys_from_params=True).earliest_before


def merge_delete_old_keys(spark: SparkSession, root: str) -> DataFrame:
    """The target without rows whose key was changed away after they were written."""
    return account_plan(spark, root, keys_from_params=True).after_delete


def merge_update_newer(spark: SparkSession, root: str) -> DataFrame:
    """The target with rows replaced by strictly newer latest changes."""
    plan = account_plan(spark, root, keys_from_params=True)
    return merge_update_newer_op(plan.aligned_target, plan.latest, plan.spec, plan.run_ts)


def merge_insert_missing(spark: SparkSession, root: str) -> DataFrame:
    """The target plus the latest change of every key it does not hold."""
    plan = account_plan(spark, root, keys_from_params=True)
    return merge_insert_missing_op(plan.aligned_target, plan.latest, plan.spec, plan.run_ts)


def refresh_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """What one refresh reads, repairs, deletes, updates and inserts, as one row.

    The merge counts come from the fused merge's per-row outcome (rows kept,
    updated or inserted), which gives the same numbers as running the delete,
    update and insert steps one after the other. Counts that share an input
    are one aggregate; the aggregates are unioned and pivoted lazily, so one
    Spark job computes them all.
    """
    plan = account_plan(spark, root)
    spec = plan.spec
    one = F.lit(1)
    outcome = F.col(OUTCOME)
    parts = [
        plan.increment.agg(F.count(one).alias("increment_rows"),
                           F.count_if(F.col(spec.oper) != "D").alias("non_delete_rows")),
        plan.key_changes.agg(F.count(one).alias("key_change_rows")),
        plan.before_images.agg(F.count(one).alias("before_image_rows")),
        plan.cleaned.agg(F.count(one).alias("cleaned_rows")),
        plan.latest.agg(F.count(one).alias("latest_rows")),
        plan.aligned_target.agg(F.count(one).alias("target_rows")),
        plan.outcome.agg(F.count_if(outcome != "inserted").alias("survivor_rows"),
                         F.count_if(outcome == "updated").alias("updated_rows"),
                         F.count_if(outcome == "inserted").alias("inserted_rows"),
                         F.count(one).alias("result_rows"),
                         F.count_if(F.col(spec.oper) == "D").alias("tombstone_rows")),
    ]
    rows = None
    names = []
    for df in parts:
        for name in df.columns:
            names.append(name)
            piece = df.select(F.lit(name).alias("name"), F.col(name).cast("bigint").alias("n"))
            rows = piece if rows is None else rows.unionByName(piece)
    wide = rows.groupBy().pivot("name", names).agg(F.first("n"))
    return wide.select(
        "increment_rows", "non_delete_rows", "key_change_rows", "before_image_rows",
        (F.col("increment_rows") - F.col("cleaned_rows")).alias("purged_rows"),
        "latest_rows",
        (F.col("target_rows") - F.col("survivor_rows")).alias("deleted_rows"),
        "updated_rows", "inserted_rows", "result_rows", "tombstone_rows",
    )


def compact_accounts_ods(spark: SparkSession, root: str, n_files: int = 8) -> DataFrame:
    """Rewrite the account table into at most ``n_files`` files, rows unchanged.

    The copy goes to a new version folder; the old version stays readable
    until the copy is committed.
    """
    table = _adopted_account_table(spark, root, "acct_ods_compact")
    commit = compact_table(table, n_files, only_if_needed=False)
    return table.read(commit)


# First scheduled run of the account table and the last day the replay covers.
REPLAY_FIRST_RUN = dt.datetime(2026, 1, 2, 2, 0, 0)
REPLAY_LAST_DAY = dt.date(2026, 7, 21)


def daily_refresh_replay(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the account table as its daily runs would have, from an empty
    start over the whole log, and publish the final state."""
    lake = Lake(spark, root)
    spec = ACCOUNT.spec()
    log = lake.log(ACCOUNT)
    meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, log.columns)
    state = replay_until(log, spec, meta, REPLAY_FIRST_RUN, REPLAY_LAST_DAY)
    table = VersionedTable(spark, new_work_dir(spark, "acct_ods_replay"))
    return table.read(table.publish(state, note="replay"))


def stream_refresh_accounts(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the account refresh as a stream over the change log until it has
    consumed everything available, and return the published table.

    The stream's checkpoint, the staged batches and the table versions live
    under one fresh folder of the shared work root.
    """
    lake = Lake(spark, root)
    spec = ACCOUNT.spec()
    log_path = lake.path(ACCOUNT.log)
    schema = lake.log(ACCOUNT).schema
    meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, schema.fieldNames())
    work = new_work_dir(spark, "acct_ods_stream")
    table = VersionedTable(spark, f"{work}/table")
    table.adopt(lake.path(ACCOUNT.target), new=True)
    refresher = StreamingRefresh(spark, table, spec, meta, f"{work}/state")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source takes a folder, or a pattern; this one fits the log only, be it a file or a folder.
    stream = reader.parquet(f"{log_path[:-1]}[{log_path[-1]}]")
    query = refresher.start(stream, f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    return table.read()
