"""Audit, history and monitoring jobs over the account and party tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.changes import effective_time, seq_number
from tidemark.functions.masks import any_bit_set, decode_mask
from tidemark.operators import audit, history, monitoring
from tidemark.operators.asof import as_of_join
from tidemark.operators.field_changes import field_changes
from tidemark.operators.increment import filter_increment, read_watermark, ts_literal
from tidemark.operators.keychange import batch_relative_key_bits, fixed_key_bits, mask_width
from tidemark.operators.metadata import current_column_metadata
from tidemark.plans.accounts import account_plan
from tidemark.plans.catalog import ACCOUNT, PARTY, SOURCES, Lake
from tidemark.plans.keys import key_metadata_for_keys, key_metadata_from_params
from tidemark.plans.refresh import RefreshPlan
from tidemark.sources.versioned import new_work_dir


# The moment the point-in-time view rebuilds by default.
DEFAULT_AS_OF = dt.datetime(2026, 4, 30, 23, 59, 59)

_ROW_KEYS = ["header__change_seq", "header__change_oper", "branch_id", "account_no", "data_entrada_raw_utc"]


def _account_bits(lake: Lake) -> list[int]:
    return fixed_key_bits(key_metadata_from_params(lake, ACCOUNT).key_ordinals)


def effective_time_of_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every account change with its effective time (change time, else load time)."""
    spec = ACCOUNT.spec()
    return Lake(spark, root).log(ACCOUNT).select(*_ROW_KEYS, effective_time(spec).alias("eff"))


def decode_change_masks(spark: SparkSession, root: str) -> DataFrame:
    """Every account change mask decoded into the ordinals it marks changed."""
    spec = ACCOUNT.spec()
    return Lake(spark, root).log(ACCOUNT).select(
        *_ROW_KEYS, spec.mask, decode_mask(spec.mask).alias("changed_ordinals"))


def validate_change_log(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine account change rows that break the log's rules, with the reason.

    Rejected rows are written to a quarantine table (``quarantine`` or a fresh
    folder under the shared work root) and read back; a refresh that wants only
    valid rows takes the DataFrame ``tidemark.operators.audit.quarantine_changes``
    returns.
    """
    spec = ACCOUNT.spec()
    path = quarantine or new_work_dir(spark, "acct_changes_quarantine")
    audit.quarantine_changes(Lake(spark, root).log(ACCOUNT), spec, path)
    return spark.read.parquet(path)


def duplicate_change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Account change rows the log holds more than once, with their copy count."""
    return audit.duplicate_rows(Lake(spark, root).log(ACCOUNT))


def unpaired_before_images(spark: SparkSession, root: str) -> DataFrame:
    """Key-change halves of the increment that lack their partner."""
    plan = account_plan(spark, root, keys_from_params=True)
    return audit.unpaired_key_change_halves(plan.increment, plan.key_changes, plan.spec)


def stale_changes_ignored(spark: SparkSession, root: str) -> DataFrame:
    """Latest changes the refresh ignores because the target is as new or newer."""
    plan = account_plan(spark, root, keys_from_params=True)
    return audit.stale_changes(plan.target, plan.latest, plan.spec)


def stranded_keys_audit(spark: SparkSession, root: str) -> DataFrame:
    """Old account keys still in the target although the source changed them away later."""
    lake = Lake(spark, root)
    spec = ACCOUNT.spec()
    pairs = audit.key_change_pairs(lake.log(ACCOUNT), _account_bits(lake), spec)
    return audit.stranded_keys(lake.target(ACCOUNT), pairs, spec)


def mask_layout_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Increment updates the fixed and batch-relative key-bit layouts classify differently."""
    lake = Lake(spark, root)
    spec = ACCOUNT.spec()
    meta = key_metadata_from_params(lake, ACCOUNT)
    target = lake.target(ACCOUNT)
    inc = filter_increment(lake.log(ACCOUNT), read_watermark(target, spec), spec)
    width = mask_width(inc, spec).first()["width"]
    fixed = fixed_key_bits(meta.key_ordinals)
    relative = batch_relative_key_bits(meta.key_ordinals, meta.max_ordinal, width)[1]
    is_u = F.coalesce(F.col(spec.oper) == spec.update_op, F.lit(False))
    flagged = inc.select(
        spec.seq, "branch_id", "account_no", spec.mask,
        (is_u & any_bit_set(spec.mask, fixed)).alias("fixed_flag"),
        (is_u & any_bit_set(spec.mask, relative)).alias("relative_flag"))
    return flagged.where(F.col("fixed_flag") != F.col("relative_flag"))


def reconcile_target_with_log(spark: SparkSession, root: str) -> DataFrame:
    """Keys where the account target differs from a replay of the log rows it
    should already contain (those that arrived before its watermark)."""
    lake = Lake(spark, root)
    spec = ACCOUNT.spec()
    target = lake.target(ACCOUNT)
    log = lake.log(ACCOUNT)
    w = read_watermark(target, spec)
    if w is None:  # nothing arrived before a watermark that an empty target doesn't have
        log = log.limit(0)
    meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, log.columns)
    replay = RefreshPlan(None, log, spec, dt.datetime(1970, 1, 1), meta, watermark=None, read_before=w)
    return audit.reconcile(target, replay.latest, spec)


def unapplied_changes_before_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Account changes that arrived before the watermark but never reached the target."""
    lake = Lake(spark, root)
    spec = ACCOUNT.spec()
    target = lake.target(ACCOUNT)
    return audit.unapplied_changes(lake.log(ACCOUNT), target, read_watermark(target, spec), spec)


def changed_rows_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per key, what one account refresh deleted, inserted or updated."""
    plan = account_plan(spark, root)
    return audit.changed_keys(plan.target, plan.result, plan.spec, plan.run_ts)


def orphan_account_holders(spark: SparkSession, root: str) -> DataFrame:
    """Live accounts whose holder is not a live party."""
    lake = Lake(spark, root)
    accts = lake.target(ACCOUNT).where(F.col("header__change_oper").isin("I", "U"))
    parties = lake.target(PARTY).where(F.col("header__change_oper").isin("I", "U")) \
        .where(F.col("party_id").isNotNull()).select("party_id")
    return accts.where(F.col("holder_party_id").isNotNull()) \
        .join(parties, F.col("holder_party_id") == F.col("party_id"), "left_anti") \
        .select("branch_id", "account_no", "holder_party_id")


def accounts_with_holder(spark: SparkSession, root: str) -> DataFrame:
    """Live accounts with their live holder's type and name (NULL when none)."""
    lake = Lake(spark, root)
    accts = lake.target(ACCOUNT).where(F.col("header__change_oper").isin("I", "U")) \
        .select("branch_id", "account_no", "product_code", "currency", "balance", "holder_party_id")
    parties = lake.target(PARTY).where(F.col("header__change_oper").isin("I", "U")) \
        .select("party_id", "party_type", "full_name")
    return accts.join(parties, F.col("holder_party_id") == F.col("party_id"), "left").select(
        "branch_id", "account_no", "product_code", "currency", "balance", "holder_party_id",
        "party_type", "full_name")


def point_in_time_accounts(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The state of every account as it stood at ``as_of``, from the change log alone."""
    lake = Lake(spark, root)
    spec = ACCOUNT.spec()
    log = lake.log(ACCOUNT)
    upto = log.where(effective_time(spec) <= ts_literal(as_of))
    meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, log.columns)
    return RefreshPlan(None, upto, spec, as_of, meta, watermark=None).latest


def account_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every account image, from the purged whole log."""
    lake = Lake(spark, root)
    spec = ACCOUNT.spec()
    log = lake.log(ACCOUNT)
    meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, log.columns)
    plan = RefreshPlan(None, log, spec, dt.datetime(1970, 1, 1), meta, watermark=None)
    rows = plan.cleaned.where(F.col(spec.oper).isin(list(spec.apply_ops))).distinct()
    iv = history.validity_intervals(rows, spec)
    return iv.select("branch_id", "account_no", spec.seq, spec.oper, "valid_from", "valid_to", "is_current")


def key_change_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every old account key mapped to the key it finally carries."""
    lake = Lake(spark, root)
    spec = ACCOUNT.spec()
    edges = history.key_change_edges(lake.log(ACCOUNT), _account_bits(lake), spec)
    return history.follow_key_changes(edges, spec).select(
        "start_branch_id", "start_account_no", "final_branch_id", "final_account_no", "hops")


def change_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day of arrival and operation, for both logs."""
    lake = Lake(spark, root)
    parts = [monitoring.volume_by_day(lake.log(s), s.spec(), s.log) for s in (ACCOUNT, PARTY)]
    return parts[0].unionByName(parts[1])


def top_changed_keys(spark: SparkSession, root: str) -> DataFrame:
    """The 20 account keys with the most changes."""
    return monitoring.top_keys(Lake(spark, root).log(ACCOUNT), ACCOUNT.spec(), 20)


def arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of the delay from source change to log arrival, per log and operation."""
    lake = Lake(spark, root)
    parts = [monitoring.arrival_lag_quantiles(lake.log(s), s.spec(), s.log) for s in (ACCOUNT, PARTY)]
    return parts[0].unionByName(parts[1])


def approx_distinct_changed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Increment rows and estimated distinct keys, per log."""
    lake = Lake(spark, root)
    out = None
    for s in SOURCES:
        spec = s.spec()
        inc = filter_increment(lake.log(s), read_watermark(lake.target(s), spec), spec)
        one = monitoring.approx_distinct_keys(inc, spec, s.log)
        out = one if out is None else out.unionByName(one)
    return out


def column_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often updates mark each account source column as changed."""
    lake = Lake(spark, root)
    cols = current_column_metadata(lake.manifest, lake.docs).where(F.col("table_id") == ACCOUNT.table_id)
    return monitoring.column_change_counts(lake.log(ACCOUNT), cols, ACCOUNT.spec())


def account_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every field that an account update changed, with its old and new value, across renumberings too."""
    return field_changes(Lake(spark, root).log(ACCOUNT), ACCOUNT.spec())


def repoint_renumbered_holders(spark: SparkSession, root: str) -> DataFrame:
    """Live accounts with the number that their holder carries in the party table.

    Accounts keep the number under which their holder was first known, while
    the party table knows a renumbered party by its last number only. Changes
    that the party table doesn't hold yet don't count. Of two renumberings with
    one sequence the one to the smaller number is followed.
    """
    lake, spec = Lake(spark, root), PARTY.spec()
    watermark = read_watermark(lake.target(PARTY), spec)
    known = F.lit(False) if watermark is None else F.col(spec.arrival) < ts_literal(watermark)
    edges = history.key_change_edges(lake.log(PARTY).where(known), None, spec).dropna(subset=["src_party_id", "dst_party_id"])
    numbers = history.follow_key_changes(edges.groupBy("src_party_id", "seq").agg(F.min("dst_party_id").alias("dst_party_id")), spec)
    live = lake.target(ACCOUNT).where(F.col("header__change_oper").isin("I", "U")).select("branch_id", "account_no", "holder_party_id")
    return live.join(numbers, F.col("holder_party_id") == F.col("start_party_id"), "left").select(
        *live.columns, F.coalesce("final_party_id", "holder_party_id").alias("current_party_id"),
        F.coalesce("hops", F.lit(0)).alias("renumberings"))


def account_changes_with_holder(spark: SparkSession, root: str) -> DataFrame:
    """Every account insert and update with its holder's details as they stood at that time, not as they are today.

    A holder that had been deleted or renumbered by then, or that had no image
    yet, gives NULLs. Arrival times play no part.
    """
    lake, spec = Lake(spark, root), ACCOUNT.spec()
    changes = lake.log(ACCOUNT).where(F.col(spec.oper).isin("I", "U")).select(
        "branch_id", "account_no", spec.seq, spec.oper, effective_time(spec).alias("effective_time"), "holder_party_id")
    parties = lake.log(PARTY).where(F.col(spec.oper).isin("I", "U", "D", "B")).select(
        "party_id", effective_time(spec).alias("eff"), seq_number(spec).alias("seq_no"), F.col(spec.seq).alias("holder_change_seq"),
        F.col(spec.oper).alias("oper"), "party_type", "full_name", "city")
    found = as_of_join(changes, parties, {"holder_party_id": "party_id"}, F.col("effective_time"), F.col("eff"), [F.col("seq_no")])
    there = F.col("image.oper").isin("I", "U")
    return found.select(*changes.columns, *(F.when(there, F.col(f"image.{c}")).alias(c) for c in (
        "holder_change_seq", "party_type", "full_name", "city")))


# The days for which balances are reported by default.
BALANCE_DAYS = (dt.date(2026, 1, 1), dt.date(2026, 6, 30))


def daily_balances_by_product(spark: SparkSession, root: str, days: tuple[dt.date, dt.date] = BALANCE_DAYS) -> DataFrame:
    """Number and total balance of live accounts at the end of every day, by product and currency.

    A key's last change of a day holds until the key's next day with a change.
    So each such change adds its account to the totals on its day and takes it
    out again on that next day; running sums over the days give the totals, and
    no account is ever repeated for the days in between. Products and currencies
    are compared without outer blanks and case.
    """
    spec = ACCOUNT.spec()
    first, last = map(F.lit, days)
    changes = Lake(spark, root).log(ACCOUNT).select(
        *spec.keys, effective_time(spec).alias("eff"), seq_number(spec).alias("seq"), spec.arrival, spec.oper, "balance", "product_code", "currency")
    changes = changes.withColumn("day", F.greatest(F.to_date("eff"), first)).where(F.col("day") <= last)
    newest = Window.partitionBy(*spec.keys, "day").orderBy(
        *(F.col(c).desc_nulls_last() for c in ("eff", "seq", spec.arrival, spec.oper, "balance", "product_code", "currency")))
    closing = changes.withColumn("rank", F.row_number().over(newest)).where("rank = 1").withColumn(
        "until", F.lead("day").over(Window.partitionBy(*spec.keys).orderBy("day")))

    amount = F.coalesce("balance", F.lit(0).cast("decimal(18,2)"))
    group = [F.upper(F.trim(c)).alias(c) for c in ("product_code", "currency")]
    live = closing.where(F.col(spec.oper).isin("I", "U")).select(*group, F.inline(F.array(
        F.struct(F.col("day"), F.lit(1).alias("accounts"), amount.alias("balance")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("accounts"), (-amount).alias("balance"))))).where("day IS NOT NULL")
    by_day = live.groupBy("product_code", "currency", "day").agg(F.sum("accounts").alias("accounts"), F.sum("balance").alias("balance"))
    # Days without a change count as well.
    every_day = by_day.select("product_code", "currency").distinct().select(
        "*", F.explode(F.sequence(first, last)).alias("day"), F.lit(0).cast("bigint").alias("accounts"), F.lit(0).cast("decimal(28,2)").alias("balance"))
    moves = by_day.unionByName(every_day).groupBy("product_code", "currency", "day").agg(
        F.sum("accounts").alias("accounts"), F.sum("balance").alias("balance"))
    so_far = Window.partitionBy("product_code", "currency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moves.select("day", "product_code", "currency", F.sum("accounts").over(so_far).alias("accounts"),
                        F.sum("balance").over(so_far).cast("decimal(28,2)").alias("balance")).where("accounts > 0")
