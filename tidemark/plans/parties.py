"""Party refresh: the same job on the CRM party table.

Its change log exercises what the account log does not: a key taken from the
refresh control list as typed (``PARTY_ID``), masks wider than 64 bits, a
column the source dropped (kept in the target and set to NULL) and one it
added (appended to the target).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import validity_intervals
from tidemark.plans.catalog import DEFAULT_RUN_TS, PARTY, Lake
from tidemark.plans.job import run_refresh
from tidemark.plans.keys import key_metadata_for_keys
from tidemark.plans.refresh import RefreshPlan
from tidemark.sources.versioned import VersionedTable, new_work_dir
from tidemark.spec import ChangeSpec, parse_key_list


def party_spec(lake: Lake) -> ChangeSpec:
    """The party keys as the refresh control list types them."""
    row = lake.params.where(F.col("table_id") == PARTY.table_id).select("keys").first()
    keys = parse_key_list(row["keys"]) if row else []
    return ChangeSpec(keys=tuple(keys) or PARTY.keys)


def refresh_party_ods(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Refresh the party table once and return the published state."""
    lake = Lake(spark, root)
    spec = party_spec(lake)
    log = lake.log(PARTY)
    meta = key_metadata_for_keys(lake, PARTY, spec.keys, log.columns)
    table = VersionedTable(spark, new_work_dir(spark, "party_ods"))
    table.adopt(lake.path(PARTY.target), new=True)
    return run_refresh(table, log, spec, run_ts, meta).state


def party_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every party image from the purged whole log: when
    each image became current and when the next one replaced it."""
    lake = Lake(spark, root)
    spec = party_spec(lake)
    log = lake.log(PARTY)
    meta = key_metadata_for_keys(lake, PARTY, spec.keys, log.columns)
    plan = RefreshPlan(None, log, spec, dt.datetime(1970, 1, 1), meta, watermark=None)
    rows = plan.cleaned.where(F.col(spec.oper).isin(list(spec.apply_ops))).distinct()
    return validity_intervals(rows, spec).select(
        *spec.keys, spec.seq, spec.oper, "valid_from", "valid_to", "is_current")
