"""Withdrawing a load gives what the log says without it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.increment import read_watermark
from tidemark.plans.accounts import FAULTY_LOAD, withdraw_faulty_load
from tidemark.plans.catalog import ACCOUNT, Lake
from tidemark.plans.keys import key_metadata_for_keys
from tidemark.plans.refresh import RefreshPlan


@pytest.mark.parametrize("day", [FAULTY_LOAD, dt.date(2026, 3, 16), dt.date(2030, 1, 1)])
def test_equals_a_first_load_without_the_faulty_rows(spark, sf01, day):
    lake, spec = Lake(spark, sf01), ACCOUNT.spec()
    log, target = lake.log(ACCOUNT), lake.target(ACCOUNT)
    watermark = read_watermark(target, spec)
    meta = key_metadata_for_keys(lake, ACCOUNT, spec.keys, log.columns)
    others = log.where(F.to_date(spec.load_ts) != F.lit(day))
    replayed = {(r["branch_id"], r["account_no"]): r for r in RefreshPlan(
        None, others, spec, watermark, meta, watermark=None, read_before=watermark).result.select(target.columns).collect()}
    touched = {tuple(r) for r in log.where(F.to_date(spec.load_ts) == F.lit(day)).select(*spec.keys).collect()}
    expected = [r for r in target.collect() if (r["branch_id"], r["account_no"]) not in touched]
    expected += [replayed[k] for k in touched if k in replayed]
    found = withdraw_faulty_load(spark, sf01, day)
    assert found.columns == target.columns and bool(touched) == (day.year == 2026)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected))
