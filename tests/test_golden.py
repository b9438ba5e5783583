"""The hand-worked refresh scenarios, under both key-bit layouts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.plans.refresh import KeyMetadata, RefreshPlan
from tidemark.spec import ChangeSpec, KeyLayout

from tests.builders import GOLDEN_EXPECTED, GOLDEN_LOG, golden_target, log_rows, t

META = KeyMetadata((1,), 3)


def _result(df):
    return sorted(
        ((r["id"], r["name"], r["header__change_oper"], r["data_entrada_silver_utc"])
         for r in df.collect()),
        key=lambda x: (x[0] is None, x[0] or 0, x[1]))


def _expected():
    return sorted(((i, n, op, t(s)) for i, n, op, s in GOLDEN_EXPECTED),
                  key=lambda x: (x[0] is None, x[0] or 0, x[1]))


@pytest.mark.parametrize("layout", [KeyLayout.FIXED, KeyLayout.BATCH_RELATIVE])
def test_golden_refresh(spark, layout):
    spec = ChangeSpec(keys=("id",), layout=layout)
    plan = RefreshPlan(golden_target(spark), log_rows(spark, GOLDEN_LOG), spec, t(70), META)
    assert plan.watermark == t(50)
    assert plan.key_bits == [0]
    assert _result(plan.result) == _expected()


def test_fused_merge_equals_three_merges(spark):
    spec = ChangeSpec(keys=("id",))
    plan = RefreshPlan(golden_target(spark), log_rows(spark, GOLDEN_LOG), spec, t(70), META)
    fused = sorted(map(tuple, plan.result.collect()), key=repr)
    stepwise = sorted(map(tuple, plan.after_insert.select(*plan.result.columns).collect()), key=repr)
    assert fused == stepwise


def test_before_images_and_purge(spark):
    spec = ChangeSpec(keys=("id",))
    plan = RefreshPlan(golden_target(spark), log_rows(spark, GOLDEN_LOG), spec, t(70), META)
    before = sorted(r["id"] for r in plan.before_images.collect())
    assert before == [4, 7, 8, 14, 70]
    purged_ids = sorted((r["id"], r["header__change_seq"]) for r in
                        plan.increment.subtract(plan.cleaned).collect())
    # The update of 4, the insert of 7 and the update image of 70 precede later key changes.
    assert purged_ids == [(4, "104"), (7, "108"), (70, "109")]


def test_empty_increment_keeps_target(spark):
    spec = ChangeSpec(keys=("id",))
    target = golden_target(spark)
    log = log_rows(spark, [(2, "z", "U", "02", 20, 500, 10)])
    plan = RefreshPlan(target, log, spec, t(70), META)
    assert plan.is_empty()
    assert sorted(map(repr, plan.result.collect())) == sorted(map(repr, target.collect()))


def test_seq_tie_break_option(spark):
    spec = ChangeSpec(keys=("id",), tie_break_on_seq=True)
    plan = RefreshPlan(golden_target(spark), log_rows(spark, GOLDEN_LOG), spec, t(70), META)
    six = plan.result.where(F.col("id") == 6).first()
    assert six["name"] == "e" and six["data_entrada_silver_utc"] == t(70)


def test_null_safe_keys_option(spark):
    spec = ChangeSpec(keys=("id",), null_safe_keys=True)
    plan = RefreshPlan(golden_target(spark), log_rows(spark, GOLDEN_LOG), spec, t(70), META)
    nulls = plan.result.where(F.col("id").isNull()).collect()
    assert [(r["name"], r["data_entrada_silver_utc"]) for r in nulls] == [("m", t(70))]


def test_bootstrap_without_target(spark):
    spec = ChangeSpec(keys=("id",))
    plan = RefreshPlan(None, log_rows(spark, GOLDEN_LOG), spec, t(70), META)
    got = {r["id"]: r["name"] for r in plan.result.collect()}
    assert 4 not in got and 7 not in got and 70 not in got
    assert got[700] == "f" and got[40] == "c" and got[8] == "g"
    assert plan.result.columns[-1] == "data_entrada_silver_utc"
