"""Physical plans of the refresh: native operators only, pushed-down
watermark, partial top-1 before the shuffle, no cartesian products."""

from __future__ import annotations

import contextlib
import io

from tidemark.plans.accounts import account_plan


def _plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_refresh_plan_shape(spark, sf001):
    plan = account_plan(spark, sf001)
    text = _plan_text(plan.result)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "GreaterThanOrEqual(data_entrada_raw_utc," in text
    assert "WindowGroupLimit" in text and "Partial" in text


def test_latest_change_limits_rows_before_the_shuffle(spark, sf001):
    text = _plan_text(account_plan(spark, sf001).latest)
    head, _, _ = text.partition("\n\n")
    assert head.index("Exchange") < head.rindex("WindowGroupLimit")


def test_hot_keys_are_split_when_the_purge_shuffles(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = _plan_text(account_plan(spark, sf001).latest)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    head, _, details = text.partition("\n\n")
    above_purge = head[:head.index("SortMergeJoin LeftAnti")]
    assert above_purge.count("WindowGroupLimit") == 2
    assert above_purge.index("WindowGroupLimit") < above_purge.index("Exchange") < above_purge.rindex("WindowGroupLimit")
    purges = [step for step in details.split("\n\n") if "Join type: LeftAnti" in step]
    assert purges and all("__part" in step for step in purges)
