"""Approximate monitoring jobs against exact brute-force answers, and the
bucketed history intervals against a plain per-key ordering."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.operators.history import validity_intervals
from tidemark.plans import reports
from tidemark.plans.catalog import ACCOUNT, PARTY, Lake
from tidemark.spec import ChangeSpec

from tests.builders import log_rows


def _exact_quantile(values, p):
    values = sorted(values)
    return values[max(1, math.ceil(p * len(values))) - 1]


def test_arrival_lag_quantiles_within_five_percent(spark, sf01):
    lake = Lake(spark, sf01)
    got = {(r["table_name"], r["header__change_oper"]): r for r in reports.arrival_lag_quantiles(spark, sf01).collect()}
    for src in (ACCOUNT, PARTY):
        lags = defaultdict(list)
        for r in lake.log(src).where(F.col("header__timestamp").isNotNull()).select(
                "header__change_oper", "header__timestamp", "data_entrada_raw_utc").collect():
            lags[r[0]].append((r[2] - r[1]).total_seconds())
        for op, values in lags.items():
            row = got[(src.log, op)]
            assert row["rows"] == len(values)
            for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                exact = _exact_quantile(values, p)
                assert abs(row[name] - exact) <= 0.05 * abs(exact) + 1e-9, (src.log, op, name)


def test_approx_distinct_keys_within_two_percent(spark, sf01):
    lake = Lake(spark, sf01)
    got = {r["table_name"]: r for r in reports.approx_distinct_changed_keys(spark, sf01).collect()}
    for src in (ACCOUNT, PARTY):
        w = lake.target(src).agg(F.max("data_entrada_silver_utc")).first()[0]
        inc = lake.log(src).where(F.col("data_entrada_raw_utc") >= F.lit(w))
        keys = [F.col(k) for k in src.keys]
        cond = None
        for k in keys:
            cond = k.isNotNull() if cond is None else cond & k.isNotNull()
        exact = inc.where(cond).select(*keys).distinct().count()
        assert got[src.log]["increment_rows"] == inc.count()
        assert abs(got[src.log]["distinct_keys"] - exact) <= 0.02 * exact


def _intervals_by_sorting(rows):
    per_key = defaultdict(list)
    for r in rows:
        eff = r["header__timestamp"] or r["data_carga_utc"]
        per_key[r["id"]].append((eff, int(r["header__change_seq"]), r["name"]))
    out = []
    for key, items in per_key.items():
        items.sort()
        for i, (eff, seq, name) in enumerate(items):
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            out.append((key, seq, name, eff, nxt))
    return sorted(out, key=repr)


def test_bucketed_intervals_match_plain_ordering(spark):
    # One hot key with changes spread over many hours, plus quiet keys.
    rows = [(1, f"h{i}", "U", "02", 37 * i, 100 + i, 10_000) for i in range(60)]
    rows += [(2, "a", "I", "07", 5, 1, 10_000), (2, "b", "U", "02", 500, 2, 10_000),
             (3, "c", "I", "07", None, 3, 10_000, 45)]
    df = log_rows(spark, rows)
    spec = ChangeSpec(keys=("id",))
    for bucket in ("minute", "hour", "day"):
        got = validity_intervals(df, spec, bucket=bucket).collect()
        mine = sorted(((r["id"], int(r["header__change_seq"]), r["name"], r["valid_from"], r["valid_to"])
                       for r in got), key=repr)
        assert mine == _intervals_by_sorting(df.collect()), bucket
        assert all(r["is_current"] == (r["valid_to"] is None) for r in got)


def test_top_changed_keys_is_a_ranking(spark, sf01):
    top = reports.top_changed_keys(spark, sf01).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert top[0]["branch_id"] == 1 and top[0]["account_no"] == 9999000001
    assert all(a["changes"] >= b["changes"] for a, b in zip(top, top[1:]))
