"""The party refresh: typed keys, wide masks, dropped and added columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans import parties
from tidemark.plans.catalog import PARTY, Lake


def test_party_refresh_follows_schema_drift(spark, sf01):
    lake = Lake(spark, sf01)
    out = parties.refresh_party_ods(spark, sf01)
    target = lake.target(PARTY)
    assert out.columns[: len(target.columns)] == target.columns
    assert out.columns[len(target.columns):] == ["segment"]
    assert out.where(F.col("fax_number").isNotNull()).count() == 0
    # One row per non-NULL key, as in a target that held one row per key.
    keyed = out.where(F.col("party_id").isNotNull())
    assert keyed.count() == keyed.select("party_id").distinct().count() + (
        target.where(F.col("party_id").isNotNull()).count()
        - target.where(F.col("party_id").isNotNull()).select("party_id").distinct().count())
    # Every key the log or the target holds is present, except old keys of key changes.
    log = lake.log(PARTY)
    moved = log.where(F.col("header__change_oper") == "B").select("party_id")
    keys = log.where(F.col("header__change_oper").isin("I", "U", "D")) \
        .select("party_id").union(target.select("party_id")).where(F.col("party_id").isNotNull()).distinct()
    assert keys.join(moved, "party_id", "left_anti").join(out, "party_id", "left_anti").count() == 0


def test_party_history_intervals(spark, sf001):
    out = parties.party_history_intervals(spark, sf001)
    assert out.columns == ["party_id", "header__change_seq", "header__change_oper",
                           "valid_from", "valid_to", "is_current"]
    rows = out.collect()
    current = {}
    for r in rows:
        assert (r["valid_to"] is None) == r["is_current"]
        if r["valid_to"] is not None and r["valid_from"] is not None:
            assert r["valid_to"] >= r["valid_from"]
        if r["is_current"]:
            current[r["party_id"]] = current.get(r["party_id"], 0) + 1
    # Exactly one current image per key.
    assert all(n == 1 for n in current.values())
    assert len(current) == out.select("party_id").distinct().count()
