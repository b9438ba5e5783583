"""Refreshing tables by their catalog name, stored in buckets by key."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile
import uuid

import pytest
from tidemark.plans.refresh import KeyMetadata, RefreshPlan
from tidemark.sources.named import NamedTable
from tidemark.spec import ChangeSpec

from tests.builders import GOLDEN_LOG, golden_target, log_rows, t

SPEC, META = ChangeSpec(keys=("id",)), KeyMetadata((1,), 3)


@pytest.fixture
def database(spark):
    name = f"named_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='tidemark-db-')}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_only_changes_are_shuffled_into_a_table_stored_by_key(spark, database):
    table = NamedTable(spark, f"{database}.orders", SPEC.keys)
    table.publish(golden_target(spark))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = RefreshPlan(table.read(), log_rows(spark, GOLDEN_LOG), SPEC, t(70), META)
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            plan.result.explain("formatted")
        table.publish(plan.result)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    tree = text.getvalue().partition("\n\n")[0].splitlines()
    scan = next(i for i, line in enumerate(tree) if f"{database}.orders" in line)
    joined = next(i for i in range(scan, -1, -1) if "Join LeftAnti" in tree[i])
    assert "FullOuter" in text.getvalue() and not any("Exchange" in line for line in tree[:scan])
    assert joined < scan
    # Each bucket was written by one task.
    assert len(spark.table(table.name).inputFiles()) <= table.n_buckets
