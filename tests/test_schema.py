"""Column-name normalization and schema drift."""

from __future__ import annotations

import pytest

from tidemark.functions.names import normalize_name, normalized_names
from tidemark.operators.schema import (
    dropped_columns,
    evolve_schema,
    normalize_column_names,
    soft_drop_columns,
)
from tidemark.spec import ChangeSpec

SPEC = ChangeSpec(keys=("id",))


@pytest.mark.parametrize("raw,norm", [
    ("Razão Social", "razao_social"), (" Unit Price ", "unit_price"), ("ID", "id"),
    ("éxito", "exito"), ("a-b.c", "a_b_c"), ("flag_01", "flag_01"),
])
def test_normalize(raw, norm):
    assert normalize_name(raw) == norm
    assert normalize_name(norm) == norm


def test_collision_refused():
    with pytest.raises(ValueError):
        normalized_names(["Unit Price", "unit_price"])


def test_drift_cases(spark):
    assert dropped_columns(["id", "name"], ["id", "name", "qty"], SPEC) == []
    assert dropped_columns(["id", "name", "qty"], ["id", "name"], SPEC) == ["qty"]
    assert dropped_columns(["id", "name"], ["ID", "Name"], SPEC) == []
    assert dropped_columns(["id", "unit_price"], ["id", "Unit Price"], SPEC) == []
    assert dropped_columns(["id", "data_entrada_silver_utc"], ["id"], SPEC) == []


def test_added_and_soft_dropped(spark):
    target = spark.createDataFrame([(1, "a", 5)], "id bigint, name string, qty int")
    log = spark.createDataFrame([(2, "b", "x")], "ID bigint, Name string, `Extra Col` string")
    log = normalize_column_names(log)
    assert log.columns == ["id", "name", "extra_col"]
    evolved = evolve_schema(target, log)
    assert evolved.columns == ["id", "name", "qty", "extra_col"]
    assert evolved.first()["extra_col"] is None
    dropped = soft_drop_columns(evolved, ["qty"], SPEC)
    assert dropped.first()["qty"] is None and dict(dropped.dtypes)["qty"] == "int"
    with pytest.raises(ValueError):
        soft_drop_columns(evolved, ["id"], SPEC)


def test_quarantine_splits_rows(spark):
    import tempfile

    from tidemark.operators.audit import quarantine_changes
    from tests.builders import log_rows

    # Made-up rows: a bad operation code, a bad sequence, an update without a mask.
    df = log_rows(spark, [(1, "a", "U", "02", 5, 1, 10), (2, "b", "X", "02", 5, 2, 10),
                          (3, "c", "I", "07", 5, "12a", 10), (4, "d", "U", "", 5, 4, 10),
                          (None, "e", "I", "07", 5, 5, 10)])
    path = tempfile.mkdtemp(prefix="tidemark-quarantine-") + "/q"
    valid = quarantine_changes(df, ChangeSpec(keys=("id",)), path)
    assert [r["id"] for r in valid.collect()] == [1]
    got = sorted(((r["id"], r["reason"]) for r in spark.read.parquet(path).collect()), key=repr)
    want = [(None, "null_key"), (2, "bad_oper"), (3, "bad_seq"), (4, "bad_mask")]
    assert got == sorted(want, key=repr)
