"""Landing-zone listings, metadata documents and the refresh control list."""

from __future__ import annotations

import json

from tidemark.operators import metadata as md


def _manifest(spark, rows):
    return spark.createDataFrame(rows, "table_id string, kind string, partition string, file_name string")


def _choice(spark, rows):
    got = md.latest_metadata_file(_manifest(spark, rows)).collect()
    return {r["table_id"]: (r["kind"], r["partition"], r["file_name"]) for r in got}


def test_last_partition_metadata(spark):
    rows = [("t", "change", "20240101", "a.dfm"), ("t", "change", "20240101", "a.json"),
            ("t", "change", "20240102", "a.dfm"), ("t", "change", "20240102", "a.json"),
            ("t", "full", None, "LOAD1.dfm")]
    assert _choice(spark, rows) == {"t": ("change", "20240102", "a.dfm")}


def test_falls_back_to_full_load_not_earlier_partition(spark):
    rows = [("t", "change", "20240101", "a.dfm"), ("t", "change", "20240102", "b.json"),
            ("t", "full", None, "LOAD1.dfm"), ("t", "full", None, "LOAD2.dfm")]
    assert _choice(spark, rows) == {"t": ("full", None, "LOAD2.dfm")}


def test_partition_with_only_metadata(spark):
    rows = [("t", "change", "20240101", "x.json"), ("t", "change", "20240102", "a.dfm")]
    assert _choice(spark, rows) == {"t": ("change", "20240102", "a.dfm")}


def test_no_metadata_anywhere(spark):
    rows = [("t", "change", "20240101", "a.dfm"), ("t", "change", "20240102", "a.json"),
            ("t", "full", None, "LOAD1.csv.gz"), ("u", "change", "20240101", "A.DFM")]
    assert _choice(spark, rows) == {"t": (None, None, None), "u": (None, None, None)}


def _docs(spark, docs):
    return spark.createDataFrame(
        [(f"/p/{i}", tid, kind, part, name, doc) for i, (tid, kind, part, name, doc) in enumerate(docs)],
        "file_path string, table_id string, kind string, partition string, file_name string, doc string")


def _doc(cols):
    return json.dumps({"dataInfo": {"columns": cols}}, indent=2)


def test_flatten_skips_bad_documents(spark):
    docs = _docs(spark, [
        ("t", "full", None, "a.dfm", _doc([{"name": "ID", "ordinal": 1, "primaryKeyPos": 1},
                                          {"name": "Razão Social", "ordinal": 2, "primaryKeyPos": 0},
                                          {"ordinal": 3, "primaryKeyPos": 0}])),
        ("t", "full", None, "b.dfm", "{not json"),
        ("t", "full", None, "c.dfm", json.dumps({"other": 1})),
    ])
    got = sorted((r["col_name"], r["ordinal"], r["primary_key_pos"])
                 for r in md.flatten_column_metadata(docs).collect())
    assert got == [("id", 1, 1), ("razão social", 2, 0)]


def test_current_metadata_and_alignment(spark):
    manifest = _manifest(spark, [("t", "change", "20240102", "n.dfm"), ("t", "full", None, "f.dfm")])
    docs = _docs(spark, [
        ("t", "change", "20240102", "n.dfm", _doc([{"name": "ID", "ordinal": 1, "primaryKeyPos": 1},
                                                   {"name": "NAME", "ordinal": 2, "primaryKeyPos": 0},
                                                   {"name": "QTY", "ordinal": 3, "primaryKeyPos": 0}])),
        ("t", "full", None, "f.dfm", _doc([{"name": "ID", "ordinal": 1, "primaryKeyPos": 1}])),
    ])
    current = md.current_column_metadata(manifest, docs)
    assert sorted(r["col_name"] for r in current.collect()) == ["id", "name", "qty"]
    log_cols = spark.createDataFrame([("t", "ID"), ("t", "Name"), ("t", "header__change_seq")],
                                     "table_id string, col_name string")
    params = spark.createDataFrame([("t", " ID , ,")], "table_id string, keys string")
    aligned = md.align_column_ordinals(log_cols, current, params)
    got = sorted((r["col_name"], r["ordinal"], r["is_key"], r["is_header"]) for r in aligned.collect())
    assert got == [("id", 1, True, False), ("name", 2, False, False)]
    pos = md.key_ordinals(aligned).first()
    assert list(pos["key_ordinals"]) == [1] and pos["max_ordinal"] == 2 and list(pos["key_bits"]) == [0]


def test_validate_params(spark):
    current = spark.createDataFrame([("t", "id", 1, 1), ("t", "name", 2, 0)],
                                    "table_id string, col_name string, ordinal bigint, primary_key_pos bigint")
    params = spark.createDataFrame(
        [("t", "ID"), ("u", "id"), ("v", " , "), ("t2", "x")], "table_id string, keys string")
    params = params.unionByName(spark.createDataFrame([("w", "ID, Nope")], "table_id string, keys string"))
    current = current.unionByName(spark.createDataFrame([("w", "id", 1, 1)], current.schema))
    got = {r["table_id"]: (list(r["key_list"]), list(r["unknown_keys"]), r["status"])
           for r in md.validate_refresh_params(params, current).collect()}
    assert got == {
        "t": (["id"], [], "ok"),
        "u": (["id"], ["id"], "no_metadata"),
        "v": ([], [], "no_keys"),
        "t2": (["x"], ["x"], "no_metadata"),
        "w": (["id", "nope"], ["nope"], "unknown_key"),
    }


def test_column_history_compares_neighbouring_documents(spark):
    def col(name, ordinal, key=0):
        return {"name": name, "ordinal": ordinal, "primaryKeyPos": key}

    docs = _docs(spark, [
        ("t", "change", "20240102", "b.dfm", _doc([col("ID", 1, 1), col("name", 3), col("Extra", 2), col("gone", None)])),
        ("t", "change", "20240101", "z.dfm", "{not json"),
        ("t", "full", None, "a.dfm", _doc([col("id", 1, 1), col("Name", 2), col("gone", None)])),
        ("t", "change", "20240103", "a.dfm", _doc([col("id", 1, 2), col("NAME", 3), col("extra", 5), col("extra", 2, None), col("extra", 2)])),
        ("t", "change", "20240104", "a.dfm", _doc([col("id", 1, 2), col("name", 3), col("extra", 2), col("gone", None)])),
        ("u", "full", None, "a.dfm", _doc([col("only", 1)])),
    ])
    got = sorted(tuple(r)[1:] for r in md.column_history(docs).collect())
    assert got == sorted([
        ("/p/0", "20240102", "name", "changed", 2, 3, 0, 0), ("/p/0", "20240102", "extra", "added", None, 2, None, 0),
        ("/p/3", "20240103", "id", "changed", 1, 1, 1, 2), ("/p/3", "20240103", "gone", "removed", None, None, 0, None),
        ("/p/4", "20240104", "gone", "added", None, None, None, 0)])
    assert md.column_history(docs.limit(0)).count() == 0
