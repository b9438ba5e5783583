"""Listing a landing zone and reading its metadata documents from files."""

from __future__ import annotations

import json
import os
import tempfile

from tidemark.operators.metadata import current_column_metadata
from tidemark.sources.metadata_files import read_landing_manifest, read_metadata_documents


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_manifest_and_documents(spark):
    root = tempfile.mkdtemp(prefix="tidemark-landing-")
    doc_old = json.dumps({"dataInfo": {"columns": [{"name": "ID", "ordinal": 1, "primaryKeyPos": 1}]}}, indent=2)
    doc_new = json.dumps({"dataInfo": {"columns": [{"name": "ID", "ordinal": 1, "primaryKeyPos": 1},
                                                   {"name": "QTY", "ordinal": 2, "primaryKeyPos": 0}]}}, indent=2)
    base = os.path.join(root, "shop", "salesdb")
    _write(os.path.join(base, "dbo.orders", "LOAD00000001.dfm"), doc_old)
    _write(os.path.join(base, "dbo.orders", "LOAD00000001.csv.gz"), "x")
    _write(os.path.join(base, "dbo.orders__ct", "20240101", "20240101-1.dfm"), doc_old)
    _write(os.path.join(base, "dbo.orders__ct", "20240102", "20240102-1.dfm"), doc_new)
    _write(os.path.join(base, "dbo.orders__ct", "20240102", "20240102-1.csv.gz"), "y")
    _write(os.path.join(base, "dbo.items__ct", "20240105", "20240105-1.csv.gz"), "z")

    manifest = read_landing_manifest(spark, root)
    got = sorted((r["table_id"], r["kind"], r["partition"], r["file_name"]) for r in manifest.collect())
    assert got == [
        ("shop.salesdb.dbo.items", "change", "20240105", "20240105-1.csv.gz"),
        ("shop.salesdb.dbo.orders", "change", "20240101", "20240101-1.dfm"),
        ("shop.salesdb.dbo.orders", "change", "20240102", "20240102-1.csv.gz"),
        ("shop.salesdb.dbo.orders", "change", "20240102", "20240102-1.dfm"),
        ("shop.salesdb.dbo.orders", "full", None, "LOAD00000001.csv.gz"),
        ("shop.salesdb.dbo.orders", "full", None, "LOAD00000001.dfm"),
    ]
    assert all(r["size_bytes"] > 0 and r["modified_at"] is not None for r in manifest.collect())

    docs = read_metadata_documents(spark, manifest, root)
    assert docs.count() == 3
    current = current_column_metadata(manifest, docs)
    assert sorted((r["table_id"], r["col_name"], r["ordinal"]) for r in current.collect()) == [
        ("shop.salesdb.dbo.orders", "id", 1), ("shop.salesdb.dbo.orders", "qty", 2)]
