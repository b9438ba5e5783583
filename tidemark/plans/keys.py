"""Resolving which change-mask bits mean "a key column changed" for a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.metadata import (
    align_column_ordinals,
    current_column_metadata,
    key_ordinals,
)
from tidemark.plans.catalog import SOURCES, Lake, SourceTable
from tidemark.plans.refresh import KeyMetadata


def log_columns_frame(lake: Lake, sources=SOURCES) -> DataFrame:
    """``table_id``, ``col_name`` for every column of every source's change log
    (read from the log schemas; no data is scanned)."""
    rows = [(s.table_id, c) for s in sources for c in lake.log(s).columns]
    return lake.spark.createDataFrame(rows, "table_id string, col_name string")


def key_positions(lake: Lake, sources=SOURCES) -> DataFrame:
    """Per table: key ordinals (keys from the refresh control list), the
    greatest aligned ordinal and the fixed-layout key bits."""
    current = current_column_metadata(lake.manifest, lake.docs)
    aligned = align_column_ordinals(log_columns_frame(lake, sources), current, lake.params)
    return key_ordinals(aligned)


def key_metadata_from_params(lake: Lake, src: SourceTable) -> KeyMetadata:
    """Key ordinals of ``src`` with its keys taken from the refresh control list."""
    row = key_positions(lake, (src,)).where(F.col("table_id") == src.table_id).first()
    if row is None:
        return KeyMetadata((), None)
    return KeyMetadata(tuple(int(i) for i in row["key_ordinals"]), row["max_ordinal"])


def key_metadata_for_keys(lake: Lake, src: SourceTable, keys: tuple[str, ...],
                          log_columns: list[str]) -> KeyMetadata:
    """Key ordinals of the given key columns in the table's newest metadata.

    Raises when a key column is missing from the metadata, since its changes
    could then never be detected.
    """
    current = current_column_metadata(lake.manifest, lake.docs) \
        .where(F.col("table_id") == src.table_id).select("col_name", "ordinal")
    ordinals = {r["col_name"]: int(r["ordinal"]) for r in current.collect() if r["ordinal"] is not None}
    if not ordinals:
        raise ValueError(f"no column metadata found for {src.table_id}")
    missing = [k for k in keys if k.lower() not in ordinals]
    if missing:
        raise ValueError(f"key columns {missing} are not in the metadata of {src.table_id}")
    logged = {c.lower() for c in log_columns}
    aligned = [o for name, o in ordinals.items() if name in logged]
    return KeyMetadata(tuple(sorted(ordinals[k.lower()] for k in keys)),
                       max(aligned) if aligned else None)
