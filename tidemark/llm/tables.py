"""Intermediate results kept as Parquet in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.sources.versioned import new_work_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage: later readers survive lost executors without
    recomputing, and several readers share one computation.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
