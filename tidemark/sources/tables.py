"""Reading change logs and lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_change_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a whole change log with schema merging, so files written before a
    column was added at the source read as NULL in that column."""
    return spark.read.format(fmt).option("mergeSchema", "true").load(path)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A table stored as ``<root>/<name>.<fmt>`` (a file or a folder of files)."""
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}")
