"""Landing-zone metadata jobs over every table of a lake at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import normalized_names
from tidemark.operators import metadata as md
from tidemark.operators.increment import filter_increment, read_watermark
from tidemark.operators.keychange import mask_width as mask_width_op
from tidemark.operators.schema import dropped_columns
from tidemark.plans.catalog import ACCOUNT, PARTY, SOURCES, Lake
from tidemark.plans.keys import key_positions, log_columns_frame


def latest_dfm_per_table(spark: SparkSession, root: str) -> DataFrame:
    """For every landed table, the metadata file describing its newest changes."""
    return md.latest_metadata_file(Lake(spark, root).manifest)


def flatten_dfm_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every landed metadata document as one row per source column."""
    return md.flatten_column_metadata(Lake(spark, root).docs)


def source_schema_history(spark: SparkSession, root: str) -> DataFrame:
    """When each table's source columns appeared, vanished, moved or changed key
    position; a moved ordinal changes what the change masks mean."""
    return md.column_history(Lake(spark, root).docs)


def current_column_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Each table's current columns, from its newest metadata document."""
    lake = Lake(spark, root)
    return md.current_column_metadata(lake.manifest, lake.docs)


def align_column_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """Each change log's columns matched with its current metadata."""
    lake = Lake(spark, root)
    current = md.current_column_metadata(lake.manifest, lake.docs)
    return md.align_column_ordinals(log_columns_frame(lake), current, lake.params)


def key_bit_positions(spark: SparkSession, root: str) -> DataFrame:
    """Per table, the mask bits that flag a key change in the fixed layout."""
    return key_positions(Lake(spark, root))


def _widths(lake: Lake) -> DataFrame:
    out = None
    for src in SOURCES:
        spec = src.spec()
        target = lake.target(src)
        inc = filter_increment(lake.log(src), read_watermark(target, spec), spec)
        one = mask_width_op(inc, spec).select(F.lit(src.table_id).alias("table_id"), "max_mask", "width")
        out = one if out is None else out.unionByName(one)
    return out


def mask_width(spark: SparkSession, root: str) -> DataFrame:
    """Per table, the greatest change mask of the increment and its bit width."""
    return _widths(Lake(spark, root))


def key_bit_positions_batch_relative(spark: SparkSession, root: str) -> DataFrame:
    """Per table, the key bits relative to the widest mask of the increment."""
    lake = Lake(spark, root)
    return md.batch_relative_bits(key_positions(lake), _widths(lake))


def validate_refresh_params(spark: SparkSession, root: str) -> DataFrame:
    """The refresh control list checked against the landed metadata."""
    lake = Lake(spark, root)
    current = md.current_column_metadata(lake.manifest, lake.docs)
    return md.validate_refresh_params(lake.params, current)


def metadata_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed table, where its column metadata comes from, if anywhere."""
    lake = Lake(spark, root)
    return md.metadata_coverage_report(lake.manifest, lake.docs)


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    """The normalized name of every column of both change logs.

    Built from the log schemas only. Fails, returning nothing, when two
    columns of one log would get the same name.
    """
    lake = Lake(spark, root)
    rows = []
    for src in (ACCOUNT, PARTY):
        cols = lake.log(src).columns
        for pos, (name, norm) in enumerate(zip(cols, normalized_names(cols)), start=1):
            rows.append((src.log, pos, name, norm))
    return spark.createDataFrame(
        rows, "table_name string, position int, source_name string, normalized_name string")


def detect_dropped_columns(spark: SparkSession, root: str) -> DataFrame:
    """Target columns the source no longer sends, compared by normalized name."""
    lake = Lake(spark, root)
    rows = []
    for src in (ACCOUNT, PARTY):
        spec = src.spec()
        for c in dropped_columns(lake.target(src).columns, lake.log(src).columns, spec):
            rows.append((src.target, c))
    return spark.createDataFrame(rows, "table_name string, column_name string")


