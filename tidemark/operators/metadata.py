"""Landing-zone column metadata: which document describes a table's newest
changes, what columns it lists, and which change-mask bits mean "key changed".

Every operator works on all tables of a lake at once (rows carry a
``table_id``), so one small Spark job prepares metadata for every refresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METADATA_SUFFIX = ".dfm"
HEADER_PREFIX = "header__"

# Shape of a column-metadata document; only the fields the refresh needs.
METADATA_DOC_SCHEMA = (
    "struct<dataInfo: struct<columns: array<struct<"
    "name: string, ordinal: bigint, primaryKeyPos: bigint>>>>"
)


def parse_key_list(keys: Column) -> Column:
    """A typed key list (``"BRANCH_ID, account_no"``) as a trimmed, lower-cased
    array in written order, empty parts dropped."""
    return F.filter(
        F.transform(F.split(F.coalesce(keys, F.lit("")), ","), lambda x: F.lower(F.trim(x))),
        lambda x: x != "",
    )


def _metadata_choice_parts(manifest: DataFrame) -> DataFrame:
    is_dfm = F.col("file_name").endswith(METADATA_SUFFIX)
    is_change = (F.col("kind") == "change") & F.col("partition").isNotNull()
    return manifest.groupBy("table_id").agg(
        F.max(F.when(is_change, F.col("partition"))).alias("last_partition"),
        F.max(F.when(is_change & is_dfm, F.struct("partition", "file_name"))).alias("__chg"),
        F.max(F.when((F.col("kind") == "full") & is_dfm, F.col("file_name"))).alias("__full"),
    )


def latest_metadata_file(manifest: DataFrame) -> DataFrame:
    """Per table: the metadata file describing its newest changes.

    With ``P`` the greatest change partition, take the greatest ``.dfm`` name
    in ``P``; if ``P`` has none, the greatest ``.dfm`` of the full load;
    metadata of earlier partitions is never used. With neither, NULLs. One
    aggregation over the listing, combined map-side.
    """
    parts = _metadata_choice_parts(manifest)
    use_change = F.coalesce(F.col("__chg.partition") == F.col("last_partition"), F.lit(False))
    use_full = ~use_change & F.col("__full").isNotNull()
    return parts.select(
        "table_id",
        F.when(use_change, F.lit("change")).when(use_full, F.lit("full")).alias("kind"),
        F.when(use_change, F.col("__chg.partition")).alias("partition"),
        F.when(use_change, F.col("__chg.file_name"))
        .when(use_full, F.col("__full")).alias("file_name"),
    )


def flatten_column_metadata(docs: DataFrame) -> DataFrame:
    """One row per column listed in each document's ``dataInfo.columns``.

    ``docs`` has ``file_path``, ``table_id`` and ``doc`` (the JSON text).
    Names are lower-cased and otherwise kept. Unparseable documents, documents
    without the array, and elements without a name give no row.
    """
    parsed = docs.select(
        "file_path", "table_id",
        F.from_json(F.col("doc"), METADATA_DOC_SCHEMA).alias("__d"),
    )
    cols = parsed.select("file_path", "table_id", F.inline(F.col("__d.dataInfo.columns")))
    return cols.where(F.col("name").isNotNull()).select(
        "file_path", "table_id",
        F.lower(F.col("name")).alias("col_name"),
        F.col("ordinal").cast("bigint").alias("ordinal"),
        F.col("primaryKeyPos").cast("bigint").alias("primary_key_pos"),
    )


def chosen_documents(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """The metadata document of each table's chosen file (tables without one drop out)."""
    choice = latest_metadata_file(manifest).where(F.col("file_name").isNotNull()).alias("c")
    d = docs.alias("d")
    cond = (
        (F.col("c.table_id") == F.col("d.table_id"))
        & (F.col("c.kind") == F.col("d.kind"))
        & F.col("c.partition").eqNullSafe(F.col("d.partition"))
        & (F.col("c.file_name") == F.col("d.file_name"))
    )
    return d.join(choice, cond, "left_semi")


def current_column_metadata(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Each table's current columns, ordinals and key positions from its newest document."""
    flat = flatten_column_metadata(chosen_documents(manifest, docs))
    return flat.select("table_id", "col_name", "ordinal", "primary_key_pos")


def align_column_ordinals(log_columns: DataFrame, current: DataFrame, params: DataFrame) -> DataFrame:
    """Match each log's columns with its current metadata.

    ``log_columns`` has ``table_id`` and ``col_name`` (names as landed). Names
    are compared in lower case; names on only one side drop out. ``is_key``
    says the column is in the table's typed key list, ``is_header`` that it is
    a replication header column.
    """
    lc = log_columns.select("table_id", F.lower(F.col("col_name")).alias("col_name")).alias("lc")
    cm = current.alias("cm")
    keys = params.select("table_id", parse_key_list(F.col("keys")).alias("key_list")).alias("p")
    aligned = lc.join(cm, ["table_id", "col_name"], "inner")
    return aligned.join(keys, "table_id", "left").select(
        "table_id", "col_name", "ordinal",
        F.coalesce(F.array_contains(F.col("key_list"), F.col("col_name")), F.lit(False)).alias("is_key"),
        F.col("col_name").startswith(HEADER_PREFIX).alias("is_header"),
    )


def key_ordinals(aligned: DataFrame) -> DataFrame:
    """Per table: the key ordinals ascending, the greatest aligned ordinal, and
    the fixed-layout key bits (ordinal minus one)."""
    g = aligned.groupBy("table_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("is_key"), F.col("ordinal")))).alias("key_ordinals"),
        F.max("ordinal").alias("max_ordinal"),
    )
    return g.select(
        "table_id", "key_ordinals", "max_ordinal",
        F.transform("key_ordinals", lambda i: (i - 1).cast("int")).alias("key_bits"),
    )


def batch_relative_bits(key_positions: DataFrame, widths: DataFrame) -> DataFrame:
    """Key bits relative to the widest mask: ``m = min(M, N)``; ordinal ``i < m``
    gives bit ``(i - 1) + (N - m)``. No width, no bits."""
    j = key_positions.join(widths.select("table_id", "width"), "table_id", "left")
    # least() skips NULLs, so a missing width must give a missing m explicitly.
    m = F.when(F.col("width").isNotNull(), F.least(F.col("max_ordinal"), F.col("width").cast("bigint")))
    j = j.withColumn("m", m)
    bits = F.transform(
        F.filter("key_ordinals", lambda i: i < F.col("m")),
        lambda i: ((i - 1) + (F.col("width") - F.col("m"))).cast("int"),
    )
    return j.select(
        "table_id", F.col("width").cast("int").alias("width"), F.col("m").cast("bigint").alias("m"),
        F.coalesce(bits, F.array().cast("array<int>")).alias("key_bits"),
    )


def validate_refresh_params(params: DataFrame, current: DataFrame) -> DataFrame:
    """Parse every table's key list and flag tables without keys, without
    metadata, or with keys the metadata lacks. Inactive tables are checked too."""
    cols = current.groupBy("table_id").agg(F.collect_set("col_name").alias("__cols"))
    p = params.select("table_id", parse_key_list(F.col("keys")).alias("key_list"))
    j = p.join(cols, "table_id", "left")
    known = F.coalesce(F.col("__cols"), F.array().cast("array<string>"))
    unknown = F.filter("key_list", lambda k: ~F.array_contains(known, k))
    return j.select(
        "table_id", "key_list", unknown.alias("unknown_keys"),
        F.when(F.size("key_list") == 0, F.lit("no_keys"))
        .when(F.col("__cols").isNull(), F.lit("no_metadata"))
        .when(F.size(unknown) > 0, F.lit("unknown_key"))
        .otherwise(F.lit("ok")).alias("status"),
    )


def metadata_coverage_report(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Per landed table: its last change partition, whether that partition and
    the full load hold metadata, where the chosen metadata comes from, and
    whether a document for the chosen file was landed."""
    is_dfm = F.col("file_name").endswith(METADATA_SUFFIX)
    last = manifest.groupBy("table_id").agg(
        F.max(F.when(F.col("kind") == "change", F.col("partition"))).alias("last_partition"),
        F.max(F.when(F.col("kind") == "full", is_dfm)).alias("__full_dfm"),
    )
    in_last = (
        manifest.alias("m").join(last.alias("l"), "table_id")
        .where((F.col("m.kind") == "change") & (F.col("m.partition") == F.col("l.last_partition")))
        .groupBy("table_id").agg(F.max(is_dfm).alias("dfm_in_last"))
    )
    choice = latest_metadata_file(manifest).alias("c")
    d = docs.select("table_id", "kind", "partition", "file_name").distinct() \
        .withColumn("__has", F.lit(True)).alias("d")
    cond = (
        (F.col("c.table_id") == F.col("d.table_id")) & (F.col("c.kind") == F.col("d.kind"))
        & F.col("c.partition").eqNullSafe(F.col("d.partition"))
        & (F.col("c.file_name") == F.col("d.file_name"))
    )
    with_doc = choice.join(d, cond, "left").select(
        F.col("c.table_id").alias("table_id"),
        F.coalesce(F.col("c.kind"), F.lit("none")).alias("source"),
        F.coalesce(F.col("d.__has"), F.lit(False)).alias("has_document"),
    )
    return (
        last.join(in_last, "table_id", "left").join(with_doc, "table_id", "left")
        .select(
            "table_id", "last_partition",
            F.coalesce(F.col("dfm_in_last"), F.lit(False)).alias("dfm_in_last"),
            F.coalesce(F.col("__full_dfm"), F.lit(False)).alias("full_dfm"),
            "source", "has_document",
        )
    )


def column_history(docs: DataFrame) -> DataFrame:
    """How each table's source columns changed from one metadata document to the next.

    A table's documents are taken in the order full load before changes,
    partition, file name, path; those without columns are left out. One row per
    column that the later document adds, no longer has (``removed``) or lists
    with another ordinal or key position (``changed``, NULL equal to NULL). A
    name that a document lists twice counts with its smallest ordinal, then
    smallest key position.

    Each column's entries are compared along one window per column, so a
    document is never joined with its predecessor.
    """
    place = F.struct(F.coalesce("ordinal", F.lit(2**63 - 1)).alias("o"), F.coalesce("primary_key_pos", F.lit(2**63 - 1)).alias("k"),
                     "ordinal", "primary_key_pos")
    listed = flatten_column_metadata(docs).groupBy("table_id", "file_path", "col_name").agg(F.min(place).alias("at")).select(
        "table_id", "file_path", "col_name", "at.ordinal", "at.primary_key_pos")
    in_order = Window.partitionBy("table_id").orderBy(F.col("kind") != "full", F.asc_nulls_first("partition"), "file_name", "file_path")
    numbered = docs.join(listed.select("file_path").distinct(), "file_path", "left_semi").select(
        "table_id", "file_path", "partition", F.row_number().over(in_order).alias("n"), F.lead("file_path").over(in_order).alias("next_path"),
        F.lead("partition").over(in_order).alias("next_partition"))

    along = Window.partitionBy("table_id", "col_name").orderBy("n")
    here, before = F.struct("ordinal", "primary_key_pos"), F.lag(F.struct("n", "ordinal", "primary_key_pos")).over(along)
    rows = listed.join(numbered, ["table_id", "file_path"]).withColumns(
        {"here": here, "before": before, "next": F.lead("n").over(along)})
    follows = F.coalesce(F.col("before.n") == F.col("n") - 1, F.lit(False))
    same = F.col("before.ordinal").eqNullSafe(F.col("ordinal")) & F.col("before.primary_key_pos").eqNullSafe(F.col("primary_key_pos"))

    def change(name: str, path: str, partition: str, old: Column, new: Column) -> Column:
        return F.struct(F.col(path).alias("file_path"), F.col(partition).alias("partition"), F.lit(name).alias("change"),
                        old["ordinal"].alias("old_ordinal"), new["ordinal"].alias("new_ordinal"),
                        old["primary_key_pos"].alias("old_key_pos"), new["primary_key_pos"].alias("new_key_pos"))

    none = F.lit(None).cast("struct<ordinal: bigint, primary_key_pos: bigint>")
    arrived = F.when(follows & ~same, change("changed", "file_path", "partition", F.col("before"), F.col("here"))).when(
        ~follows & (F.col("n") > 1), change("added", "file_path", "partition", none, F.col("here")))
    left = F.when(F.col("next_path").isNotNull() & ~F.coalesce(F.col("next") == F.col("n") + 1, F.lit(False)),
                  change("removed", "next_path", "next_partition", F.col("here"), none))
    return rows.select("table_id", "col_name", F.inline(F.array_compact(F.array(arrived, left)))).select(
        "table_id", "file_path", "partition", "col_name", "change", "old_ordinal", "new_ordinal", "old_key_pos", "new_key_pos")
