"""Landing-zone listings and column-metadata documents read from files.

The landing zone keeps a table's full load under
``<root>/<produto>/<banco>/<owner>.<table>/`` and its changes under
``<owner>.<table>__ct/<yyyymmdd>/``. The listing is a Spark scan of file
metadata (no contents are read), so it scales with the number of files and
never lists folders on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TABLE_DIR = r"^(.*)/([^/]+)/([^/]+)/([^/]+)\.([^/]+?)(__ct)?$"


def read_landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file: ``table_id``, ``kind``, ``partition``,
    ``file_name``, ``size_bytes``, ``modified_at``.

    Zero-length files are not listed by Spark's binary-file source.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    path = F.regexp_replace(F.col("path"), "^[a-z]+:", "")
    parent = F.regexp_extract(path, r"^(.*)/[^/]+$", 1)
    file_name = F.regexp_extract(path, r"([^/]+)$", 1)
    is_change = F.regexp_extract(parent, r"__ct/([^/]+)$", 1) != ""
    table_dir = F.when(is_change, F.regexp_extract(parent, r"^(.*)/[^/]+$", 1)).otherwise(parent)
    produto = F.regexp_extract(table_dir, _TABLE_DIR, 2)
    banco = F.regexp_extract(table_dir, _TABLE_DIR, 3)
    owner = F.regexp_extract(table_dir, _TABLE_DIR, 4)
    table = F.regexp_extract(table_dir, _TABLE_DIR, 5)
    return files.select(
        F.concat_ws(".", produto, banco, owner, table).alias("table_id"),
        F.when(is_change, F.lit("change")).otherwise(F.lit("full")).alias("kind"),
        F.when(is_change, F.regexp_extract(parent, r"__ct/([^/]+)$", 1)).alias("partition"),
        file_name.alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def read_metadata_documents(spark: SparkSession, manifest: DataFrame, root: str) -> DataFrame:
    """The text of every metadata file in ``manifest`` as ``file_path``,
    ``table_id``, ``kind``, ``partition``, ``file_name``, ``doc``.

    Files are read whole (multi-line JSON) by executors; the manifest is
    joined back on the file path.
    """
    texts = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.dfm").text(root, wholetext=True)
        .select(F.regexp_replace(F.col("_metadata.file_path"), "^[a-z]+:", "").alias("file_path"),
                F.col("value").alias("doc"))
    )
    base = root.rstrip("/")
    m = manifest.where(F.col("file_name").endswith(".dfm")).select(
        "table_id", "kind", "partition", "file_name",
        F.concat(
            F.lit(base + "/"),
            F.concat_ws("/", F.split("table_id", r"\.").getItem(0), F.split("table_id", r"\.").getItem(1)),
            F.lit("/"),
            F.split("table_id", r"\.").getItem(2), F.lit("."), F.split("table_id", r"\.").getItem(3),
            F.when(F.col("kind") == "change", F.concat(F.lit("__ct/"), F.col("partition"))).otherwise(F.lit("")),
            F.lit("/"), F.col("file_name"),
        ).alias("file_path"),
    )
    return m.join(texts, "file_path", "inner").select(
        "file_path", "table_id", "kind", "partition", "file_name", "doc")
