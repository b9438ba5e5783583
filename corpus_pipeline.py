"""From raw documents to packed training sequences, stage by stage.

Every stage takes the Spark session, the documents its predecessor kept and the
lake folder, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.line_dedup import remove_widespread_lines
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import keep_good
from tidemark.llm.simhash import keep_first_of_groups
from tidemark.llm.tables import materialize
from tidemark.llm.toxicity import drop_toxic


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't likely toxic."""
    return drop_toxic(docs, _labels(spark, folder))


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality is likely good."""
    return keep_good(docs, _labels(spark, folder))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the repeats of lines that several sources share; ``n_chars`` follows the text."""
    cleaned = remove_widespread_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_first_of_groups(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in token sequences mixed by source."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("shared lines", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
