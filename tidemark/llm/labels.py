"""Labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents a classifier is fitted on at most. Small enough to broadcast: two numbers each.
MAX_LABELLED = 20_000


def labelled_documents(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                       max_rows: int = MAX_LABELLED) -> DataFrame:
    """(text, label) of at most ``max_rows`` documents with a label, chosen by a hash of their ids.

    Of several labels for one id the largest counts; null ids and labels don't.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("__id")).agg(
        F.max(label_col).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("__id"), "__id").limit(max_rows)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), F.col("id") == F.col("__id")).select("text", "label")
