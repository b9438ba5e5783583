"""Corpus jobs over a lake folder: each operator applied to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (ann, embedding_dedup, importance, line_dedup, packing, piece_codec, quality, simhash, token_counts, token_files,
                          toxicity, url_filter)
from tidemark.sources.versioned import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_by_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "source")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to Arrow files and report what those files hold of each."""
    docs = _table(spark, folder, "documents")
    manifest = token_files.write_token_files(docs, new_work_dir(spark, "token-files"))
    read = token_files.read_token_files(manifest, docs.schema["doc_id"].dataType)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("group").alias("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near-duplicate links within its label, and the group they form."""
    found = embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    found = ann.nearest(ann.build_index(vectors), vectors.where("vec_id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


#: Longest match wins; a rule covers its host's subdomains.
URL_RULES = (
    url_filter.UrlRule("com/", allow=True),
    url_filter.UrlRule("example.com/en/", allow=False),
    url_filter.UrlRule("www.example.com/en/", allow=True),
    url_filter.UrlRule("net/es/", allow=False),
    url_filter.UrlRule("net/fr/", allow=False),
)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL verdict, by rule or else by the character models."""
    judged = url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule",
                         F.when(F.col("allowed"), "allow").otherwise("block").alias("verdict"), "score")


def remove_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the repeats of lines that several sources share."""
    return line_dedup.remove_widespread_lines(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned without the labels of a held-out fifth."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity_score(model, docs)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned without the labels of a held-out quarter."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def piece_codec_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, as a count and checksum, and whether they decode to the same text."""
    coded = piece_codec.encode_pieces(_table(spark, folder, "documents"))
    return coded.select(F.col("id").alias("doc_id"), "n_tokens", F.crc32("ids").alias("ids_crc32"), "exact")


def draw_documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's resemblance to the benchmark texts, and the rank of the twentieth that is drawn by it."""
    drawn = importance.draw_like_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.withColumnRenamed("id", "doc_id")


#: Tokens a document may have to be used whole.
TOKEN_LIMIT = 512


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds the token limit."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"))
    return counted.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
