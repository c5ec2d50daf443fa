"""The text operators over whole stored tables: each query takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import bpe, decontamination, lexical_search, license_scan, near_duplicates, quality, sharding, vector_search, warc
from riskfold.llm import personal_data as pii
from riskfold.session import shared_dir
from riskfold.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def remainder(key: str, parts: int) -> Column:
    """A stable split of rows: the CRC-32 of the key as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string")) % parts


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages as web archives, then report each page as the archives have it."""
    pages = warc.with_revisits(_table(spark, data_dir, "pages"))
    archives = warc.write_archives(pages, shared_dir(spark, "archives", uuid.uuid4().hex))
    return warc.archived_pages(archives)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw a third of the labels (``held_out``)."""
    docs = _table(spark, data_dir, "documents")
    seen = _table(spark, data_dir, "labels").where(remainder("doc_id", 3) != 1)
    scores = quality.score_quality(docs, quality.fit_quality(docs, seen))
    return scores.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items concerned."""
    return decontamination.benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of all documents through the byte-level vocabulary in the folder TOKENIZER_DIR."""
    return bpe.check_encoding(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return pii.find_personal_data(_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, pii.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size in bytes, with equal texts together."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
