"""From raw documents to token ids for training.

Each stage takes what the one before kept and leaves out or changes documents for a single reason. Between
stages the documents are stored, so that a lost machine costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.bpe import encode_documents
from riskfold.llm.decontamination import LEAST_WORDS, benchmark_overlaps
from riskfold.llm.near_duplicates import near_duplicates
from riskfold.llm.personal_data import redact_personal_data
from riskfold.llm.quality import fit_quality, keep_good
from riskfold.session import shared_dir
from riskfold.sources.tables import table_path

#: Column for the rows' keys within a stage.
ROW = "_row_key"


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones takes for junk."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return keep_good(docs, fit_quality(docs, labels))


def keyed(docs: DataFrame) -> DataFrame:
    """The rows with a key of their own, which also tells apart rows with one doc_id, or none. Only equal rows share a key."""
    return docs.withColumn(ROW, F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows with equal doc_id and text."""
    rows = keyed(docs)
    copies = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias(ROW))
    repeated = rows.groupBy(ROW).count().where("count > 1").select(ROW)
    kept = rows.join(copies.distinct(), ROW, "left_anti")
    once = kept.join(repeated, ROW, "left_anti").unionByName(kept.join(repeated, ROW, "left_semi").dropDuplicates([ROW]))
    return once.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark.

    An item of few words, such as "yes", stands in many documents by chance. It counts only if it makes up at
    least half of the document.
    """
    benchmark, rows = spark.read.parquet(table_path(data_dir, "benchmark")), keyed(docs)
    found = benchmark_overlaps(rows.select(F.col(ROW).alias("doc_id"), "text"), benchmark)
    items = benchmark.groupBy("item_id").agg(F.max(F.length("text")).alias("item_chars"))
    found = found.join(items, found["item_id"].eqNullSafe(items["item_id"]))
    leaks = found.groupBy(F.col("doc_id").alias(ROW)).agg(F.max("item_words").alias(f"{ROW}_words"), F.max("item_chars").alias(f"{ROW}_chars"))
    joined = rows.join(leaks, ROW, "left")
    by_chance = (F.col(f"{ROW}_words") < LEAST_WORDS) & (F.length("text") > 2 * F.col(f"{ROW}_chars"))
    return joined.where(F.isnull(f"{ROW}_words") | by_chance).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring the length column up to date."""
    masked = redact_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, by the byte-level vocabulary in the folder TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    folder = shared_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
