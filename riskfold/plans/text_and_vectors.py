"""Free-text and vector column transforms over the document and embedding tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.linalg import svd_project
from riskfold.operators.text import term_counts, tfidf_long
from riskfold.operators.text_svd import apply_text_svd, fit_text_svd
from riskfold.session import shared_dir
from riskfold.sources.tables import read_table


def tfidf_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weights of every document's text: at most 65,536 terms seen in two or more documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return tfidf_long(docs, "doc_id", "text", max_terms=65536, min_df=2)


def svd_project_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding projected on the two leading right singular vectors, uncentred."""
    vectors = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    return svd_project(vectors, "vec_id", "embedding", k=2)


def text_svd_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two numbers for every document's text, by directions fitted on the labelled documents and stored for later ones."""
    labelled = read_table(spark, base_dir, "labels").select("doc_id", F.lit("train").alias("split")).distinct()
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text").join(labelled, "doc_id", "left").fillna("new", ["split"])
    path = shared_dir(spark, "term-counts", uuid.uuid4().hex)
    term_counts(docs, "doc_id", "text").write.parquet(path)
    counts, train = spark.read.parquet(path), docs.where("split = 'train'")
    model = fit_text_svd(counts.join(labelled.select("doc_id"), "doc_id", "left_semi"), train.count(), "doc_id")
    return apply_text_svd(docs.select("doc_id", "split"), counts, spark.read.parquet(model), "doc_id")
