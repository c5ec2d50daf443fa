"""TF-IDF features of a free-text column, in long (document, term, weight) form.

Tokens are runs of two or more word characters, lower-cased; English stop
words are removed. The vocabulary keeps terms seen in at least ``min_df``
documents, at most ``max_terms`` of them, the most frequent first (corpus
count, then term). Weights are the term count times the smoothed inverse
document frequency ``ln((1 + n) / (1 + df)) + 1``, L2-normalised per
document.

The whole job is DataFrame aggregation. The texts themselves are brought together by document, as they are
several times smaller than their (document, term) pairs. From there on a document's terms are counted and weighed
where they are, and only counts by term are exchanged. The vocabulary cap is a top-k whose per-partition
candidates are bounded by ``max_terms``.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def term_counts(docs: DataFrame, id_col: str, text_col: str, stop_words: list[str] | None = None) -> DataFrame:
    """(id, term, tf): how often each document has each term. All rows of a document are in one partition."""
    stop = stop_words if stop_words is not None else StopWordsRemover.loadDefaultStopWords("english")
    tokens = docs.select(id_col, text_col).repartition(id_col).select(
        F.col(id_col),
        F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TOKEN_PATTERN), 0)).alias("term"),
    ).where(F.col("term").isNotNull() & ~F.col("term").isin(*stop))
    return tokens.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_long(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    max_terms: int = 65536,
    min_df: int = 2,
    stop_words: list[str] | None = None,
) -> DataFrame:
    """(id, term, term_index, tfidf) for every kept term of every document."""
    tf = term_counts(docs, id_col, text_col, stop_words)
    term_stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("corpus_count"))
    vocab = (
        term_stats.where(F.col("df") >= min_df)
        .orderBy(F.desc("corpus_count"), F.asc("term"))
        .limit(max_terms)
    )
    vocab = vocab.withColumn(
        "term_index", (F.row_number().over(Window.orderBy(F.desc("corpus_count"), F.asc("term"))) - 1).cast("int")
    )
    n_docs = docs.select(id_col).distinct().count()
    weighted = tf.join(F.broadcast(vocab.select("term", "term_index", "df")), on="term", how="inner").withColumn(
        "_w", F.col("tf") * (F.log(F.lit(1.0 + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
    )
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(id_col)))
    return weighted.select(id_col, "term", "term_index", (F.col("_w") / norm).alias("tfidf"))


def idf_weight(n_docs: int, df: int) -> float:
    """The smoothed inverse document frequency used above."""
    return math.log((1.0 + n_docs) / (1.0 + df)) + 1.0
