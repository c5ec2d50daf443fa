"""Each stage of the corpus pipeline on small tables made up for the tests, with repeated and missing ids."""

import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from riskfold.llm import chat_format, decontamination
from riskfold.llm.text_arrays import ALPHANUMERIC, split_words

WORDS = [f"word{i}" for i in range(500)]
SCHEMA = "doc_id long, text string, lang string, n_chars long"


def prose(seed, count=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


def documents(spark, *rows):
    return spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in rows], SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    items = [(1, prose(900, 30)), (2, "yes"), (3, None), (None, prose(901, 30))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(120)], "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def left(df):
    assert df.columns == ["doc_id", "text", "lang", "n_chars"]
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_one_of_each_group_of_copies_stays(spark, folder):
    a, b = prose(1), prose(2)
    rows = [(1, a), (2, a + " more"), (3, b), (3, b), (4, prose(3)), (4, prose(4)), (None, prose(5)), (None, b), (6, None), (6, None), (7, "")]
    kept = left(pipeline.drop_near_duplicates(spark, documents(spark, *rows), folder))
    assert sum(t in (a, a + " more") for _, t in kept) == 1 and sum(t == b for _, t in kept) == 1
    assert [r for r in kept if r[1] not in (a, a + " more", b)] == sorted([rows[4], rows[5], rows[6], rows[8], rows[10]], key=str)
    assert left(pipeline.drop_near_duplicates(spark, documents(spark), folder)) == []


def test_leaks_go_and_chance_hits_stay(spark, folder):
    leak, other = f"{prose(10)} {prose(900, 30)}", f"{prose(901, 30)} {prose(11)}"
    rows = [(1, leak), (2, "He said yes and left for the coast"), (3, "Yes!"), (None, leak), (None, prose(12)), (5, other), (5, prose(13)), (6, None)]
    assert left(pipeline.drop_benchmark_leaks(spark, documents(spark, *rows), folder)) == sorted([rows[1], rows[4], rows[6], rows[7]], key=str)


def test_all_stages_in_order(spark, folder):
    shout = lambda i: " ".join(f"{w}!!" for w in prose(i, 80).upper().split())
    rows = [(i, prose(i, 80) if i % 2 else shout(i)) for i in range(160)]
    rows += [(200, rows[1][1]), (201, prose(201) + " " + prose(900, 30)), (203, prose(203) + " write to someone@example.com")]
    documents(spark, *rows).write.parquet(f"{folder}/documents.parquet")
    good = pipeline.drop_low_quality(spark, documents(spark, *rows), folder)
    assert {i for i, _ in left(good)} == {i for i, _ in rows if i % 2 or i >= 200}
    masked = {r["doc_id"]: r for r in pipeline.mask_personal_data(spark, documents(spark, *rows[-1:]), folder).collect()}
    assert "someone@" not in masked[203]["text"] and masked[203]["n_chars"] == len(masked[203]["text"])
    result = pipeline.run(spark, folder).select("doc_id", F.size("token_ids").alias("n")).collect()
    found = {r["doc_id"] for r in result}
    assert {i for i in range(3, 160, 2)} | {203} <= found and len(found & {1, 200}) == 1 and 201 not in found
    assert all(r["n"] > 0 for r in result)
    assert os.environ["TOKENIZER_DIR"]


def test_repeated_words_cost_no_more_than_others():
    words = lambda text: split_words(pa.array([text]), ALPHANUMERIC, cut_unspaced=True)
    for repeated in ("buy ", "buy it now "):
        index = decontamination.SeedIndex([1], words(f"start {repeated * 400}end"))
        page = words(f"{repeated * 20_000}end")
        started = time.perf_counter()
        found = index.alignments(page)
        agreeing, window, _ = index.overlaps(page, found)
        assert len(found) < 200 and (agreeing == window).any() and time.perf_counter() - started < 5


def test_a_role_may_begin_with_a_marker(spark):
    # Made-up turns whose role looks like the end of a marker.
    turns = spark.createDataFrame([(1, 0, ">x", "hello"), (1, 1, "", "|>")], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns)
    read = formatted.select(chat_format.parse_formatted(F.col("formatted")).alias("turns")).first()["turns"]
    assert [tuple(t) for t in read] == [(">x", "hello"), ("", "|>")]
