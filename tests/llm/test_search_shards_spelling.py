"""Ranked search, shards and spelling variants against plain versions of the same rules, on small made-up tables."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.llm import lexical_search, sharding, spelling

WORDS = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(300)]
ODD = [None, "", " \n\t ", "one", "ONE one", "\x01\x7f é x", "x" * 30_000, "Ünder-word under", "٣٤ 中文字"]


def prose(seed: int, count: int) -> str:
    # Low numbers are frequent, as common words are.
    return " ".join(WORDS[i] for i in (300 * np.random.default_rng(seed).random(count) ** 3).astype(int))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts):
    """Documents with columns whose names the operators use themselves; one row has no id, and one is repeated."""
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)] + [(None, "Word1 Word2", "s", 1), (3, "one", "s", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n int"), [r[:2] for r in rows]


@pytest.fixture
def small_trees(monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_ROWS", 64)
    monkeypatch.setattr(lexical_search, "LEAF_ROWS", 4)


def ranked(docs, items, count):
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
    held = [(i, terms(t)) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    every, total, having = sum(s > 0 for s in sizes), sum(sizes), Counter(w for _, c in held for w in c)
    found = []
    for item, text in items:
        scores = []
        for (doc, own), size in zip(held, sizes):
            length = 75 + 25 * size * every // max(total, 1)
            weight = lambda w: math.floor(1000 * math.log((2 * every + 2) / (2 * having[w] + 1)))
            score = sum(n * weight(w) * (10**9 * own[w] // (1000 * own[w] + 12 * length)) for w, n in terms(text).items() if w in own)
            scores += [(-score, doc is not None, doc)] if score > 0 else []
        found += [(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:count])]
    return found


def test_search_equals_scores_of_all_pairs(spark, small_trees):
    docs, rows = documents(spark, ODD + [prose(i, (5, 60, 400)[i % 3]) for i in range(150)] + ["Word7 Word8"] * 30)
    items = [(1, "word7 WORD8 word8"), (2, prose(500, 40)), (3, None), (4, "-"), (5, "unheard"), (6, "中文字"), (None, "one"), (7, prose(3, 60))]
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    for block_bytes in (1 << 20, 100):
        found = [tuple(r) for r in lexical_search.rank_documents(docs, asked, 7, block_bytes).collect()]
        key = lambda r: (r[0] or 0, r[1])
        assert sorted(found, key=key) == sorted(ranked(rows, items, 7), key=key)


def test_search_skips_what_cannot_rank(small_trees):
    import pyarrow as pa

    texts = [prose(i, 40) for i in range(500)] + ["rare1 rare2 rare3"] * 5
    questions = lexical_search.Questions.of([1], pa.array(["rare1 rare2 rare3 word1"]))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(505)), "text": texts})
    (part,) = lexical_search.read_terms([batch], questions.keys)
    weights = np.floor(1000 * np.log(1012 / (2 * np.bincount(part.terms) + 1))).astype(np.int64)
    tree = lexical_search.BallTree(part, lexical_search.term_values(part, 505, int(part.length.sum())), weights)
    best = lexical_search.Best(5)
    terms, times = questions.terms[0]
    assert tree.search(terms, times * weights[terms], best) < 100
    assert best.ids.tolist() == list(range(500, 505))


def test_search_of_nothing(spark):
    docs, _ = documents(spark, ODD)
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0


def test_shards_hold_all_rows_and_part_no_text(spark):
    texts = ODD + [prose(i, 5 + i % 90) for i in range(600)] + ["copy of a text"] * 200
    docs, rows = documents(spark, texts)
    found = sharding.shard_documents(docs, 8).toPandas()
    size = lambda t: len((t or "").encode()) + 1
    assert sorted(zip(found["size"], found["text_crc32"])) == sorted((size(t), zlib.crc32((t or "").encode())) for _, t in rows)
    assert found.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])
    assert sharding.shard_documents(docs.limit(0), 8).count() == 0


def test_shard_capacity_is_the_smallest(spark):
    lists = [np.random.default_rng(i).integers(1, (10, 1000)[i % 2], 1 + 5 * i).tolist() for i in range(12)] + [[1], [5, 5], [900, *[1] * 50]]
    sizes = spark.createDataFrame([(i, s) for i, s in enumerate(lists)], "i int, sizes array<long>")
    capacities = {r["i"]: r["c"] for r in sizes.select("i", sharding.smallest_capacity(F.col("sizes"), 4).alias("c")).collect()}

    def shards(own, capacity):
        used, load = 1, 0
        for size in own:
            used, load = (used, load + size) if load + size <= capacity else (used + 1, size)
        return used

    for i, own in enumerate(lists):
        assert capacities[i] == next(c for c in range(max(own), sum(own) + 1) if shards(own, c) <= 4)
        begins = sizes.where(F.col("i") == i).select(sharding.cuts(F.col("sizes"), capacities[i], 4)).first()[0]
        loads = [sum(own[low:high]) for low, high in zip([0, *begins], [*begins, len(own)])]
        assert len(loads) <= 4 and max(loads) <= capacities[i]


def test_spelling_variants_equal_all_edits(spark):
    # Made-up misspellings: one letter missing, added or replaced, also in accented words.
    counted = {"letter": 60, "leter": 9, "lettter": 5, "lettér": 11, "better": 300, "bettre": 8, "éclairs": 25, "éclairß": 5, "eclairs": 4, "lettir": 1, "bettter": 50, "betttter": 7, "abcdef": 6, "abcdefg": 6}
    texts = [f"{word.upper() if word.isascii() and i % 2 else word}, " for word, n in counted.items() for i in range(n)]
    docs, _ = documents(spark, [*ODD, *texts, "a" * 100 + " " + "a" * 99 + "b "] + ["a" * 100 + "-" + "a" * 101] * 6)
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    words = {w: n for w, n in counted.items() if n >= 5 and len(w) >= 6} | {"a" * 100: 7, "a" * 101: 6}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    forms = {}
    for word, n in words.items():
        others = sorted((-m, w) for w, m in words.items() if near(w, word))
        forms[word] = (others[0][1] if others and -others[0][0] >= 5 * n else None, len(others))
    assert set(found) == set(words)
    for word, n in words.items():
        form, n_near = forms[word]
        root = word
        while forms[root][0]:
            root = forms[root][0]
        assert found[word] == (form, root, n, n_near, words.get(form))
    assert found["betttter"][:2] == ("bettter", "better")
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
