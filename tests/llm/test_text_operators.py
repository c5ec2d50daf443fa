"""Each text operator against a plain version of the same rule, on small tables made up for the tests."""

import hashlib
import io
import itertools
import math
import os
import random
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskfold.llm import bpe, chat_format, decontamination, license_scan, personal_data, quality, vector_search, warc
from riskfold.llm.components import connected_components
from riskfold.llm.near_duplicates import near_duplicates
from pyspark.sql import functions as F

WORDS = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(400)]


def prose(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


def odd_texts() -> list[str | None]:
    """Missing, empty and blank texts, controls, a very long word, and a very long text."""
    return [None, "", " \n\t ", "one", "ONE", "a b", "\x01\x7f é 　x", "x" * 30_000, prose(1, 9_000), "tab\tand\x0bfeed"]


def table(spark, texts, **columns):
    """Documents with a column whose name operators use themselves."""
    rows = [(i, t, "s", *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "score string", *(f"{c} long" for c in columns)]))


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_components_end_at_the_smallest_node(spark):
    edges = [(1, 2), (2, 3), (3, 4), (9, 4), (9, 9), (20, 21), (21, 20), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {2: 1, 3: 1, 4: 1, 9: 1, 21: 20}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, size, percent):
    texts = odd_texts() + ["a b", "x y z u v"]
    for seed in range(12):
        base = prose(seed + 10, (12, 60, 400)[seed % 3]).split()
        texts.append(" ".join(base))
        for k in range(5):
            changed = list(base)
            for at in np.random.default_rng(100 * seed + k).integers(0, len(base), k * len(base) // 90 + 1):
                changed[at] = "changed"
            texts.append(" ".join(changed))
    sets = []
    for text in texts:
        words = spaced(text)
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = {r["doc_id"]: r for r in near_duplicates(table(spark, texts), size, percent).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), find(i), find(i) == i) for i in range(len(texts))
    }


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(table(spark, [])).count() == 0


def test_archives_round_trip_and_damage(spark, tmp_path):
    html = [None, "", "<p>é</p>", "x" * 2000, "x" * 2000, "x" * 2000, "y" * 999, "y" * 999]
    pages = spark.createDataFrame([(i, "http://a.example/ b\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.with_revisits(pages), str(tmp_path))
    found = {r["page_id"]: r for r in warc.archived_pages(archives).collect()}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", 5) if i in (3, 4) else ("response", None))
        assert found[i]["error"] is None
    record = lambda i: warc.format_record(i, None, "text", hashlib.sha1(b"text").hexdigest(), None, datetime(2020, 1, 2, 3, 4, 5))
    broken = record(1)[:60] + b"#deliberately damaged#" + record(2) + record(3)[:-9]
    rows = [(warc.parse_record(content), error) for _, content, error in warc.members(io.BytesIO(broken))]
    assert [r["record_id"] for r, error in rows if not error] == ["urn:page:2"]
    assert rows[0][1] and rows[-1][1]
    assert {r["written_at"] for r, error in rows if not error} == {"2020-01-02T03:04:05Z"}


def test_archives_of_long_repeated_and_no_pages(spark, tmp_path):
    schema = "page_id long, url string, html string"
    # Random digits hardly shrink, so this record takes several reads.
    long = random.Random(1).randbytes(3 * warc.READ_BYTES).hex()
    pages = spark.createDataFrame([(1, None, long), (2, "u", "short"), (2, "u", "short"), (None, "u", None)], schema)
    found = warc.read_archives(warc.write_archives(warc.with_revisits(pages), str(tmp_path))).collect()
    assert sorted(bytes(r["payload"]).decode() for r in found) == sorted([long, "short", "short", ""])
    assert all(r["error"] is None and datetime.fromisoformat(r["written_at"]).tzinfo for r in found)
    assert warc.archived_pages(warc.write_archives(warc.with_revisits(pages.limit(0)), str(tmp_path))).count() == 0


def test_conversations_read_back_as_written(spark):
    # Made-up turns whose texts imitate the format's own markers.
    texts = ["<|end|>", "<\\|user|\\>", "|>", "<", "|", "\\", None, "", "a<|>b<\\\\|", "$1"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    rows += [(2, 0, "assistant", "first"), (3, 0, None, "x"), (3, None, "odd|>role", "y"), (None, 1, "user", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.conversation_digests(chat_format.format_conversations(turns)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3, None):
        own = sorted(((-1 if t is None else t), r or "", x or "") for c, t, r, x in rows if c == conv)
        assert found[conv]["turns_sha256"] == digest("".join(f"{r}\n{x}\n" for _, r, x in own))
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(learned), digest(learned))
    assert [found[c]["turn_order_valid"] for c in (1, 2, 3, None)] == [True, False, False, False]


def test_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd_texts() + ["it's  <|endoftext|> 'LL 12345\n\n \u0085 x", "日本語 🙂👍🏽 ​"]
    library = Tokenizer.from_file(path)
    found = {r["doc_id"]: r["token_ids"] for r in bpe.encode_documents(table(spark, texts), path).collect()}
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    checked = {r["doc_id"]: r["decoded_sha256"] for r in bpe.check_encoding(table(spark, texts), path).collect()}
    assert checked == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_quality_separates_held_out_texts(spark):
    texts = [prose(i, 80) if i % 2 else " ".join(f"{w}!!" for w in prose(i, 80).upper().split()) for i in range(160)] + odd_texts()
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (3, None)], "doc_id long, quality long")
    docs = table(spark, texts)
    model = quality.fit_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(100, 160))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    unlabelled = quality.fit_quality(docs, labels.limit(0))
    assert {r["score"] for r in quality.score_quality(docs, unlabelled).collect()} == {0.5}


def test_licences(spark):
    notice = license_scan.NOTICES["mit"].replace("free of charge", "at no charge")
    texts = [*odd_texts(), "The MIT-License, é apache\nLICENSE; CC BY-NC. submit license", prose(1, 70) + " " + notice, "by cc by cc by"]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [at for at in range(len(words)) for p in license_scan.PHRASES if words[at : at + len(p.split())] == p.split()]
        assert (found[i]["n_words"], found[i]["n_base"]) == (len(words), len(places))
        assert (found[i]["first_word"], found[i]["last_word"]) == (min(places, default=None), max(places, default=None))
    assert found[len(texts) - 3]["labels"] == "apache,cc-by,mit"
    assert (found[len(texts) - 2]["base_labels"], found[len(texts) - 2]["labels"]) == ("", "mit")


def test_personal_data_patterns_and_model(spark):
    # Made-up values: example domains, reserved exchanges and a test card number.
    texts = odd_texts() + ["a.b@c.example_d@e.example", "1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111 1111 1111", "4111 1111 1111 1112", "+1 (555) 555-0100.", "@" * 9, 'token = "' + "9f" * 20 + '"', "version 3. in 2019"]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    last = [[(s["kind"], s["start"], s["end"]) for s in found[i]["spans"]] for i in range(len(odd_texts()), len(texts))]
    assert last[0] == [("email", 0, 13), ("email", 13, 25)]
    assert last[1] == [("ip", 0, 7), ("ip", 8, 15)]
    assert last[2:6] == [[("card", 0, 19)], [], [("phone", 0, 17)], []]
    assert last[6:] == [[("secret", 9, 49)], []]
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(table(spark, texts)).collect()}
    assert redacted[0] is None and redacted[8] == texts[8] and redacted[12] == "[card]"


def test_long_secrets_are_masked_to_their_end(spark):
    # Made-up keys: random characters, one of them with its first digit far from the beginning.
    pick = np.random.default_rng(4)
    key = lambda letters, count: "".join(pick.choice(list(letters), count))
    keys = [key("abcdefXYZ0123456789+/", 900), key("abcdefghXYZ", 700) + key("abc0123456789", 200)]
    texts = [f"the key {k} ends here" for k in keys]
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(table(spark, texts)).collect()}
    assert redacted == {0: "the key [secret] ends here", 1: "the key [secret] ends here"}


def test_sequence_model_labels_new_sentences():
    sentences = personal_data.labelled_sentences(1200)
    model = personal_data.SequenceModel().fit(sentences[:900])
    found = model.label([words for words, _ in sentences[900:]])
    right = [personal_data.LABELS[a] == b for own, (_, labels) in zip(found, sentences[900:], strict=True) for a, b in zip(own, labels, strict=True)]
    assert np.mean(right) > 0.98


def test_nearest_vectors(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((600, 16)).tolist()
    vectors[7] = vectors[50]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    data = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_vectors(data, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        hits += len({v for v, _ in found[q].values()} & set(np.argsort(-cosine, kind="stable")[:5].tolist()))
        assert all(s == pytest.approx(cosine[v], abs=1e-12) for v, s in found[q].values())
    assert hits >= 0.9 * 60 and found[50][1][0] == 7 and set(found) == set(range(0, 600, 50))


def test_few_vectors_are_all_found(spark):
    random = np.random.default_rng(8)
    vectors = random.standard_normal((300, 16)).tolist() + random.standard_normal((4, 24)).tolist() + random.standard_normal((6, 40)).tolist() + [[1.0], [0.0]]
    data = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_vectors(data, F.col("vec_id") >= 290, block=6).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    for low, high in ((300, 304), (304, 310)):
        unit = np.array(vectors[low:high]) / np.linalg.norm(vectors[low:high], axis=1)[:, None]
        for q in range(low, high):
            order = np.argsort(-(unit @ unit[q - low]), kind="stable") + low
            assert found[q] == [v for v in order.tolist() if v != q][:5]
    assert all(len(found[q]) == 5 for q in range(290, 300)) and set(found) == set(range(290, 310))


def test_masks_find_every_placement_of_replaced_words():
    fits = lambda mask, at, bad: all(c == "0" or at + i not in bad for i, c in enumerate(mask))
    for size in range(decontamination.LEAST_WORDS, 21):
        for bad in itertools.combinations(range(size), size // 5):
            assert any(fits(m, at, bad) for m in decontamination.MASKS for at in range(size - len(m) + 1))


def test_benchmark_passages(spark):
    item = [f"item{i}" for i in range(30)]
    swapped = [("other" if i % 6 == 2 else w) for i, w in enumerate(item)]
    sparse = [("other" if i % 3 == 2 else w) for i, w in enumerate(item)]
    texts = [*odd_texts(), prose(1, 50) + " " + " ".join(item) + ". " + prose(2, 9), " ".join(swapped).upper(), " ".join(sparse), " ".join(item[5:20]), " ".join(item[:9])]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    first = len(odd_texts())
    for block in (20, 1 << 20):
        found = {r["doc_id"]: (r["item_id"], r["matching_words"], r["first_word"]) for r in decontamination.benchmark_overlaps(table(spark, texts), benchmark, block_bytes=block).collect()}
        assert found == {first: (1, 30, 50), first + 1: (1, 25, 0), first + 3: (1, 15, 0)}


def test_short_and_unspaced_benchmark_items(spark):
    items = ["Blue whale", "四月的雨下在旧城的屋顶上", "ฝนตกบนหลังคา", "yes", "one two three four", "blue whale", "雨"]
    texts = ["A blue, whale! blue whale", "blue old whale", "他说四月的雨下在旧城的屋顶上。", "วันนี้ฝนตกบนหลังคาบ้าน", "Yes yes", "one two three, four", "one two three 4", None, "eyes"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["matching_words"], r["first_word"]) for r in decontamination.benchmark_overlaps(table(spark, texts), benchmark).collect()}
    assert found == {(0, 0, 2, 1), (0, 5, 2, 1), (2, 1, 12, 2), (2, 6, 1, 5), (3, 2, 12, 6), (4, 3, 1, 0), (5, 4, 4, 0)}
