"""Rank all documents for each of a set of questions by the words they share, exactly.

A document is a sparse vector of word weights and a question another, so a score is an inner product. Within a task
the documents are arranged in a ball tree: each node knows the mean of its vectors and the greatest distance from
it, in all and along each term, which bounds every score below it. Each question visits the most promising nodes first and stops where no node can
reach its best documents so far. Bounds are computed in doubles and rounded up; scores are exact integers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.llm.text_arrays import chunks, separators, split_words

#: Terms are runs of digits, letters and non-ASCII characters.
TERMS = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Text of the questions that one pass over the documents answers.
BLOCK_BYTES = 128 << 10
#: Documents in one tree, and in a node that is not divided.
TREE_ROWS = 4096
LEAF_ROWS = 32
_NO_ID = np.iinfo(np.int64).min


@dataclass
class Questions:
    """A block of questions: the sorted hashes of their terms, and for each question its terms and how often it has them."""

    ids: list
    keys: np.ndarray
    terms: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def of(ids: list, texts: pa.Array) -> Questions:
        words = split_words(texts, TERMS)
        keys, at = np.unique(words.hashes, return_inverse=True)
        own = [np.unique(at[low:high], return_counts=True) for low, high in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        return Questions(ids, keys, own)


@dataclass
class Vectors:
    """Sparse rows: row i has the terms[ends[i - 1]:ends[i]] with their ``times``, and ``length`` terms of any kind."""

    ids: np.ndarray
    length: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    times: np.ndarray


def read_terms(batches: Iterator[pa.RecordBatch], keys: np.ndarray) -> Iterator[Vectors]:
    """The documents' terms, as far as they are among ``keys``."""
    for part in chunks(batches):
        words = split_words(part.column("text"), TERMS)
        at = np.minimum(np.searchsorted(keys, words.hashes), max(len(keys) - 1, 0))
        known = np.flatnonzero(keys[at] == words.hashes) if len(keys) else np.empty(0, np.int64)
        row = np.searchsorted(words.bounds, known, side="right") - 1
        cells, times = np.unique(row * len(keys) + at[known], return_counts=True)
        rows, terms = np.divmod(cells, max(len(keys), 1))
        ids = pc.fill_null(part.column("doc_id").cast(pa.int64()), _NO_ID).to_numpy(zero_copy_only=False)
        yield Vectors(ids, np.diff(words.bounds), np.searchsorted(rows, np.arange(part.num_rows), side="right"), terms, times.astype(np.int64))


def count_terms(docs: DataFrame, keys: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms with repeats, and for each of ``keys`` the documents that have it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(keys) + 2, np.int64)
        for part in read_terms(batches, keys):
            counts[:2] += np.count_nonzero(part.length), part.length.sum()
            counts[2:] += np.bincount(part.terms, minlength=len(keys))
        yield pa.RecordBatch.from_pydict({"i": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts = np.zeros(len(keys) + 2, np.int64)
    for row in docs.mapInArrow(rows, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect():
        counts[row["i"]] = row["n"]
    return int(counts[0]), int(counts[1]), counts[2:]


def term_values(part: Vectors, docs: int, all_terms: int) -> np.ndarray:
    """What each term of each document adds to a score for each unit of the term's weight."""
    length = 75 + 25 * part.length * docs // max(all_terms, 1)
    row_length = np.repeat(length, np.diff(part.ends, prepend=0))
    return 1_000_000_000 * part.times // (1000 * part.times + 12 * row_length)


class BallTree:
    """Documents ordered so that each node holds a range of them; node i has the halves 2i + 1 and 2i + 2.

    Distances are measured after each term's axis is stretched by the root of its weight, and questions are shrunk
    likewise. That leaves scores as they are and keeps common words from widening the balls. A question has few of the
    terms, so the distances along those alone, which are kept as well, often bound it more closely.
    """

    def __init__(self, part: Vectors, values: np.ndarray, weights: np.ndarray):
        self.scale = np.sqrt(weights.astype(float))
        sizes, begins = np.diff(part.ends, prepend=0), part.ends - np.diff(part.ends, prepend=0)
        stretched = values * self.scale[part.terms]
        order = np.arange(len(part.ids))
        norms = self._sums(stretched**2, begins, part.ends)
        self.ranges, centres, radii, reaches = {}, {}, {}, {}
        todo = [(0, 0, len(order))]
        while todo:
            node, low, high = todo.pop()
            self.ranges[node] = low, high
            rows = order[low:high]
            cells = np.repeat(begins[rows] - np.cumsum(sizes[rows]) + sizes[rows], sizes[rows]) + np.arange(sizes[rows].sum())
            ends = np.cumsum(sizes[rows])
            along = lambda axis: self._sums(stretched[cells] * axis[part.terms[cells]], ends - sizes[rows], ends)
            centre = np.bincount(part.terms[cells], stretched[cells], len(weights)) / (high - low)
            away = norms[rows] - 2 * along(centre) + centre @ centre
            reaches[node] = np.zeros(len(weights))
            np.maximum.at(reaches[node], part.terms[cells], stretched[cells])
            centres[node], radii[node] = centre, np.sqrt(max(away.max(), 0.0))
            if high - low > LEAF_ROWS:
                # Divide along the line from one far document to that which is farthest from it.
                axis = [np.zeros(len(weights)), np.zeros(len(weights))]
                far = int(away.argmax())
                for end in axis:
                    own = slice(begins[rows[far]], part.ends[rows[far]])
                    end[part.terms[own]] = stretched[own]
                    far = int((norms[rows] - 2 * along(end)).argmax())
                middle = (high - low) // 2
                order[low:high] = rows[np.argpartition(along(axis[1] - axis[0]), middle)]
                todo += [(2 * node + 1, low, low + middle), (2 * node + 2, low + middle, high)]
        self.nodes = {node: i for i, node in enumerate(self.ranges)}
        self.centres, self.radii = np.stack([centres[n] for n in self.ranges], axis=1), np.array([radii[n] for n in self.ranges])
        #: How far beyond the centre any document lies along each term.
        self.along = np.stack([reaches[n] for n in self.ranges], axis=1) - self.centres
        cells = np.repeat(begins[order] - np.cumsum(sizes[order]) + sizes[order], sizes[order]) + np.arange(sizes.sum())
        self.ids, self.terms, self.values = part.ids[order], part.terms[cells], values[cells]
        self.ends = np.concatenate([[0], np.cumsum(sizes[order])])

    @staticmethod
    def _sums(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
        return total[ends] - total[begins]

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each node, a value that no score below it exceeds. Scores below 2**53 are rounded up by far more than the error of doubles."""
        shrunk = weights / np.maximum(self.scale[terms], 1)
        spread = np.minimum(shrunk @ self.along[terms], np.sqrt(shrunk @ shrunk) * self.radii)
        return (shrunk @ self.centres[terms] + spread) * (1 + 1e-6) + 1

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> int:
        """Bring ``best`` up to date with the documents of this tree; returns how many were scored."""
        question = np.zeros(len(self.scale), np.int64)
        question[terms] = weights
        bounds, scored = self.bounds(terms, weights), 0
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if -bound < best.least:
                break
            if 2 * node + 1 in self.nodes:
                for half in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(heap, (-bounds[self.nodes[half]], half))
                continue
            low, high = self.ranges[node]
            cells = slice(self.ends[low], self.ends[high])
            scores = self._sums(question[self.terms[cells]] * self.values[cells], self.ends[low:high] - self.ends[low], self.ends[low + 1 : high + 1] - self.ends[low])
            best.add(scores, self.ids[low:high])
            scored += high - low
        return scored


class Best:
    """The ``count`` highest scores above 0 so far; of equal ones those with the smallest ids."""

    def __init__(self, count: int):
        self.count, self.least = count, 1
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort([ids, -scores])[: self.count]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.count:
            self.least = int(self.scores[-1])


def _trees(parts: Iterator[Vectors]) -> Iterator[Vectors]:
    """The same rows in groups of about TREE_ROWS."""
    held: list[Vectors] = []
    for part in parts:
        held.append(part)
        if sum(len(p.ids) for p in held) >= TREE_ROWS:
            yield _joined(held)
            held = []
    if held:
        yield _joined(held)


def _joined(parts: list[Vectors]) -> Vectors:
    before = np.cumsum([0, *(len(p.terms) for p in parts[:-1])])
    column = lambda name: np.concatenate([getattr(p, name) for p in parts])
    return Vectors(column("ids"), column("length"), np.concatenate([p.ends + b for p, b in zip(parts, before, strict=True)]), column("terms"), column("times"))


def _best_rows(docs: DataFrame, questions: Questions, count: int) -> DataFrame:
    """For each question of a block, the best documents of every task."""
    every, all_terms, having = count_terms(docs, questions.keys)
    weights = np.floor(1000 * np.log((2 * every + 2) / (2 * having + 1))).astype(np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(count) for _ in questions.terms]
        for part in _trees(read_terms(batches, questions.keys)):
            tree = BallTree(part, term_values(part, every, all_terms), weights)
            for best, (terms, times) in zip(found, questions.terms, strict=True):
                tree.search(terms, times * weights[terms], best)
        for number, best in enumerate(found):
            if len(best.ids):
                ids = pa.array(best.ids, mask=best.ids == _NO_ID)
                item = pa.array([questions.ids[number]] * len(ids), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), item, ids, pa.array(best.scores)], names=["number", "item_id", "doc_id", "score"])

    return docs.mapInArrow(rows, "number long, item_id long, doc_id long, score long")


def question_blocks(items: DataFrame, block_bytes: int) -> Iterator[Questions]:
    """The questions in blocks of about ``block_bytes`` bytes of text, of which the driver holds one at a time."""
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len((row["text"] or "").encode())
        if size >= block_bytes:
            yield Questions.of(ids, pa.array(texts, pa.string()))
            ids, texts, size = [], [], 0
    if ids:
        yield Questions.of(ids, pa.array(texts, pa.string()))


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``count`` best documents of (doc_id, text) for every row of ``items`` (item_id, text).

    Terms are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A document's score adds up, over the
    question's terms with repeats, the term's weight times a value that grows with its occurrences in the document and
    shrinks with the document's length; rare terms weigh more. Returns item_id, rank (from 1), doc_id and score for
    scores above 0, the highest first and equal ones by ascending doc_id, where NULL comes first.

    NULL and empty texts have no terms, so they neither find anything nor are found. Repeated documents are ranked each
    time, and repeated questions are answered each time. Other columns are ignored. Documents are read twice for each block of
    questions and never shuffled; each task passes on ``count`` rows a question.
    """
    result = None
    for block, questions in enumerate(question_blocks(items, block_bytes)):
        own = _best_rows(docs.select("doc_id", "text"), questions, count).withColumn("block", F.lit(block))
        result = own if result is None else result.unionByName(own)
    if result is None:
        return _nothing(docs.sparkSession)
    order = Window.partitionBy("block", "number").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def _nothing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
