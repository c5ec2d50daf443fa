"""Text quality as a sum of lookup tables.

A generalised additive model with pairwise interactions: every feature of a text has a table of scores, one
per value range, and a few pairs of features have a table for both. The tables are learned by cyclic
boosting: one shallow tree at a time on one feature at a time, each with a small step, so that
correlated features share the credit. Scoring looks up each feature's bin and adds the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.text_arrays import SPACED, chunks, split_words, text_bytes

#: Labelled rows used for fitting at most; those with the smallest hash of their id.
FIT_ROWS = 20_000
_BINS = 32
_PAIR_BINS = 8
_ROUNDS = 300
_PAIR_ROUNDS = 60
_PAIRS = 6
_RATE = 0.08
_LEAST_ROWS = 5

FEATURES = (
    "log_bytes", "log_words", "word_length", "upper", "digits", "marks", "symbols", "exclamations",
    "line_breaks", "non_ascii", "distinct_words", "most_common_word", "distinct_lines", "long_words", "sentence_ends",
)
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "marks": b".,;:?'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "exclamations": b"!",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
    "sentence_ends": b".?!",
}


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text: sizes as logarithms, all others as shares. An empty text has zeros."""
    data, edges = text_bytes(texts)
    words = split_words(texts, SPACED)
    n_bytes, n_words = np.diff(edges), np.diff(words.bounds)
    sized, worded = np.maximum(n_bytes, 1), np.maximum(n_words, 1)
    total = lambda values, bounds: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
    columns = {"log_bytes": np.log1p(n_bytes), "log_words": np.log1p(n_words), "word_length": total(words.lengths, words.bounds) / worded}
    for name, members in _CLASSES.items():
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns[name] = total(table[data], edges) / sized
    columns["long_words"] = total(words.lengths > 20, words.bounds) / worded
    distinct, common, lines = np.zeros(len(n_words)), np.zeros(len(n_words)), np.zeros(len(n_words))
    raw = data.tobytes()
    for i, (low, high) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
        if high > low:
            ordered = np.sort(words.hashes[low:high])
            starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            distinct[i] = len(starts) / (high - low)
            common[i] = np.diff(np.append(starts, high - low)).max() / (high - low)
            own = raw[edges[i] : edges[i + 1]].split(b"\n")
            lines[i] = len(set(own)) / len(own)
    columns |= {"distinct_words": distinct, "most_common_word": common, "distinct_lines": lines}
    return np.stack([columns[name] for name in FEATURES], axis=1)


@dataclass
class AdditiveModel:
    """Scores by bin: ``tables`` one per feature, ``pairs`` as (feature, feature, table) over coarser bins."""

    start: float
    edges: list[np.ndarray]
    tables: np.ndarray
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the positive label for each row."""
        total = np.full(len(features), self.start)
        for values, edges, table in zip(features.T, self.edges, self.tables, strict=True):
            total += table[np.searchsorted(edges, values, side="right")]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.coarse[i], features[:, i], side="right"), np.searchsorted(self.coarse[j], features[:, j], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _steps(gradient: np.ndarray, weight: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Scores of a tree of up to four leaves over ordered bins: the best split, then the best within each side."""

    def split(low: int, high: int) -> int | None:
        g, h, n = (np.cumsum(x[low:high]) for x in (gradient, weight, count))
        gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
        gain = np.where((n[:-1] >= _LEAST_ROWS) & (n[-1] - n[:-1] >= _LEAST_ROWS), gain, 0)
        return low + 1 + int(gain.argmax()) if len(gain) and gain.max() > 1e-9 else None

    cuts = {0, len(gradient)}
    if (middle := split(0, len(gradient))) is not None:
        cuts |= {c for c in (middle, split(0, middle), split(middle, len(gradient))) if c is not None}
    cuts = sorted(cuts)
    leaves = [gradient[a:b].sum() / (weight[a:b].sum() + 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    return np.repeat(leaves, np.diff(cuts))


def fit_additive_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables from labelled rows. Without rows of both labels every score is the share of positives (0.5 without rows)."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    cuts = lambda bins: [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.empty(0) for c in features.T]
    model = AdditiveModel(float(np.log(rate / (1 - rate))), cuts(_BINS), np.zeros((features.shape[1], _BINS)), cuts(_PAIR_BINS))
    if len(np.unique(labels)) < 2:
        return model
    place = lambda edges: [np.searchsorted(e, c, side="right") for e, c in zip(edges, features.T, strict=True)]
    bins, coarse = place(model.edges), place(model.coarse)
    total = np.full(len(labels), model.start)
    chance = lambda: 1 / (1 + np.exp(-total))
    counts = [np.bincount(b, minlength=_BINS) for b in bins]
    for _ in range(_ROUNDS):
        for i, own in enumerate(bins):
            p = chance()
            step = _RATE * _steps(np.bincount(own, labels - p, _BINS), np.bincount(own, p * (1 - p), _BINS), counts[i])
            model.tables[i] += step
            total += step[own]
    cells = _PAIR_BINS**2
    joint = {(i, j): coarse[i] * _PAIR_BINS + coarse[j] for i in range(len(bins)) for j in range(i)}

    def leaf(cell: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, float]:
        g, h = np.bincount(cell, labels - p, cells), np.bincount(cell, p * (1 - p), cells)
        return g / (h + 5), float((g**2 / (h + 5)).sum())

    p = chance()
    strongest = sorted(joint, key=lambda ij: -leaf(joint[ij], p)[1])[:_PAIRS]
    tables = {ij: np.zeros(cells) for ij in strongest}
    for _ in range(_PAIR_ROUNDS):
        for ij in strongest:
            step = _RATE * leaf(joint[ij], chance())[0]
            tables[ij] += step
            total += step[joint[ij]]
    model.pairs = [(i, j, t.reshape(_PAIR_BINS, _PAIR_BINS)) for (i, j), t in tables.items()]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on documents (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    At most ``fit_rows`` labelled rows are used, those whose ids hash lowest, so that the features of the fit
    fit in memory. Labels with a NULL id or quality are left out.
    """
    chosen = (
        labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows)
    )
    columns = ", ".join(f"{name} double" for name in FEATURES)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            features = text_features(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), *map(pa.array, features.T)], names=["doc_id", "quality", *FEATURES])

    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("double").alias("quality"), "text")
    table = marked.mapInArrow(rows, f"doc_id long, quality double, {columns}").toPandas().sort_values(["doc_id", "quality"])
    return fit_additive_model(table[list(FEATURES)].to_numpy(float), table["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) for every row: the probability that the text is good. NULL texts count as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(text_features(part.column("text"))))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text has a score of at least ``least``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            yield part.filter(pa.array(model.score(text_features(part.column("text"))) >= least))

    return docs.mapInArrow(rows, docs.schema)
