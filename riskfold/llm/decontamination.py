"""Find benchmark passages in training documents, also where some words were replaced.

Spaced seeds are fixed masks over consecutive words: a mask's hash covers some positions and ignores the
others, so a replaced word at an ignored position does not matter. The seed hashes of the benchmark are
joined with those of the documents, and around each hit the benchmark item is laid over the document
and compared word by word. Items too short for the masks are found where all their words stand in a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.text_arrays import ALPHANUMERIC, Words, chunks, mix, split_words

#: 1 is a position that must agree. With one word in five replaced, at least one of these masks hits
#: wherever the replaced words stand, for every passage of 5 to 20 words.
MASKS = ("1111", "10111", "11011", "11101")
#: A passage is compared in windows of this many words, or as a whole if it has fewer.
WINDOW_WORDS = 13
#: Items of fewer words must agree in every word.
LEAST_WORDS = 5
#: Benchmark text that one scan of the documents is compared with.
BLOCK_BYTES = 32 << 20
#: Words that repeat with up to this period count as a repetition.
LONGEST_REPEAT = 4
_FILTER_BITS = 22
_CELLS = 1 << 21


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The mask's hash at every position where it fits."""
    count = len(hashes) - len(mask) + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, int(mask, 2), np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            total += hashes[i : i + count] * np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 1 << 64))
    return mix(total)


def _within(bounds: np.ndarray, positions: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position, its text and whether ``span`` words from there lie within that text."""
    text = np.searchsorted(bounds, positions, side="right") - 1
    return text, positions + span <= bounds[text + 1]


def _inside_runs(seeds: np.ndarray, positions: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which positions lie inside a repetition of one to LONGEST_REPEAT words. Seeds from ``low`` to ``high`` belong to the same text.

    Where both a text and an item repeat some words, laying the ends of the repetitions over each other finds every window
    that agrees, so the seeds between them needn't be compared.
    """
    inside = np.zeros(len(positions), bool)
    for step in range(1, LONGEST_REPEAT + 1):
        before, after = positions - step, positions + step
        held = (before >= low) & (after < high)
        same = (seeds[np.maximum(before, 0)] == seeds[positions]) & (seeds[np.minimum(after, len(seeds) - 1)] == seeds[positions])
        inside |= held & same
    return inside


class SeedIndex:
    """The seed hashes of a block of benchmark items, sorted, with a bit table that rules out most others."""

    def __init__(self, item_ids: list, words: Words):
        self.item_ids, self.hashes, self.bounds = item_ids, words.hashes, words.bounds
        self.masks = []
        for mask, whole in [*((m, False) for m in MASKS), *(("1" * n, True) for n in range(1, LEAST_WORDS))]:
            seeds = _seeds(self.hashes, mask)
            item, fits = _within(self.bounds, np.arange(len(seeds)), len(mask))
            length = np.diff(self.bounds)[item]
            fits &= length == len(mask) if whole else length >= LEAST_WORDS
            if not fits.any():
                continue
            places = np.flatnonzero(fits)
            places = places if whole else places[~_inside_runs(seeds, places, self.bounds[item[places]], self.bounds[item[places] + 1] - len(mask) + 1)]
            places = places[np.argsort(seeds[places], kind="stable")]
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[seeds[places] >> np.uint64(64 - _FILTER_BITS)] = True
            self.masks.append((mask, whole, seeds[places], places, present))

    def alignments(self, words: Words) -> np.ndarray:
        """Distinct rows of (text, item, position at which the item would begin) for all seed hits.

        Of the places where a text holds a short item, which are all alike, only the first is returned.
        """
        found = [np.empty((0, 3), np.int64)]
        for mask, whole, keys, places, present in self.masks:
            seeds = _seeds(words.hashes, mask)
            at = np.flatnonzero(present[seeds >> np.uint64(64 - _FILTER_BITS)])
            text, fits = _within(words.bounds, at, len(mask))
            at, text = at[fits], text[fits]
            if not whole:
                ends = ~_inside_runs(seeds, at, words.bounds[text], words.bounds[text + 1] - len(mask) + 1)
                at, text = at[ends], text[ends]
            low, high = np.searchsorted(keys, seeds[at]), np.searchsorted(keys, seeds[at], side="right")
            if whole:
                hits = np.flatnonzero(high > low)
                once = hits[np.unique(text[hits] * len(keys) + low[hits], return_index=True)[1]]
                at, text, low, high = at[once], text[once], low[once], high[once]
            times = high - low
            hit = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            place = places[hit]
            item = np.searchsorted(self.bounds, place, side="right") - 1
            begin = np.repeat(at, times) - (place - self.bounds[item])
            found.append(np.unique(np.stack([np.repeat(text, times), item, begin], axis=1), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, words: Words, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For alignments, the most agreeing words in any window, the window's length, and all agreeing words."""
        text, item, begin = rows.T
        length = self.bounds[item + 1] - self.bounds[item]
        window = np.minimum(length, WINDOW_WORDS)
        edges = np.concatenate([[0], np.cumsum(length)])
        step = np.arange(edges[-1]) - np.repeat(edges[:-1], length)
        at = np.repeat(begin, length) + step
        inside = (at >= np.repeat(words.bounds[text], length)) & (at < np.repeat(words.bounds[text + 1], length))
        same = inside & (words.hashes[np.clip(at, 0, len(words.hashes) - 1)] == self.hashes[np.repeat(self.bounds[item], length) + step])
        total = np.concatenate([[0], np.cumsum(same)])
        spans = np.repeat(window, length)
        here = np.arange(edges[-1])
        agreeing = np.where(step + spans <= np.repeat(length, length), total[np.minimum(here + spans, edges[-1])] - total[here], 0)
        return np.maximum.reduceat(agreeing, edges[:-1]), window, total[edges[1:]] - total[edges[:-1]]


def _search(index, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = index.value
        ids = np.array(seeds.item_ids, dtype=object)
        for part in chunks(batches):
            words = split_words(part.column("text"), ALPHANUMERIC, cut_unspaced=True)
            found = seeds.alignments(words)
            best: dict[tuple[int, int], tuple[int, int]] = {}
            # Alignments are compared in groups, so that long items do not fill the memory.
            group = np.cumsum(np.diff(seeds.bounds)[found[:, 1]]) // _CELLS
            for rows_ in (found[group == g] for g in np.unique(group)):
                agreeing, window, total = seeds.overlaps(words, rows_)
                for k in np.flatnonzero(agreeing * 100 >= window * percent).tolist():
                    text, item, begin = rows_[k].tolist()
                    here = (int(total[k]), -max(0, begin - int(words.bounds[text])))
                    best[text, item] = max(here, best.get((text, item), here))
            if best:
                texts, items = np.array(list(best)).T
                yield pa.RecordBatch.from_arrays(
                    [
                        pc.take(part.column("doc_id"), pa.array(texts)),
                        pa.array(ids[items].tolist(), pa.int64()),
                        pa.array([v[0] for v in best.values()], pa.int64()),
                        pa.array(np.diff(seeds.bounds)[items], pa.int64()),
                        pa.array([-v[1] for v in best.values()], pa.int64()),
                    ],
                    names=["doc_id", "item_id", "matching_words", "item_words", "first_word"],
                )

    return rows


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, percent: int = 80, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage; documents without one have no row.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored. A passage is
    WINDOW_WORDS consecutive words of an item (all of them, if it has fewer) of which at least ``percent``
    hundredths stand in the document at the same distances. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lower-cased; in scripts without spaces, such as Chinese or Thai, every
    character is a word. Items of fewer than LEAST_WORDS words match where all their words stand in a row,
    however common they are. NULL and empty texts match nothing; repeated rows give repeated pairs.

    Returns doc_id, item_id, and for the best place matching_words, item_words and first_word (where the
    item begins, in words from 0). The benchmark is sent to the tasks in blocks of about ``block_bytes`` bytes,
    with one scan of the documents for each block, so documents are never shuffled.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    result = spark.createDataFrame([], "doc_id long, item_id long, matching_words long, item_words long, first_word long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if rows.num_rows:
            texts = rows.column("text").combine_chunks()
            index = SeedIndex(rows.column("item_id").to_pylist(), split_words(texts if isinstance(texts, pa.Array) else texts.chunk(0), ALPHANUMERIC, cut_unspaced=True))
            result = result.unionByName(docs.mapInArrow(_search(spark.sparkContext.broadcast(index), percent), result.schema))
    return result
