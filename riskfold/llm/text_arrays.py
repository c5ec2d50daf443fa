"""The words of many texts at once, as numpy arrays over their UTF-8 bytes.

Operators that read every word of a corpus work on Arrow batches. A batch is cut into chunks of
bounded size, and each chunk becomes a few flat arrays: the bytes of all words, where each word
begins, and which words belong to which text. Only ASCII bytes separate words and only A-Z is
lower-cased, so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table: which byte values belong to words, given inclusive ranges of separators."""
    word = np.ones(256, dtype=bool)
    for low, high in ranges:
        word[low : high + 1] = False
    return word


#: Words are what stands between white space.
SPACED = separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of digits, lower-case letters and non-ASCII characters (after lower-casing).
ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0x9FB21C651E98DF25)


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``limit`` bytes of text, or one row if that has more."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(total):
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (NULL counts as empty) and the offset at which each text begins."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Lower-cased words: word i has the bytes data[offsets[i]:offsets[i + 1]]; text t has the words bounds[t] to bounds[t + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        lengths = self.lengths
        if not len(lengths):
            return np.empty(0, np.uint64)
        powers = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        place = np.arange(len(self.data)) - np.repeat(self.offsets[:-1], lengths)
        coded = _BYTE_CODES[self.data]
        coded *= powers[place]
        return mix(np.add.reduceat(coded, self.offsets[:-1]) + lengths.astype(np.uint64))

    def strings(self) -> pa.Array:
        """The words as an Arrow binary array that shares this memory."""
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        )


#: First three UTF-8 bytes of the characters of scripts that put no spaces between words: Thai and Lao, Burmese,
#: Khmer, Chinese and Japanese with their punctuation, full-width forms, and rare ideographs.
_UNSPACED = ((0xE0B880, 0xE0BBBF), (0xE18080, 0xE1829F), (0xE19E80, 0xE19FBF), (0xE2BA80, 0xE9BFBF), (0xEFA480, 0xEFABBF), (0xEFBC80, 0xEFBE9F), (0xF0A080, 0xF0BFBF))


def _unspaced_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of a script without spaces begins and ends."""
    starts = np.flatnonzero(data >= 0xE0)
    code = data[starts].astype(np.int64) << 16 | data[starts + 1].astype(np.int64) << 8 | data[starts + 2]
    starts = starts[np.any([(code >= low) & (code <= high) for low, high in _UNSPACED], axis=0)]
    return starts, starts + 3 + (data[starts] >= 0xF0)


def split_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, cut_unspaced: bool = False) -> Words:
    """The words of each text, with A-Z lower-cased.

    With ``cut_unspaced``, each character of a script without spaces between words is a word of its own.
    """
    data, edges = text_bytes(texts)
    if not len(data):
        return Words(data, np.zeros(1, np.int64), np.zeros(len(edges), np.int64))
    data = _LOWER[data]
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = edges[:-1][edges[:-1] < len(data)]
    first[begins] = inside[begins]
    if cut_unspaced:
        starts, ends = _unspaced_characters(data)
        ends = ends[ends < len(data)]
        first[starts], first[ends] = True, inside[ends]
    starts = np.flatnonzero(first)
    # A word's bytes are contiguous, so its place among the word bytes is how many stand before it.
    offsets = np.concatenate([np.cumsum(inside)[starts] - 1, [np.count_nonzero(inside)]]).astype(np.int64)
    return Words(np.ascontiguousarray(data[inside]), offsets, np.searchsorted(starts, edges))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words; runs that cross from one text to the next are the caller's to leave out."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    factor = 0x9E3779B97F4A7C15
    for i in range(size):
        total += hashes[i : i + count] * np.uint64(pow(factor, i + 1, 1 << 64) | 1)
    return mix(total)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    every = shingles(words.hashes, size)
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if high - low >= size:
            yield np.unique(every[low : high - size + 1])
        elif high > low:
            yield mix(shingles(words.hashes[low:high], high - low) + np.uint64(high - low))
        else:
            yield np.empty(0, np.uint64)


def list_column(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from one array per row."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.astype(kind.to_pandas_dtype(), copy=False), kind))
