"""Group spelling variants: words that differ by one letter from a much more frequent word.

Every word of the vocabulary is edited by one letter in all ways, and each edit is looked up in Bloom filters of
the vocabulary, one for each word length, which are small enough to be sent to every task. Only the edits that may
be words are joined with the vocabulary, which removes the filters' false hits. Of two words that differ by
a missing letter only the longer one is edited, and of two that differ in a letter only one, so that each pair is met once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.text_arrays import chunks, mix, text_bytes
from riskfold.session import ensure_checkpoint_dir

#: Letters after lower-casing A-Z: a to z, and U+00C0 to U+00FF.
LETTERS = np.concatenate([np.arange(97, 123), np.arange(0xC0, 0x100)]).astype(np.int64)
#: The filters of all lengths have at most so many blocks of 64 bits together. A larger vocabulary gets more false hits.
FILTER_BLOCKS = 1 << 22
_WORDS_A_BLOCK = 4
#: Words of this length and more share a filter.
LONG = 64
#: Edits that are looked up at once.
_EDITS = 1 << 20

_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9FB21C651E98DF25
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))


def find_runs(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of some UTF-8 texts belong to runs of letters, and with which of them a run begins. Texts begin at ``edges``."""
    # U+00C0 to U+00FF are the characters whose first byte is C3.
    lead = data == 0xC3
    inside = (data >= 65) & (data <= 90) | (data >= 97) & (data <= 122) | lead
    inside[1:] |= lead[:-1]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = edges[:-1][edges[:-1] < len(data)]
    first[begins] = inside[begins]
    return inside, first


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))


def letter_runs(texts: pa.Array) -> pa.Array:
    """All maximal runs of letters, with A-Z lower-cased, as UTF-8."""
    data, edges = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.large_binary())
    inside, first = find_runs(data, edges)
    offsets = np.concatenate([np.cumsum(inside)[first] - 1, [np.count_nonzero(inside)]]).astype(np.int64)
    runs = lower(data[inside])
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(runs)])


def count_runs(docs: DataFrame) -> DataFrame:
    """(word, n): every run of letters in the whole texts, and how often it occurs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            counts = letter_runs(part.column("text")).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.binary()).cast(pa.string()), counts.field("counts")], names=["word", "n"])

    return docs.select("text").mapInArrow(rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Letters:
    """Words as code points: word i has letters[offsets[i]:offsets[i + 1]], and ``place`` counts within the word."""

    letters: np.ndarray
    offsets: np.ndarray
    place: np.ndarray
    before: np.ndarray
    powers: np.ndarray

    @staticmethod
    def of(words: list[str]) -> Letters:
        lengths = np.array([len(w) for w in words], np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
        place = np.arange(len(letters)) - np.repeat(offsets[:-1], lengths)
        powers = np.full(int(lengths.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        # Sums over all words so far; a difference of two is the hash of what lies between, whatever the overflow.
        before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[letters] * powers[place], dtype=np.uint64)])
        return Letters(letters, offsets, place, before, powers)

    @property
    def hashes(self) -> np.ndarray:
        return self.before[self.offsets[1:]] - self.before[self.offsets[:-1]]


def _cells(hashes: np.ndarray, blocks: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and four of its bits."""
    mixed = mix(hashes)
    bits = np.zeros(len(mixed), np.uint64)
    for i in range(4):
        bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
    return ((mixed >> np.uint64(32)) % np.asarray(blocks).astype(np.uint64)).astype(np.int64), bits


@dataclass
class Filters:
    """A Bloom filter for each word length: length l has size[l] blocks from begin[l] on. Unused lengths have none."""

    bits: np.ndarray
    begin: np.ndarray
    size: np.ndarray

    def maybe(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which hashes may be those of words with the given lengths."""
        lengths = np.minimum(lengths, LONG)
        size = self.size[lengths]
        at, bits = _cells(hashes, np.maximum(size, 1))
        return (size > 0) & (self.bits[np.minimum(self.begin[lengths] + at, len(self.bits) - 1)] & bits == bits)


def build_filters(words: DataFrame, most: int = FILTER_BLOCKS) -> Filters:
    """Filters of the distinct words in ``words``. Blocks are filled in the tasks and added up by Spark."""
    lengths = {r["length"]: r["n"] for r in words.groupBy(F.least(F.length("word"), F.lit(LONG)).alias("length")).agg(F.count("*").alias("n")).collect()}
    size = np.zeros(LONG + 1, np.int64)
    for length, n in lengths.items():
        size[length] = max(1, min(n // _WORDS_A_BLOCK, most * n // sum(lengths.values())))
    begin = np.concatenate([[0], np.cumsum(size)[:-1]])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("word").to_pylist()
            length = np.minimum([len(w) for w in held], LONG).astype(np.int64)
            at, bits = _cells(Letters.of(held).hashes, size[length])
            yield pa.RecordBatch.from_pydict({"block": begin[length] + at, "bits": bits.view(np.int64)})

    blocks = words.select("word").mapInArrow(rows, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(int(size.sum()) + 1, np.uint64)
    bits[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64).view(np.uint64)
    return Filters(bits, begin, size)


def edits(words: list[str], filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word, place, letter) of the edits that may be words: the letter at ``place`` is replaced, or removed if ``letter`` is 0."""
    own = Letters.of(words)
    step = max(1, _EDITS // (len(LETTERS) + 1))
    for low in range(0, len(own.letters), step):
        at = np.arange(low, min(low + step, len(own.letters)))
        word = np.searchsorted(own.offsets, at, side="right") - 1
        letter, place, length = own.letters[at], own.place[at], np.diff(own.offsets)[word]
        whole, last = own.hashes[word], own.offsets[word + 1]
        # Removing any of several equal letters in a row gives the same word, so only the last is removed.
        once = (at + 1 == last) | (own.letters[np.minimum(at + 1, len(own.letters) - 1)] != letter)
        rest = (own.before[last] - own.before[at + 1]) * _BACK
        shorter = own.before[at] - own.before[own.offsets[word]] + rest
        found = np.flatnonzero(once & (length > 1) & filters.maybe(shorter, length - 1))
        yield word[found], place[found], np.zeros(len(found), np.int64)
        i, j = np.nonzero(LETTERS[None, :] > letter[:, None])
        changed = whole[i] + (_CODES[LETTERS[j]] - _CODES[letter[i]]) * own.powers[place[i]]
        found = np.flatnonzero(filters.maybe(changed, length[i]))
        yield word[i[found]], place[i[found]], LETTERS[j[found]]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): all pairs of distinct words of (word, n) with one letter inserted, deleted or
    replaced, in both directions."""
    spark = words.sparkSession
    filters = spark.sparkContext.broadcast(build_filters(words))
    # Few bytes, much work: by size alone the words would all go to one task.
    spread = words.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism), "word")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, n = batch.column("word").to_pylist(), batch.column("n")
            for word, place, letter in edits(held, filters.value):
                edited = [
                    held[w][:p] + (chr(x) if x else "") + held[w][p + 1 :] for w, p, x in zip(word.tolist(), place.tolist(), letter.tolist(), strict=True)
                ]
                own = pa.array(word)
                yield pa.RecordBatch.from_arrays([batch.column("word").take(own), n.take(own), pa.array(edited, pa.string())], names=["word", "n", "other"])

    met = spread.mapInArrow(rows, "word string, n long, other string").join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    pair = lambda *columns: F.struct(*(F.col(c).alias(name) for c, name in zip(columns, ("word", "n", "other", "other_n"), strict=True)))
    both = F.array(pair("word", "n", "other", "other_n"), pair("other", "other_n", "word", "n"))
    return met.select(F.inline(both))


def follow(links: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where a chain of forms ends. Each round doubles the steps taken; the links have no cycle."""
    ensure_checkpoint_dir(links.sparkSession)
    roots = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """For every word of the texts in ``docs``, the more frequent word that it is probably a variant of.

    Words are runs of a to z and U+00C0 to U+00FF with A-Z lower-cased, of at least ``least_letters`` letters and
    ``least_count`` occurrences (``n``). Two words are near if one letter is inserted, deleted or replaced. A word's ``form``
    is the most frequent near word, the first in code-point order if several are, if that occurs at least ``times``
    (2 or more) times as often; otherwise NULL. ``root`` is where forms lead to in the end, or the word itself. Also returned:
    ``n_near``, the number of near words, and ``form_n``, how often the form occurs. Other columns of ``docs`` are
    ignored; NULL and empty texts have no words; repeated rows count each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_runs(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")).checkpoint()
    forms = near.where(-F.col("best.rank") >= times * F.col("n")).select("word", F.col("best.other").alias("form"), (-F.col("best.rank")).alias("form_n"))
    found = words.join(near.select("word", "n_near"), "word", "left").join(forms, "word", "left").join(follow(forms), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
