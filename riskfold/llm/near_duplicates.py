"""Near-duplicate documents by word shingles.

One hash function orders all shingles, and a document's sketch is its k smallest shingle hashes.
Inverted lists over the retained values bring together documents that may overlap; the union of two
sketches estimates their similarity, and the full shingle sets decide.

Three things keep this bounded where a passage or a text is very common:

* A list is keyed by several retained values at once (the smallest few of one residue class). Documents
  that only share a passage rarely agree on all of them, while similar ones agree in most classes: at
  the default setting a pair at a similarity of 0.8 is missed by every class with a chance below 1e-6.
* A document is compared within its shortest lists only, as many as similar documents can't all avoid.
* Documents with equal shingle sets are one node from the start, and a list links its members to one of
  them first. Only members that are still in different components are then compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.components import connected_components
from riskfold.llm.text_arrays import chunks, list_column, shingle_sets, split_words
from riskfold.session import ensure_checkpoint_dir

SKETCH_VALUES = 192
CLASSES = 32
VALUES_PER_KEY = 4
#: Members of one list that are compared with each other at a time.
PART_ROWS = 256

#: Similar large documents meet in at least this many lists.
LEAST_LISTS = 3


def list_keys(values: np.ndarray) -> np.ndarray:
    """Keys of the inverted lists of a sorted shingle set: one for each residue class with enough retained values.

    A set no larger than the sketch is known completely, so its smaller classes count as well.
    """
    kept = values[:SKETCH_VALUES]
    of = (kept % np.uint64(CLASSES)).astype(np.int64)
    order = np.argsort(of, kind="stable")
    of, kept = of[order], kept[order]
    starts = np.searchsorted(of, np.arange(CLASSES))
    counts = np.diff(np.append(starts, len(of)))
    used = np.flatnonzero(counts >= (1 if len(values) <= SKETCH_VALUES else VALUES_PER_KEY))
    keys = used.astype(np.uint64)
    for i in range(VALUES_PER_KEY):
        here = np.where(counts[used] > i, kept[np.minimum(starts[used] + i, len(kept) - 1)], np.uint64(i))
        keys = (keys ^ here) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys


def _sketch_rows(shingle_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sizes, contents, keys = [], [], []
            for values in shingle_sets(split_words(part.column("text")), shingle_words):
                sizes.append(len(values))
                # Two independent sums over the set name its content.
                contents.append(np.array([values.sum(), (values * (values >> np.uint64(7) | np.uint64(1))).sum()], np.uint64).tobytes())
                keys.append(list_keys(values).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), list_column(keys, pa.int64())],
                names=["doc_id", "n_shingles", "content", "keys"],
            )

    return rows


def _set_rows(shingle_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sets = [v.view(np.int64) for v in shingle_sets(split_words(part.column("text")), shingle_words)]
            # The leading bits keep the order and tell a sketch's values apart.
            sketches = [(v[:SKETCH_VALUES].view(np.uint64) >> np.uint64(33)) for v in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), list_column(sketches, pa.int32()), list_column(sets, pa.int64())],
                names=["doc_id", "sketch", "shingles"],
            )

    return rows


def _lists_to_compare(percent: int) -> Column:
    """In how many of its lists, the shortest first, a document has to be compared with the others.

    Similar documents have at least some number m of lists in common. If all lists are put in one order,
    the first common list is therefore not among the last m - 1 of either document. A set that is known
    completely, like those of its size, differs in one list at most for every shingle that only one has;
    larger sets that are similar agree in half of their lists on average, and in LEAST_LISTS almost surely.
    """
    whole = F.col("member.n_shingles") <= SKETCH_VALUES * percent // 100
    changed = F.floor(F.col("member.n_shingles") * (100 - percent) / percent)
    return F.when(whole, changed + 1).otherwise(F.greatest(F.col("member.lists") - LEAST_LISTS + 1, F.lit(1)))


def least_estimate(percent: int) -> float:
    """The least estimated similarity worth a full comparison: six standard deviations of a sketch below the limit."""
    share = percent / 100
    return share - 6 * math.sqrt(share * (1 - share) / SKETCH_VALUES)


def estimates(sketches: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Estimated similarity of every two sets, by the part of both that lies below the end of the shorter sketch."""
    count, lengths = len(sketches), [len(s) for s in sketches]
    _, place, times = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    several = times > 1
    column = np.cumsum(several) - 1
    holds = np.zeros((count, int(several.sum())), np.float32)
    rows, place = np.repeat(np.arange(count), lengths)[several[place]], place[several[place]]
    holds[rows, column[place]] = 1
    both = holds @ holds.T
    ends = np.array([np.iinfo(np.int64).max if n <= SKETCH_VALUES else int(s[-1]) for s, n in zip(sketches, sizes, strict=True)])
    below = np.stack([np.searchsorted(s, np.minimum(ends, end), side="right") for s, end in zip(sketches, ends, strict=True)])
    return both / (below + below.T - both)


def first_common(lists: pa.ChunkedArray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest key that both members of each pair have, so that a pair is passed on by one list only."""
    keys = [k.values.to_numpy() for k in lists]
    table = np.full((len(keys), max(map(len, keys))), np.iinfo(np.int64).max)
    for row, own in zip(table, keys, strict=True):
        row[: len(own)] = own
    lowest = np.empty(len(a), np.int64)
    for at in range(0, len(a), 4096):
        own, other = table[a[at : at + 4096]], table[b[at : at + 4096]]
        shared = (own[:, :, None] == other[:, None, :]).any(axis=2)
        lowest[at : at + 4096] = np.where(shared, own, np.iinfo(np.int64).max).min(axis=1)
    return lowest


def _likely_pairs(percent: int):
    """Pairs of different components in each block of sorted rows that are worth a full comparison."""

    def pairs(block: pa.Table) -> pa.RecordBatch:
        column = lambda name: block.column(name).to_numpy()
        sketches = [s.values.to_numpy() for s in block.column("sketch")]
        node, component, sizes = column("node"), column("component"), column("n_shingles")
        near = np.minimum.outer(sizes, sizes) * 100 >= np.maximum.outer(sizes, sizes) * percent
        near &= (component[:, None] != component) & (node[:, None] < node)
        # Sets that the sketches hold completely need no allowance for an estimate's error.
        whole = np.maximum.outer(sizes, sizes) <= SKETCH_VALUES
        near &= estimates(sketches, sizes) >= np.where(whole, percent / 100 - 0.01, least_estimate(percent))
        part = column("part")
        if part.min() != part.max():
            # Members of one part meet in that part's own block.
            near &= part[:, None] != part
        a, b = np.nonzero(near)
        first = first_common(block.column("lists"), a, b) == block.column("key")[0].as_py()
        a, b = a[first], b[first]
        return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            key, block = held.column("key").to_numpy(), held.column("block").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (block[1:] != block[:-1])])).tolist()
            for low, high in zip(starts[:-1], starts[1:], strict=True):
                yield pairs(held.slice(low, high - low))
            held = held.slice(starts[-1])
        if held is not None and held.num_rows:
            yield pairs(held)

    return rows


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a similarity of at least ``percent`` hundredths."""

    def side(name: str, column: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col(column).alias(f"{column}_{name}"))

    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_VALUES)
    common = F.array_intersect("sketch_a", "sketch_b")
    likely = (
        pairs.join(side("a", "sketch"), "a")
        .join(side("b", "sketch"), "b")
        .where(F.size(F.array_intersect(common, union)) >= least_estimate(percent) * F.size(union))
        .select("a", "b")
    )
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        likely.join(side("a", "shingles"), "a")
        .join(side("b", "shingles"), "b")
        .select("a", "b", shared.alias("shared"), (F.size("shingles_a") + F.size("shingles_b")).alias("both"))
        .where(F.col("shared") * 100 >= F.lit(percent) * (F.col("both") - F.col("shared")))
        .select("a", "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` hundredths.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per input row: doc_id,
    n_shingles (the size of its shingle set), component_id (the smallest doc_id reachable over similar
    documents) and kept (whether that is the document itself).

    Words are what stands between white space, with A-Z lower-cased. A text shorter than a shingle is one
    shingle; empty, blank and NULL texts have none and are linked with nothing. Rows without a doc_id have
    no component and are kept. Repeated rows are copies of each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketched = docs.mapInArrow(
        _sketch_rows(shingle_words), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, content binary, keys array<long>"
    ).checkpoint()
    # Texts with equal shingle sets are one node, named by the smallest doc_id.
    texts = (
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "n_shingles", "keys")).alias("first"))
        .select("content", "first.*")
        .checkpoint()
    )
    entries = texts.select(F.explode("keys").alias("key"), F.struct("doc_id", "n_shingles", F.size("keys").alias("lists")).alias("member"))
    sizes = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    of_document = Window.partitionBy("member.doc_id")
    # Lists of one document are the shortest, so they take their places first.
    alone = F.col("member.lists") - F.count("*").over(of_document)
    shortest = (
        entries.join(sizes, "key")
        .withColumn("place", F.row_number().over(of_document.orderBy("members", "key")) + alone)
        .where(F.col("place") <= _lists_to_compare(percent))
        .select("key", "member")
        .checkpoint()
    )
    lists = shortest.groupBy("key").agg(F.count("*").alias("members"), F.min("member").alias("first")).where("members > 1")
    listed = shortest.join(lists, "key").select("key", "members", "first", "member").checkpoint()
    sets = (
        docs.join(listed.select("member.doc_id").distinct(), "doc_id", "left_semi")
        .mapInArrow(_set_rows(shingle_words), "doc_id long, sketch array<int>, shingles array<long>")
        .checkpoint()
    )
    close_in_size = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent
    to_first = (
        listed.where("first.doc_id != member.doc_id")
        .where(close_in_size(F.col("first.n_shingles"), F.col("member.n_shingles")))
        .select(F.col("first.doc_id").alias("a"), F.col("member.doc_id").alias("b"))
        .distinct()
    )
    links = _similar(to_first, sets, percent).checkpoint()
    found = connected_components(links)
    # Lists whose members are not all linked yet: compare across the components they fall into.
    placed = listed.select("key", "members", "member", F.col("member.doc_id").alias("node")).join(found, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    open_lists = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    # Long lists are cut into parts, and every two parts meet in one block.
    parts = F.ceil(F.col("members") / PART_ROWS)
    own_lists = listed.groupBy(F.col("member.doc_id").alias("node")).agg(F.collect_list("key").alias("lists"))
    blocks = (
        placed.join(open_lists, "key", "left_semi")
        .join(sets.select(F.col("doc_id").alias("node"), "sketch"), "node")
        .join(own_lists, "node")
        .withColumn("part", F.pmod(F.xxhash64("node"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("key", (F.least("part", "other") * parts + F.greatest("part", "other")).alias("block"), "node", "part", "component", "member.n_shingles", "sketch", "lists")
    )
    across = blocks.repartition("key", "block").sortWithinPartitions("key", "block").mapInArrow(_likely_pairs(percent), "a long, b long").distinct()
    components = connected_components(links.unionByName(_similar(across, sets, percent)))
    named = (
        texts.select("content", F.col("doc_id").alias("node"))
        .join(components, "node", "left")
        .select("content", F.coalesce("component", "node").alias("component"))
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (
        sketched.select("doc_id", "n_shingles", "content")
        .join(named, "content", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
