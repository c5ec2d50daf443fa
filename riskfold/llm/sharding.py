"""Cut a corpus into shards of nearly equal size without parting equal texts.

Texts are dealt into a fixed number of ordered groups by a hash, so that equal texts meet in one group and a
corpus of any size is described by a short list of group sizes. A shard is a run of neighbouring groups. The
smallest capacity with which the shards can hold everything is found by binary search, where each trial fills
one shard after the other; then the list is cut. All of it is DataFrame functions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.session import shared_dir

#: Ordered groups of texts, the least that is ever moved from one shard to another.
GROUPS = 1 << 15
#: Parts of a shard that are numbered independently of each other.
LANES = 1 << 10


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, not for each element of an array that ``body`` goes through."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _filled(sizes: Column, capacity: Column) -> Column:
    """Fill shards one after the other up to ``capacity``: the size that each full one has, and that of the last."""
    long = lambda value: F.lit(value).cast("long")
    state = lambda full, load: F.struct(full.alias("full"), load.alias("load"))
    return F.aggregate(
        sizes,
        state(F.array().cast("array<long>"), long(0)),
        lambda s, size: F.when(s["load"] + size <= capacity, state(s["full"], s["load"] + size)).otherwise(
            state(F.concat(s["full"], F.array(s["load"])), size)
        ),
        lambda s: F.concat(s["full"], F.array(s["load"])),
    )


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """The least size to which ``shards`` runs of neighbouring groups can be held. The sizes are positive."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda s, size: s + size)
    least = F.greatest(F.array_max(sizes), F.ceil(total / shards).cast("long"))
    bounds = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))

    def halve(s: Column, _: Column) -> Column:
        tried = lambda middle: F.when(F.size(_filled(sizes, middle)) <= shards, bounds(s["low"], middle)).otherwise(bounds(middle + 1, s["high"]))
        return F.when(s["low"] < s["high"], _with(F.floor((s["low"] + s["high"]) / 2).cast("long"), tried)).otherwise(s)

    # Shards that are filled in order waste less than one group each.
    widest = bounds(least, least + F.array_max(sizes))
    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), widest, halve, lambda s: s["low"])


def cuts(sizes: Column, capacity: int, shards: int) -> Column:
    """Index (from 0) of the group with which each further shard begins.

    No shard exceeds ``capacity``. Within that, a shard ends where it comes closest to an equal share of what
    is left, unless the groups after it would then no longer fit into the remaining shards.
    """
    # Filled from the end: the most that the last one, two, ... shards can take. The last entry is the total.
    tails = F.aggregate(
        _filled(F.reverse(sizes), F.lit(capacity)),
        F.array(F.lit(0).cast("long")),
        lambda s, load: F.concat(s, F.array(F.element_at(s, -1) + load)),
    )
    state = lambda at, before, load, found: F.struct(
        at.cast("int").alias("at"), before.cast("long").alias("before"), load.cast("long").alias("load"), found.alias("found")
    )

    def place(tails: Column, s: Column, size: Column) -> Column:
        left = shards - 1 - F.size(s["found"])
        rest = F.element_at(tails, -1) - s["before"]
        share = (rest + s["load"]) / (left + 1)
        fits = F.coalesce(F.get(tails, left) >= rest, F.lit(True))
        full = (s["load"] + size > capacity) | (fits & (s["load"] + size - share > share - s["load"]))
        return F.when((left > 0) & (s["load"] > 0) & full, state(s["at"] + 1, s["before"] + size, size, F.concat(s["found"], F.array(s["at"])))).otherwise(
            state(s["at"] + 1, s["before"] + size, s["load"] + size, s["found"])
        )

    none = F.array().cast("array<int>")
    start = state(F.lit(0), F.lit(0), F.lit(0), none)
    return _with(tails, lambda known: F.aggregate(sizes, start, lambda s, size: place(known, s, size), lambda s: s["found"]))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every row of (doc_id, text) into one of ``shards`` shards of nearly equal size.

    A row's size is its text's length in UTF-8 bytes plus 1; a NULL text has none, like an empty one. Rows with
    equal texts share a shard, so a text with more copies than a shard should hold makes its shard larger than
    the others. Returns doc_id, size, text_crc32 (unsigned), shard (from 0) and slot, which numbers the rows of
    a shard from 0 without gaps. Repeated rows have a slot each; an empty table gives no rows. Shards can be
    empty if there are fewer different texts than shards.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.monotonically_increasing_id()
    measured = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"),
        row.alias("row"),
        F.pmod(F.xxhash64(row), F.lit(LANES)).cast("int").alias("lane"),
    )
    path = shared_dir(spark, "shards", uuid.uuid4().hex)
    measured.write.parquet(path)
    measured = spark.read.parquet(path)

    groups = measured.groupBy("group").agg(F.sum("size").alias("size"))
    ordered = groups.agg(F.sort_array(F.collect_list(F.struct("group", "size"))).alias("groups"))
    ordered = ordered.select(F.col("groups.group").alias("names"), F.col("groups.size").alias("sizes"))
    capacity = ordered.select(F.coalesce(smallest_capacity(F.col("sizes"), shards), F.lit(0).cast("long"))).first()[0]
    found = ordered.select("names", cuts(F.col("sizes"), capacity, shards).alias("found"))
    begins = found.select(F.transform("found", lambda i: F.get(F.col("names"), i))).first()[0]
    shard = sum(((F.col("group") >= begin).cast("int") for begin in begins), F.lit(0))

    placed = measured.select("doc_id", "size", "text_crc32", shard.alias("shard"), "lane", "row")
    earlier = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = placed.groupBy("shard", "lane").agg(F.count("*").alias("rows"))
    lanes = lanes.select("shard", "lane", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("row"))
    return placed.withColumn("within", within).join(lanes, ["shard", "lane"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot")
    )
