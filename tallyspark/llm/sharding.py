"""Shards of near equal size by best-fit-decreasing bin packing.

Rows with equal texts form a group that stays in one shard. Groups, largest
first, enter the shard with the tightest remaining room, found in a balanced
search tree. The capacity is the smallest with which all groups fit.

Only groups above a small share of the corpus are packed one by one; there can
be only so many of them. All others are first gathered into a fixed number of
parcels by a hash of their text, and a parcel is packed like a group. So the
packing sees a bounded list whatever the size of the corpus.
"""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tallyspark.llm.storage import stored

#: Parcels of small groups for each shard; a parcel holds a few thousandths of a shard.
PARCELS = 200
#: Parts in which the rows of a shard are numbered side by side.
NUMBERING_PARTS = 64
#: Bytes that a stored row takes besides its text.
ROW_BYTES = 8


class Node:
    """A bin in a treap ordered by (room, number)."""

    __slots__ = ("key", "rank", "left", "right")

    def __init__(self, key: tuple[int, int], rank: float) -> None:
        self.key, self.rank, self.left, self.right = key, rank, None, None


def _split(node: Node | None, key: tuple[int, int]) -> tuple[Node | None, Node | None]:
    """The keys below ``key`` and the rest."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node, rest
    low, node.left = _split(node.left, key)
    return low, node


def _join(low: Node | None, high: Node | None) -> Node | None:
    if low is None or high is None:
        return low or high
    if low.rank > high.rank:
        low.right = _join(low.right, high)
        return low
    high.left = _join(low, high.left)
    return high


class Bins:
    """Open bins, searched by remaining room."""

    def __init__(self, rooms: list[int]) -> None:
        self.random, self.root = random.Random(1), None
        for number, room in enumerate(rooms):
            self.add(room, number)

    def add(self, room: int, number: int) -> None:
        low, high = _split(self.root, (room, number))
        self.root = _join(_join(low, Node((room, number), self.random.random())), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin (room, number) with the least room that holds ``size``."""
        node, found = self.root, None
        while node:
            if node.key >= (size, -1):
                node, found = node.left, node.key
            else:
                node = node.right
        if found:
            low, rest = _split(self.root, found)
            self.root = _join(low, _split(rest, (found[0], found[1] + 1))[1])
        return found


def best_fit(sizes: list[int], bins: int, capacity: int) -> list[int] | None:
    """The bin of each size (largest first), or None if ``bins`` of ``capacity`` don't hold them."""
    free, out = Bins([capacity] * bins), []
    for size in sizes:
        if (found := free.take_tightest(size)) is None:
            return None
        out.append(found[1])
        free.add(found[0] - size, found[1])
    return out


def pack(sizes: list[int], bins: int) -> list[int]:
    """The bin of each size, given largest first, so that the bins are near equal.

    A size of at least an even share of what is left has a bin of its own. The
    others are packed at the smallest capacity, found by bisection, that fits.
    """
    rest, own = sum(sizes), 0
    while own < min(bins - 1, len(sizes)) and sizes[own] * (bins - own) >= rest:
        rest -= sizes[own]
        own += 1
    sizes, out, bins = sizes[own:], list(range(own)), bins - own
    if not sizes:
        return out
    low, high = -(-rest // bins), -(-rest // bins) + sizes[0]
    packed = best_fit(sizes, bins, high)
    while low < high:
        middle = (low + high) // 2
        if found := best_fit(sizes, bins, middle):
            packed, high = found, middle
        else:
            low = middle + 1
    return out + [own + x for x in packed]


def shard_rows(docs: DataFrame, shards: int) -> DataFrame:
    """Each row's doc_id, size, text_crc32, shard and slot (its place in the shard, gapless from 0).

    The size is that of the text in UTF-8 and ``ROW_BYTES``. Rows with equal
    texts share a shard; null texts count as empty ones.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("group")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1, total // (shards * PARCELS))
    parcels = shards * PARCELS
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    large = stored(groups.where(F.col("size") > share), "large_groups")  # fewer than shards * PARCELS + PARCELS
    parcel = F.pmod(F.xxhash64("group"), F.lit(parcels))
    # large groups are few and bounded, so they are broadcast
    marked = rows.join(F.broadcast(large.select("group", F.lit(True).alias("is_large"))), "group", "left").withColumn(
        "item", F.when(F.col("is_large"), F.hex("group")).otherwise(parcel.cast("string")))
    items = sorted(((r["size"], r["item"]) for r in marked.groupBy("item").agg(F.sum("size").alias("size")).collect()),
                   key=lambda x: (-x[0], x[1]))
    found = pack([size for size, _ in items], shards)
    places = rows.sparkSession.createDataFrame(
        [(item, shard) for (_, item), shard in zip(items, found)], "item string, shard int")
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(NUMBERING_PARTS)).cast("int")
    placed = marked.join(F.broadcast(places), "item").select("doc_id", "size", "text_crc32", "shard", part.alias("part"))
    return numbered(stored(placed, "placed"))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (with shard and part) and their ``slot``: parts are numbered side by side, each from where the last ends."""
    counts = sorted((r["shard"], r["part"], r["count"]) for r in rows.groupBy("shard", "part").count().collect())
    before = accumulate((n for *_, n in counts), initial=0)
    begins, starts = {}, []
    for (shard, part, _), n in zip(counts, before):
        starts.append((shard, part, n - begins.setdefault(shard, n)))
    starts = rows.sparkSession.createDataFrame(starts, "shard int, part int, start long")  # at most shards * NUMBERING_PARTS
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("place", place).join(F.broadcast(starts), ["shard", "part"])
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("part", "place", "start"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    rows = shard_rows(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), 24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
