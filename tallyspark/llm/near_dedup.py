"""Near duplicates by MinHash with tensored banding.

A table key normally needs minhashes of its own. Here two small collections of
``BANDS`` bands are computed, each band a hash of ``BAND_ROWS`` minhashes, and
every pair of a band from either collection is a table key: 2 * BANDS bands
give BANDS**2 tables. Two texts of similarity s share a key with probability
(1 - (1 - s**BAND_ROWS)**BANDS)**2, which is 0.992 at 0.75 and 0.9998 at 0.85.

Texts with equal shingle sets count as one from the start. Each text is first
compared with one other only, the smallest that it shares a key with, which joins most
groups of n near copies by n - 1 pairs. Texts that are then in other groups than the
smallest of one of their keys are compared with it, and where a key still holds
different groups, their members with each other, as far as their parity bits allow a link.
Every link is confirmed on the full sets.

Parity bits: each shingle flips one of ``64 * PARITY_WORDS`` bits of its text. Shingles that two
texts share cancel out, so the texts differ in at least as many shingles as in bits. A pair with
too many different bits can't be similar enough; no link is lost by leaving it out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.components import smallest_reachable
from tallyspark.llm.storage import stored
from tallyspark.llm.words import mix, shingle_hashes, text_blocks, word_hashes

SHINGLE_WORDS = 5
#: Links need this percentage of shared shingles.
SIMILAR_PERCENT = 75
BANDS, BAND_ROWS = 10, 3
#: A power of two.
PARITY_WORDS = 16

_random = np.random.default_rng(11)
MASKS = _random.integers(0, 2**63, 2 * BANDS * BAND_ROWS, dtype=np.uint64)
FACTORS = _random.integers(0, 2**63, 2 * BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, shingles, offsets): the distinct shingle hashes of each text, sorted."""
    for row, data, offsets in text_blocks(column):
        shingles, first = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]
        yield row, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])


def bands_of(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The bands of each set (all non-empty), one row per set."""
    least = np.stack([np.minimum.reduceat((shingles ^ mask) * factor, starts) for mask, factor in zip(MASKS, FACTORS)], 1)
    bands = np.zeros((len(starts), 2 * BANDS), np.uint64)
    for k in range(BAND_ROWS):
        bands = mix(bands + least[:, k::BAND_ROWS])
    return mix(bands + np.arange(2 * BANDS, dtype=np.uint64))


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and bands of each text's shingle set; an empty set has no bands."""
    for batch in batches:
        for row, shingles, offsets in shingle_sets(batch.column("text")):
            sizes = np.diff(offsets)
            full = sizes > 0
            prints = np.zeros((2, len(sizes)), np.uint64)
            bands = np.zeros((0, 2 * BANDS), np.uint64)
            if full.any():
                starts = offsets[:-1][full]
                prints[0, full] = np.add.reduceat(shingles, starts)
                prints[1, full] = np.add.reduceat(mix(shingles + np.uint64(1)), starts)
                bands = bands_of(shingles, starts)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(full * 2 * BANDS)]), pa.int32()), pa.array(bands.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(sizes)), pa.array(sizes, pa.int64()),
                 pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)), lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def parity_bits(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``PARITY_WORDS`` words of parity bits for each set, one row per set."""
    word = (shingles >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    bit = np.uint64(1) << (shingles & np.uint64(63))
    rows = np.zeros((len(offsets) - 1, PARITY_WORDS), np.uint64)
    for k in range(PARITY_WORDS):
        so_far = np.zeros(len(shingles) + 1, np.uint64)
        np.bitwise_xor.accumulate(np.where(word == k, bit, np.uint64(0)), out=so_far[1:])
        rows[:, k] = so_far[offsets[1:]] ^ so_far[offsets[:-1]]
    return rows


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's whole shingle set, and its parity bits."""
    for batch in batches:
        for row, shingles, offsets in shingle_sets(batch.column("text")):
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
            bits = parity_bits(shingles, offsets).ravel().view(np.int64)
            parity = pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1) * PARITY_WORDS, pa.int32()), pa.array(bits))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(lists)), lists, parity],
                                             ["doc_id", "shingles", "parity"])


def may_be_similar(size: str, other_size: str, parity: str, other_parity: str) -> F.Column:
    """False only for pairs whose sizes or parity bits rule a link out."""
    n, m = F.col(size), F.col(other_size)
    differ = sum(F.bit_count(F.col(parity)[k].bitwiseXOR(F.col(other_parity)[k])) for k in range(PARITY_WORDS))
    return ((100 * F.least(n, m) >= SIMILAR_PERCENT * F.greatest(n, m))
            & ((100 + SIMILAR_PERCENT) * differ <= (100 - SIMILAR_PERCENT) * (n + m)))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    small, large = F.least(F.size("of_a"), F.size("of_b")), F.greatest(F.size("of_a"), F.size("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b").where(100 * small >= SIMILAR_PERCENT * large)
            .where(100 * shared >= SIMILAR_PERCENT * (small + large - shared)).select("a", "b"))


def across_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ends are not in one of ``groups`` (node, component)."""
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
    known = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
    return known.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id: long, text): n_shingles, component_id and kept.

    Words are what stands between white space, with A-Z as a-z; a shingle is five
    words in a row, or all words of a shorter text. Documents are linked if they
    share 75 % of the shingles of both; ``component_id`` is the smallest doc_id
    reachable over links. Texts that are null, empty or only white space are
    linked with nothing. Rows that repeat a doc_id count as one document, linked
    through any of their texts.
    """
    rows = stored(docs.select("doc_id", "text").mapInArrow(sketch, SKETCH), "sketches")
    known = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    of_set = ["set_a", "set_b", "n_shingles"]
    firsts = known.groupBy(*of_set).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    equal = known.join(firsts.drop("bands"), of_set).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))

    half = lambda start: F.slice("bands", start, BANDS)
    keys = F.flatten(F.transform(half(1), lambda a: F.transform(half(BANDS + 1), lambda b: F.xxhash64(a, b))))
    tables = firsts.select("node", F.explode(keys).alias("key"))
    hubs = tables.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").drop("last")
    members = stored(tables.join(hubs, "key"), "candidates")

    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(nodes, "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(full_sets, "doc_id long, shingles array<long>, parity array<long>"), "shingles")
    to_hub = members.where("node > hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    closest = to_hub.groupBy("a").agg(F.min("b").alias("b"))
    links = stored(confirmed(closest, sets).unionByName(equal.where("a > b")), "near_links")
    groups = stored(smallest_reachable(links), "near_groups")

    apart = across_groups(to_hub, groups)
    links = links.unionByName(stored(confirmed(apart, sets), "near_links"))
    groups = stored(smallest_reachable(links), "near_groups")

    of_node = firsts.select("node", "n_shingles").join(groups, "node", "left").select(
        "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    placed = members.where("node > hub").select("key", "node").join(of_node, "node")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = stored(placed.join(mixed.select("key"), "key", "left_semi")
                  .join(sets.select(F.col("doc_id").alias("node"), "parity"), "node"), "open_candidates")
    other = left.select("key", F.col("node").alias("b"), F.col("component").alias("other"),
                        F.col("n_shingles").alias("n_other"), F.col("parity").alias("parity_other"))
    rest = left.join(other, "key").where("node > b AND component <> other").where(
        may_be_similar("n_shingles", "n_other", "parity", "parity_other"))
    more = stored(confirmed(rest.select(F.col("node").alias("a"), "b").distinct(), sets), "near_links")
    if not more.isEmpty():
        groups = stored(smallest_reachable(links.unionByName(more)), "near_groups")
    return (rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def drop_near(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller doc_id; one of each group stays."""
    gone = near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
