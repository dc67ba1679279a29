"""SentencePiece ids of texts, and texts of ids.

Words are encoded in a lattice held in tables: all substrings up to the longest
piece are exploded and joined to the piece table, which gives the lattice's
edges; neighbouring edges that the merges would not leave apart are ruled out;
and the edges of a word, grouped and in order, are folded position by position into its best
path.

The ids of the ``COMMON_WORDS`` most frequent words, if not overlong, come from the lattice and are
broadcast, a table of fixed size. The other words of a text, mostly seen once, are encoded
inside the task, so that no text is moved.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.pieces import BLANK, PRETOKEN, Pieces, PrefixTrie, default_model, marked
from tallyspark.llm.storage import stored

#: Words encoded by the lattice and broadcast.
COMMON_WORDS = 50_000
#: Characters of the longest such word. A lattice row repeats its word, so longer ones are left to the tasks.
LONGEST_WORD = 64
#: Words whose ids a worker keeps besides, at most.
KEPT_WORDS = 300_000


def word_frequencies(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs``: word, n."""
    text = F.concat(F.lit(BLANK), F.replace(F.col("text"), F.lit(" "), F.lit(BLANK)))
    words = F.regexp_extract_all(text, F.lit(PRETOKEN), F.lit(0))
    return docs.where("text <> ''").select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def lattice_edges(words: DataFrame, pieces: Pieces) -> DataFrame:
    """The edges (start, end, piece, ids, score) of each word; a character without a piece has an edge of its own."""
    spark = words.sparkSession
    table = spark.createDataFrame([(p, [pieces.ids[p]], pieces.scores[p]) for p in sorted(pieces.usable)],
                                  "piece string, ids array<int>, score double")
    length = F.char_length("word")
    start = F.explode(F.sequence(F.lit(1), length)).alias("start")
    spans = words.select("word", start).select(
        "word", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(pieces.longest), length - F.col("start") + 1))).alias("long"))
    spans = spans.select("word", (F.col("start") - 1).alias("start"), (F.col("start") - 1 + F.col("long")).alias("end"),
                         F.substring("word", F.col("start"), F.col("long")).alias("piece"))
    found = spans.join(F.broadcast(table), "piece", "left").where("ids IS NOT NULL OR end = start + 1")
    if not pieces.byte_ids:
        fallback = F.array(F.lit(pieces.unknown))
    else:  # the UTF-8 bytes of the character, as ids that follow each other
        code = F.hex(F.encode("piece", "UTF-8"))
        fallback = F.transform(F.sequence(F.lit(1), F.char_length(code), F.lit(2)), lambda k: (
            F.conv(F.substring(code, k, F.lit(2)), 16, 10).cast("int") + pieces.byte_ids[0]))
    return found.select("word", "start", "end", "piece", F.coalesce("ids", fallback).alias("ids"),
                        F.coalesce("score", F.lit(-1e6)).alias("score"))


def with_followed(edges: DataFrame, pieces: Pieces) -> DataFrame:
    """``edges`` with ``after``: the pieces that each may follow in its word (null: at the start)."""
    before = edges.select("word", F.col("end").alias("start"), F.col("piece").alias("left"))
    pairs = stored(edges.where("start > 0").select("word", "start", "end", "piece").join(before, ["word", "start"]), "pairs")
    shared = edges.sparkSession.sparkContext.broadcast(pieces)

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = map(shared.value.stay_apart, batch.column("left").to_pylist(), batch.column("piece").to_pylist())
            yield batch.filter(pa.array(kept, pa.bool_()))

    allowed = pairs.select("left", "piece").distinct().mapInArrow(apart, "left string, piece string")
    after = (pairs.join(allowed, ["left", "piece"]).groupBy("word", "start", "end")
             .agg(F.collect_list("left").alias("after")))  # no more than there are pieces with one end
    return edges.join(after, ["word", "start", "end"], "left").where("start = 0 OR after IS NOT NULL")


def best_path(edges: Column, length: Column) -> Column:
    """The ids on the best way through a word's ``edges``, which are in order of their starts.

    The fold keeps for each position the best score, last piece and ids up to it.
    """
    state = "struct<score:double,last:string,ids:array<int>>"
    first = F.struct(F.lit(0.0).alias("score"), F.lit("").alias("last"), F.array().cast("array<int>").alias("ids")).cast(state)
    begin = F.concat(F.array(first), F.array_repeat(F.lit(None).cast(state), length))

    def step(reached: Column, edge: Column) -> Column:
        before, now = F.get(reached, edge["start"]), F.get(reached, edge["end"])
        score = before["score"] + edge["score"]
        better = before.isNotNull() & (now.isNull() | (score > now["score"])) & (
            (edge["start"] == 0) | F.array_contains(edge["after"], before["last"]))
        new = F.struct(score.alias("score"), edge["piece"].alias("last"), F.concat(before["ids"], edge["ids"]).alias("ids"))
        return F.when(better, F.transform(reached, lambda x, k: F.when(k == edge["end"], new.cast(state)).otherwise(x))).otherwise(reached)

    return F.element_at(F.aggregate(edges, begin, step), -1)["ids"]


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """The ids of each distinct ``word``, from the lattice in tables."""
    edges = stored(lattice_edges(words, pieces), "edges")
    of_word = with_followed(edges, pieces).groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "piece", "ids", "score", "after"))).alias("edges"))
    return of_word.select("word", best_path(F.col("edges"), F.char_length("word")).alias("ids"))


class WordIds(dict):
    """Ids by word, as bytes of 32-bit integers: the common ones, and others worked out at the first look."""

    def __init__(self, pieces: Pieces, common: dict[str, bytes]) -> None:
        super().__init__(common)
        self.common = common
        self.encode = pieces.encode if pieces.merges else PrefixTrie(pieces).encode

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.encode(word)).tobytes()
        if len(word) <= LONGEST_WORD:
            if len(self) >= len(self.common) + KEPT_WORDS:
                self.clear()
                self.update(self.common)
            self[word] = ids
        return ids


class Encoder:
    """A vocabulary with the ids of common words, and those that a worker keeps from task to task."""

    def __init__(self, pieces: Pieces, common: pa.Table) -> None:
        self.pieces, self.common = pieces, common

    @cached_property
    def ids(self) -> WordIds:
        ids = (np.array(x, np.int32).tobytes() for x in self.common.column("ids").to_pylist())
        return WordIds(self.pieces, dict(zip(self.common.column("word").to_pylist(), ids)))


def encoder(docs: DataFrame, model: str) -> Broadcast[Encoder]:
    """An encoder for the texts of ``docs``, on every executor."""
    pieces = Pieces.read(model)
    common = word_frequencies(docs).where(F.char_length("word") <= LONGEST_WORD).orderBy(F.col("n").desc(), "word").limit(COMMON_WORDS).select("word")
    encoded = encode_words(stored(common, "common_words"), pieces).toArrow()  # COMMON_WORDS rows at most
    return docs.sparkSession.sparkContext.broadcast(Encoder(pieces, encoded))


def with_ids(batches: Iterator[pa.RecordBatch], ids: WordIds) -> Iterator[pa.RecordBatch]:
    """``batches`` with the ids of their texts."""
    ids_of, words_of = ids.__getitem__, re.compile(PRETOKEN).findall
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            rows = [b"".join(map(ids_of, words_of(marked(text.as_py() or "")))) for text in part.column("text")]
            offsets = np.cumsum([0, *map(len, rows)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)),
                                             mask=part.column("text").is_null())
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "token_ids"])


def with_texts(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    """``batches`` with the texts of their ids. Bytes that are no UTF-8 are replaced."""
    spelled = [" \N{DOUBLE QUESTION MARK} ".encode()] * (max([*pieces.ids.values(), *pieces.byte_ids]) + 2)  # the last: unknown
    for piece, i in pieces.ids.items():
        spelled[i] = piece.replace(BLANK, " ").encode()
    for byte, i in enumerate(pieces.byte_ids):
        spelled[i] = bytes([byte])
    table = pa.array(spelled, pa.large_binary())
    for batch in batches:
        lists = batch.column("token_ids")
        ids = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
        ids = np.where((ids < 0) | (ids >= len(table)), len(table) - 1, ids)
        offsets = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
        pieces_of = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), table.take(pa.array(ids)), mask=lists.is_null())
        joined = pc.binary_join(pieces_of, pa.scalar(b"", pa.large_binary()))
        try:
            texts = pc.utf8_slice_codeunits(joined.cast(pa.large_string()), 1).cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([None if x is None else x.decode("utf-8", "replace")[1:] for x in joined.to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])


IDS, TEXT = T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of each whole text under the SentencePiece file ``model``.

    They are those of the file's own encoder, without marks for beginning and
    end. A null text has null, an empty one no ids. A column named
    ``token_ids`` is replaced.
    """
    shared, docs = encoder(docs, model), docs.drop("token_ids")
    return docs.mapInArrow(lambda batches: with_ids(batches, shared.value.ids), T.StructType([*docs.schema.fields, IDS]))


def decode(rows: DataFrame, model: str) -> DataFrame:
    """``rows`` with ``decoded``, the text of their ``token_ids``; null ids give null."""
    shared, rows = rows.sparkSession.sparkContext.broadcast(Pieces.read(model)), rows.drop("decoded")
    return rows.mapInArrow(lambda batches: with_texts(batches, shared.value), T.StructType([*rows.schema.fields, TEXT]))


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, as ``encode`` and then ``decode`` give them, in one pass."""
    shared, docs = encoder(docs, model), docs.drop("token_ids", "decoded")

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return with_texts(with_ids(batches, shared.value.ids), shared.value.pieces)

    return docs.mapInArrow(both, T.StructType([*docs.schema.fields, IDS, TEXT]))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as ids, and whether these decode to the same text: doc_id, token_ids, n_tokens, same_text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, default_model()).select(
        "doc_id", "token_ids", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"),
        F.col("text").eqNullSafe(F.col("decoded")).alias("same_text"))


def encode_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their ids in place of their texts."""
    return encode(docs, default_model()).drop("text")
