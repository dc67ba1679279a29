"""Token counts of whole texts from tries of pre-tokens.

A worker puts the distinct pre-tokens of its texts into a trie. The forward pass
over a word's positions is done once for each prefix that words share, and the
count at a word's end is kept for its next occurrence. Nothing is shuffled, and both the
trie and the kept counts start anew at a fixed size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.pieces import PRETOKEN, Pieces, PrefixTrie, default_model, marked

#: Words whose counts a worker keeps, at most.
KEPT_WORDS = 800_000


class WordCounts(dict):
    """Number of ids by word, worked out at the first look."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces, self.trie = pieces, PrefixTrie(pieces)

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(parts := self.pieces.parts(word)) > 1:
            count = sum(map(self.__getitem__, parts))
        else:
            node = self.trie.insert(word)  # may start a new trie
            count = self.trie.counts[node]
        self[word] = count
        return count


class Counter:
    """A vocabulary with the counts that a worker keeps from task to task."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces

    @cached_property
    def counts(self) -> WordCounts:
        return WordCounts(self.pieces)


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_words and n_tokens of each row of ``docs`` (doc_id, text) under the SentencePiece file ``model``.

    The count is that of the ids that the file's own encoder gives, without
    marks for beginning and end. A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Counter(Pieces.read(model)))  # a vocabulary of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, words_of = shared.value.counts, re.compile(PRETOKEN).findall
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = words_of(marked(text.as_py() or ""))
                words.append(len(found))
                tokens.append(sum(map(counts.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), default_model())
