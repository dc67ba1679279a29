"""Quality scores: logistic regression over hashed word n-grams.

Features are single words and pairs of neighbouring words, hashed into
``2**BITS`` buckets; a run of signs such as ``***`` is a word of its own, and all
pairs of a word with itself share one bucket. A text's value for a bucket is its
count over the square root of the number of n-grams. The weights are fitted by
follow-the-regularised-leader (proximal) updates, one labelled text at a time,
which leaves rarely useful buckets at exactly zero.

Fitting uses at most ``max_rows`` labelled texts and runs in one task; scoring is
one pass over the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import free_name
from tallyspark.llm.words import KIND, mix, text_blocks, word_hashes

BITS = 18
#: Labelled texts used for fitting, at most.
MAX_ROWS = 6000
EPOCHS = 3
#: Step size, its damping, and the L1 penalty of the updates.
ALPHA, BETA, L1 = 2.0, 1.0, 1e-3
#: Bucket of every pair of a word with itself.
REPEATED = 0x3039 << 2


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The buckets of each text's n-grams, repeated as often as they occur."""
    words, first = word_hashes(data, offsets, KIND)
    single = (words >> np.uint64(64 - BITS)).astype(np.int32)
    pairs = (mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(64 - BITS)).astype(np.int32)
    pairs[words[1:] == words[:-1]] = REPEATED
    for a, b in zip(first[:-1], first[1:]):
        yield np.concatenate([single[a:b], pairs[a:max(a, b - 1)]])


class Leader:
    """Weights by follow-the-regularised-leader updates; the last one is the intercept."""

    def __init__(self) -> None:
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) * ALPHA / (BETA + np.sqrt(self.n[at]))

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(x @ w, -35, 35))) - label) * x
        n = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(n) - np.sqrt(self.n[at])) / ALPHA * w
        self.n[at] = n


def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the weights fitted to rows (text, label), taken in order."""
    rows = []
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for row, data, offsets in text_blocks(batch.column("text")):
            for k, buckets in enumerate(ngram_buckets(data, offsets)):
                at, counts = np.unique(buckets, return_counts=True)
                x = np.append(counts / np.sqrt(max(1, len(buckets))), 1).astype(np.float32)
                rows.append((np.append(at, 1 << BITS).astype(np.int32), x, labels[row + k]))
    model = Leader()
    for _ in range(EPOCHS):
        for at, x, label in rows:
            model.learn(at, x, label)
    yield pa.RecordBatch.from_pydict({"weights": [model.weights().astype(np.float32).tobytes()]})


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> np.ndarray:
    """Weights fitted to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) marks.

    At most ``max_rows`` labels are used, those whose id has the smallest hash.
    Null ids, labels and texts are left out; of several labels of one id the
    largest counts, and of several texts the first by hash. Without any labelled
    text all weights are 0, so every score is 0.5.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).groupBy("doc_id")
              .agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # max_rows bounds the broadcast
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
            .withColumn("order", F.xxhash64("text")).dropDuplicates(["doc_id"]))
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "order").select("text", "label")
    fitted = ordered.mapInArrow(fit, "weights binary").first()
    return np.frombuffer(fitted["weights"], np.float32) if fitted else np.zeros((1 << BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``, the probability of label 1, from each whole text.

    A null or empty text has no n-grams; its score is that of the intercept.
    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 2**BITS numbers
    docs = docs.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value.astype(np.float64)
        for batch in batches:
            out = np.empty(batch.num_rows)
            for row, data, offsets in text_blocks(batch.column("text")):
                for k, buckets in enumerate(ngram_buckets(data, offsets), row):
                    out[k] = w[buckets].sum() / np.sqrt(max(1, len(buckets))) + w[-1]
            out = 1 / (1 + np.exp(-np.clip(out, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, name])

    return docs.mapInArrow(score, docs.withColumn(name, F.lit(0.0)).schema)


def held_out(doc_id: Column) -> Column:
    """True for the third of ids whose labels are kept for measuring: CRC-32 of the id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose quality score is at least 0.5, as they are.

    Null texts are scored as empty ones and repeated rows alike; columns of any other name are kept.
    """
    name = free_name(docs, "quality_score")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = fit_quality(docs, labels)
    return score_quality(docs, weights, name).where(F.col(name) >= 0.5).select(*docs.columns)
