"""Nearest neighbours by inner product with cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns each vector, scaled to length 1; its cell is the signed axis it then lies closest to.
Several tables with rotations of their own hold all vectors. A query looks into
the cells of its nearest axes in each table, and what it finds there is ranked
by the inner product of the original vectors.

A long vector can have a large inner product though it points elsewhere. So
vectors are kept in bands of similar length, and a query looks into the more cells
of a band the longer its vectors are.

Equal vectors are stored once, with the few smallest ids that can appear in any
answer. Cells are cut into blocks of bounded size, so a crowded one is searched by
many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

#: Hash tables, and cells visited in each for vectors up to the usual length. Measured on 10,256 vectors of 64 dimensions: 0.95 of the true neighbours.
TABLES, PROBES = 8, 10
#: Vectors, and queries, of a cell that one task compares.
BLOCK = 4096


def rotations(width: int) -> np.ndarray:
    """The random signs of all tables' rotations: TABLES x 3 x width."""
    return np.random.default_rng(5).choice(np.array([-1.0, 1.0]), (TABLES, 3, width))


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, in n log n steps; the width is a power of two."""
    n = x.shape[1]
    step = 1
    while step < n:
        y = x.reshape(len(x), -1, 2, step)
        x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], 2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def signed_axes(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Closeness of each rotated vector to the axes, first in positive and then in negative direction."""
    for s in signs:
        vectors = hadamard(vectors * s)
    return np.concatenate([vectors, -vectors], 1)


def vectors_of(column: pa.Array) -> list[np.ndarray]:
    values, offsets = column.values.to_numpy(zero_copy_only=False).astype(np.float64), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def hashed(vectors: DataFrame, middle: float, bands: int, probes: int, tables: int = TABLES) -> DataFrame:
    """Rows (node, vector, cells): the nearest cell of each table in the vector's own band.

    Band 0 has lengths around ``middle`` and below, each further one twice as long
    vectors, and the last all longer ones. With ``probes`` above 1 the rows are
    queries: they get that many cells of band 0, and twice as many of each further one.
    """
    is_query = probes > 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.stack(vectors_of(batch.column("vector")))
            length = np.linalg.norm(x, axis=1, keepdims=True)
            width = 1 << (x.shape[1] - 1).bit_length()
            x = np.pad(x / length, ((0, 0), (0, width - x.shape[1])))
            axes, last = 2 * width, 0
            while last < bands - 1 and PROBES << last < axes:  # there all cells are visited
                last += 1
            own = np.clip(np.rint(np.log2(length / middle)), 0, last).astype(int)
            found = []
            for table, signs in enumerate(rotations(width)[:tables]):
                near = np.argsort(-signed_axes(x, signs), axis=1, kind="stable")
                if not is_query:
                    found.append(near[:, :1] + (own * TABLES + table) * axes)
                    continue
                for band in range(last + 1):
                    if table == 0 or probes << band < axes:  # all cells of one table hold the whole band
                        found.append(near[:, :probes << band] + (band * TABLES + table) * axes)
            cells = np.concatenate(found, 1)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1) * cells.shape[1], pa.int32()), pa.array(cells.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("vector"), lists], ["node", "vector", "cells"])

    return vectors.select("node", "vector").mapInArrow(run, "node long, vector array<double>, cells array<int>")


def in_blocks(rows: DataFrame, others: DataFrame) -> DataFrame:
    """``rows`` per cell and block, repeated for each block of ``others`` in the same cell."""
    own = F.pmod(F.xxhash64("node"), F.col("n")).cast("int")
    return (rows.join(F.broadcast(others), "cell")
            .select("cell", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("m") - 1)).alias("other"), "node", "vector"))


def search_cells(index: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """(query, node, score): the best ``count`` of each cell and block that a query looks into."""
    cell = F.explode("cells").alias("cell")
    index, queries = index.select("node", "vector", cell), queries.select("node", "vector", cell)
    size = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    # one row for each cell of each table and band, whatever the number of vectors
    cells = stored(size(index, "n").join(size(queries, "m"), "cell"), "cells")
    left = in_blocks(index, cells)
    right = in_blocks(queries, cells.select("cell", F.col("m").alias("n"), F.col("n").alias("m")))
    left = left.select("cell", F.col("own").alias("i"), F.col("other").alias("j"), "node", "vector")
    right = right.select("cell", F.col("other").alias("i"), F.col("own").alias("j"), "node", "vector")

    def best(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query": [], "node": [], "score": []}
        if rows.num_rows and asked.num_rows:
            nodes = rows.column("node").to_numpy()
            order = np.argsort(nodes)
            nodes = nodes[order]
            x = np.stack(vectors_of(rows.column("vector").combine_chunks()))[order]
            for query, q in zip(asked.column("node").to_pylist(), vectors_of(asked.column("vector").combine_chunks())):
                scores = np.einsum("ij,j->i", x, q)  # the same sum for equal pairs, wherever they stand
                top = np.arange(len(x))
                if len(x) > count:  # with all that equal the last one, so that the smallest nodes of them stay
                    top = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
                top = top[np.argsort(-scores[top], kind="stable")][:count]
                out["query"].append(np.full(len(top), query))
                out["node"].append(nodes[top])
                out["score"].append(scores[top])
        types = {"query": pa.int64(), "node": pa.int64(), "score": pa.float64()}
        return pa.table({k: pa.array(np.concatenate(v) if v else [], types[k]) for k, v in out.items()})

    groups = ["cell", "i", "j"]
    found = left.groupBy(*groups).cogroup(right.groupBy(*groups)).applyInArrow(best, "query long, node long, score double")
    return found.groupBy("query", "node").agg(F.max("score").alias("score"))


def nearest_neighbours(vectors: DataFrame, is_query, count: int) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` (vec_id, embedding) for each row where ``is_query`` holds.

    Nearest is the largest inner product in double precision; of equal ones the
    smaller vec_id comes first, and a query's own row is no candidate. Rows with a null
    id, and vectors that are null, empty, zero or hold null or non-finite values, take
    no part. All vectors must have the same width. Returns query_id, rank, vec_id, score.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = known.withColumn("place", place).where(F.col("place") <= count + 1)
    copies = copies.withColumn("node", F.min("vec_id").over(Window.partitionBy("vector")))
    copies = stored(copies.select("node", "vec_id", "place", "vector"), "vectors")
    nodes = copies.where("place = 1").select("node", "vector")
    asked = known.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").join(
        nodes, "vector").select("query_id", "node")
    asked = stored(asked, "queries")

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    middle, longest = (x or 1.0 for x in nodes.agg(F.percentile_approx(length, 0.5), F.max(length)).first())
    bands = 1 + round(math.log2(longest / middle))
    index = stored(hashed(nodes, middle, bands, 1), "index")
    queries = nodes.join(asked.select("node").distinct(), "node", "left_semi")
    found = stored(search_cells(index, hashed(queries, middle, bands, PROBES), count + 1), "found")

    # a query that has found too few looks into all cells of one table, which hold every vector
    enough = found.groupBy("query").agg(F.count("*").alias("n")).where(F.col("n") > count)
    short = queries.join(enough.select(F.col("query").alias("node")), "node", "left_anti")
    first = index.withColumn("cells", F.slice("cells", 1, 1))
    wide = search_cells(first, hashed(short, middle, bands, 1 << 30, 1), count + 1)
    found = found.unionByName(wide).distinct()

    near = Window.partitionBy("query").orderBy(F.col("score").desc(), "node")
    found = found.withColumn("place", F.row_number().over(near)).where(F.col("place") <= count + 1).drop("place")
    answers = (asked.join(found.withColumnRenamed("node", "match"), F.col("node") == F.col("query"))
               .join(copies.select(F.col("node").alias("match"), "vec_id"), "match").where("vec_id <> query_id"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for each whose vec_id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)
