"""Whitening of embeddings with exact sums from bit planes.

Each entry becomes a whole number. Over many rows, the lowest bits of one dimension form
one long row of bits, its next bits another, and so on. The product of two dimensions,
summed over the rows, is then the number of common ones in each pair of their bit rows, times the two
bits' weights. So the sums are exact, whatever the order of the rows, and so is the centring, which is done in
whole numbers before the covariance becomes a matrix of doubles.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

#: An entry c becomes floor(SCALE * c) + OFFSET; SCALE * c is cut to +-LIMIT, so that all sums fit into 38 digits.
SCALE, OFFSET, LIMIT = 64, 1_000_000, 1 << 40
#: Components returned, and the share of all variance below which a component is rounding error.
COMPONENTS, LEAST_SHARE = 16, 1e-12
#: Rows whose bits are packed at a time.
BLOCK_ROWS = 1 << 15

SUMS = "i int, j int, total decimal(38,0)"


def whole_numbers(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with their entries as whole numbers in ``x``.

    Rows go if their vector is null, holds a null or non-finite entry, or has another
    length than most (of equally frequent lengths the longest counts).
    """
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    sound = vectors.where(F.col(column).isNotNull() & ~F.exists(column, bad) & (F.size(column) > 0))
    usual = sound.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    whole = lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))) + OFFSET
    return sound.where(F.size(column) == (usual.size if usual else 0)).withColumn("x", F.transform(column, whole))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """x.T @ x of non-negative whole numbers, as Python integers, from bits packed across rows."""
    rows, width = x.shape
    planes = max(1, int(x.max()).bit_length())
    bits = (x.T[None, :, :] >> np.arange(planes)[:, None, None]) & 1
    packed = np.packbits(bits.astype(np.uint8), axis=2)
    words = np.zeros((planes * width, -(-packed.shape[2] // 8) * 8), np.uint8)
    words[:, :packed.shape[2]] = packed.reshape(planes * width, -1)
    words = words.view(np.uint64)
    total = np.zeros((width, width), object)
    for plane in range(planes):
        for i in range(width):
            common = np.bitwise_count(words & words[plane * width + i]).sum(axis=1, dtype=np.int64).reshape(planes, width)
            total[i] += sum(common[k].astype(object) << (plane + k) for k in range(planes))
    return total


def exact_sums(fit: DataFrame) -> DataFrame:
    """Sums over the rows of ``fit`` (x): of x_i * x_j for i <= j, of x_i with j = -1, and the number of rows with i = j = -1."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, 0, 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                x = _matrix(batch.column(0).slice(start, BLOCK_ROWS))
                least = x.min(axis=0)
                moved, least = x - least, least.astype(object)  # small numbers have few bits
                here = np.array([int(s) for s in moved.sum(axis=0)], object)
                cross = np.outer(least, here)
                products = products + cross_products(moved) + cross + cross.T + len(x) * np.outer(least, least)
                sums, count = sums + here + len(x) * least, count + len(x)
        if count:
            width = len(sums)
            rows = [(-1, -1, count), *((i, -1, sums[i]) for i in range(width)),
                    *((i, j, products[i, j]) for i in range(width) for j in range(i, width))]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int32()),
                                              pa.array([Decimal(int(r[2])) for r in rows], pa.decimal128(38, 0))], ["i", "j", "total"])

    return fit.select("x").mapInArrow(partial, SUMS).groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total"))


def components(sums: dict[tuple[int, int], int]) -> tuple[int, list[int], np.ndarray, np.ndarray, float, float]:
    """Number of rows, sums, directions (one per column), their variances, all variance, and how far whitening is off.

    ``sums`` are those of ``exact_sums``. n*n times a covariance is n times the sum of products less the
    product of the sums: whole numbers, rounded once at the end.
    """
    n, width = sums[-1, -1], max(i for i, _ in sums) + 1
    totals = [sums[i, -1] for i in range(width)]
    covariance = np.empty((width, width))
    for i in range(width):
        for j in range(i, width):
            covariance[i, j] = covariance[j, i] = (n * sums[i, j] - totals[i] * totals[j]) / (n * n)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:COMPONENTS]
    trace = float(np.trace(covariance))
    order = order[variances[order] > LEAST_SHARE * trace]
    variances, directions = variances[order], directions[:, order]
    white = directions / np.sqrt(variances)
    error = np.abs(white.T @ covariance @ white - np.eye(len(order))).max(initial=0.0)
    return n, totals, directions, variances, trace, float(error)


def whitened(vectors: DataFrame) -> DataFrame:
    """The first components of each row of ``vectors`` (vec_id, embedding), scaled to unit variance.

    They are fitted to the distinct vectors of whole numbers, so copies have no weight.
    Returns one row per vector and component: vec_id, component (from 1, by falling variance), n (distinct
    vectors), deviation (the sum over dimensions of (n * x - sum) squared; null beyond 64 bits), whitened,
    explained (share of all variance) and identity_error (how far the whitened covariance is from the identity).
    Null and repeated vec_id are kept, other columns ignored. ``whole_numbers`` says which vectors take no part.
    There are fewer components if the vectors span fewer dimensions, so none for a single vector or an empty table.
    Only sums go to the driver: one for each pair of dimensions.
    """
    rows = stored(whole_numbers(vectors).select("vec_id", "x"), "whole_numbers")
    sums = {(r.i, r.j): int(r.total) for r in exact_sums(rows.select("x").distinct()).collect()}
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not sums:
        return rows.sparkSession.createDataFrame([], schema)
    n, totals, directions, variances, trace, error = components(sums)
    whole, part = (np.array([f(s, n) for s in totals], np.int64) for f in (int.__floordiv__, int.__mod__))
    count = len(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = _matrix(batch.column("x")) - whole
            values = (moved - part / n) @ directions / np.sqrt(variances)
            # n * x - sum = n * moved - part; sums wrap around at 64 bits, so they are right whenever the result fits
            apart = n * moved - part
            fits = ((n * moved.astype(float) - part) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(batch)), count))
            again = lambda column: np.tile(column, len(batch))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").cast(pa.int64()).take(each), pa.array(again(np.arange(1, count + 1, dtype=np.int32))),
                pa.array(np.full(len(each), n, np.int64)), deviation.take(each), pa.array(values.ravel()),
                pa.array(again(variances / trace)), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
