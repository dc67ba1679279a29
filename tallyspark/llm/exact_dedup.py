"""Exact duplicates by recipes of content-defined chunks.

A text without its white space is cut after punctuation marks, so a cut depends
on the words around it and not on its distance from the start. Each chunk gets a
128-bit identifier. One shuffle of the distinct chunks proves that no two of
them share an identifier; from then on a text is its recipe, the list of its
chunks' identifiers, and long texts need not be moved or compared again.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import free_name, stored, with_row_number

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: 512 to 4,096 characters that end with punctuation, or what is left.
CHUNK = r"(?s).{511,4095}?\p{Po}|.{1,4096}"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def chunk_id(chunk: Column, seed: int) -> Column:
    """Identifier of a chunk: two 64-bit hashes under different seeds."""
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def verified_seed(texts: DataFrame) -> int:
    """The first seed under which all distinct chunks of ``texts`` (column ``whole``) have identifiers of their own."""
    chunks = texts.select(F.explode(F.regexp_extract_all("whole", F.lit(CHUNK), F.lit(0))).alias("chunk"))
    for seed in count():
        distinct = chunks.groupBy(chunk_id(F.col("chunk"), seed).alias("id"), "chunk").agg(F.lit(1).alias("one"))
        if distinct.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
            return seed


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its group of equal texts.

    Texts are equal if they are identical without white space. Of a group the
    row with the most characters stays, then the one with the smallest doc_id
    (null first), then any one of repeated rows. Returns doc_id, keep_id (doc_id
    of the row that stays), group_size, kept, text_sha256 (of the text without
    white space) and ``stays``, true for exactly one row of each group even if
    its doc_id is repeated.
    """
    texts = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("length"),
                        normalised(F.col("text")).alias("whole"))
    seed = verified_seed(texts)
    recipe = F.transform(F.regexp_extract_all("whole", F.lit(CHUNK), F.lit(0)), lambda c: chunk_id(c, seed))
    rows = stored(with_row_number(texts.select(
        "doc_id", "length", recipe.alias("recipe"), F.sha2("whole", 256).alias("text_sha256"))), "recipes")
    best = F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id", "row"))
    groups = rows.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "text_sha256",
        (F.col("row") == F.col("best.row")).alias("stays"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for it: doc_id, keep_id, group_size, kept, text_sha256."""
    return duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet")).drop("stays")


def drop_exact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    Only the identifiers of rows that go are matched with the texts. Rows that
    repeat both doc_id and text are few and are thinned out apart. Null texts count as empty; columns of any
    other name are kept as they are.
    """
    name, place = free_name(docs, "key"), free_name(docs, "place")
    key = F.struct("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    verdicts = (duplicate_groups(docs).groupBy(F.struct("doc_id", "text_sha256").alias(name))
                .agg(F.max("stays").alias("stays"), F.count("*").alias("n")))
    verdicts = stored(verdicts.where(~F.col("stays") | (F.col("n") > 1)), "dropped")
    keyed = docs.withColumn(name, key)
    single = keyed.join(verdicts.select(name), name, "left_anti")
    order = Window.partitionBy(name).orderBy(F.char_length("text").desc())
    repeated = (keyed.join(verdicts.where("stays").select(name), name, "left_semi")
                .withColumn(place, F.row_number().over(order)).where(F.col(place) == 1))
    return single.select(*docs.columns).unionByName(repeated.select(*docs.columns))
