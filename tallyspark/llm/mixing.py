"""Mixing to target weights when documents belong to domains only in part.

A classifier learned from a labelled table gives each document its share in every
domain. Each document then gets a rate such that the expected tokens by domain
meet the targets, and the rates stay as near to 1 as they can. This least-squares
fit has one unknown per domain; its Newton steps need the domains' tokens and
overlaps, summed over all documents. The total is the smallest for
which no domain has to shrink, so documents are repeated and not dropped.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import free_name, stored, with_row_number

#: Labelled documents that the classifier learns from, at most.
MAX_ROWS = 6000
#: Buckets of hashed words in the classifier.
BUCKETS = 1 << 16
#: Factors on the evidence for a domain that are tried.
SHARPNESS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
#: Steps of the fit at most, and the relative error at which they end.
STEPS, TOLERANCE = 60, 1e-3

#: Target weights of the languages.
LANGUAGES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def bucket_of(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def learn_domains(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Log-probability of each word bucket in each domain, one row per bucket: bucket, w (an array by domain).

    ``labelled`` has text and domain; other domains and nulls are left out. Frequencies start at half a
    word in a domain of middling size, so a word that no domain has speaks for none.
    """
    words = labelled.where(F.col("domain").isin(domains)).select("domain", F.explode(words_of(F.col("text"))).alias("word"))
    sums = [F.sum(F.when(F.col("domain") == d, 1).otherwise(0)).alias(f"n{k}") for k, d in enumerate(domains)]
    counts = words.groupBy(bucket_of("word").alias("bucket")).agg(*sums)
    counts = stored(labelled.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
                    .join(counts, "bucket", "left").fillna(0), "word_counts")
    totals = counts.agg(*[F.sum(f"n{k}") for k in range(len(domains))]).first()
    least = 0.5 * len(domains) / max(1, sum(totals))
    return counts.select("bucket", F.array(*[
        F.log(F.col(f"n{k}") / max(1, totals[k]) + least) for k in range(len(domains))]).alias("w"))


def evidence(docs: DataFrame, weights: DataFrame, domains: list[str]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): row, doc_id, n_words and ``logs``, what speaks for each domain (an array).

    The evidence of n words counts as that of the square root of n, since words of a text are not
    independent.
    """
    words = with_row_number(docs.select("doc_id", "text")).select(
        "row", "doc_id", F.explode_outer(words_of(F.col("text"))).alias("word")).withColumn("bucket", bucket_of("word"))
    known = words.join(F.broadcast(weights), "bucket")  # BUCKETS rows
    sums = [F.sum(F.when(F.col("word").isNotNull(), F.col("w")[k])).alias(f"s{k}") for k in range(len(domains))]
    found = known.groupBy("row", "doc_id").agg(F.count("word").alias("n_words"), *sums)
    logs = F.array(*[F.coalesce(F.col(f"s{k}") / F.sqrt("n_words"), F.lit(0.0)) for k in range(len(domains))])
    return found.select("row", "doc_id", "n_words", logs.alias("logs"))


def shares(logs: str, sharpness: float) -> Column:
    """The part that a text has in each domain; one without words belongs to all alike."""
    odds = F.transform(logs, lambda x: F.exp((x - F.array_max(logs)) * sharpness))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, y: a + y))


def best_sharpness(labelled: DataFrame, weights: DataFrame, domains: list[str]) -> float:
    """The factor on the evidence under which the words of ``labelled`` (text, domain) are likeliest in their domains.

    The texts should not be those that ``weights`` were learned from. Without any the factor is 1.
    """
    own = F.array_position(F.array(*map(F.lit, domains)), F.col("doc_id")).cast("int")
    known = evidence(labelled.select(F.col("domain").alias("doc_id"), "text"), weights, domains).where("n_words > 0")
    loss = lambda by: F.sum(F.col("n_words") * F.log(F.greatest(F.element_at(shares("logs", by), own), F.lit(1e-12))))
    found = known.agg(*[loss(by) for by in SHARPNESS]).first()
    return 1.0 if found[0] is None else max(zip(found, SHARPNESS))[1]


def fit_rates(members: DataFrame, targets: list[float]) -> DataFrame:
    """``members`` with ``rate``: how often each document is to be used, from 0 up.

    A rate is 1 and the document's shares times one weight per domain, or 0 where that is
    negative. Domains without any tokens can't grow and are left out. Raises
    ValueError if no rates are found that meet the targets.
    """
    size = len(targets)
    share = [F.col("share")[k] for k in range(size)]
    rate = lambda weights: F.greatest(F.lit(0.0), sum((s * float(w) for s, w in zip(share, weights)), F.lit(1.0)))

    def sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Tokens by domain, overlaps of the domains in documents with a rate, and half the squared rates."""
        used = members.select("n_words", "share", rate(weights).alias("rate"))
        tokens = F.col("n_words") * F.col("rate")
        overlap = F.when(F.col("rate") > 0, F.col("n_words")).otherwise(0)
        found = used.agg(F.sum(tokens * F.col("rate")) / 2, *[F.sum(tokens * s) for s in share],
                         *[F.sum(overlap * a * b) for a in share for b in share]).first()
        found = np.array([x or 0.0 for x in found])
        return found[1:size + 1], found[size + 1:].reshape(size, size), found[0]

    weights = np.zeros(size)
    now, overlaps, squares = sums(weights)
    first = now
    fitted = [k for k in range(size) if targets[k] > 0 and first[k] > 0]
    if not fitted:
        return members.withColumn("rate", F.lit(1.0))
    wanted = np.array(targets) * max(first[k] / targets[k] for k in fitted)
    part = 1.0
    for _ in range(STEPS):
        missing = (wanted - now)[fitted]
        if max(abs(missing) / first[fitted]) <= TOLERANCE:
            return members.withColumn("rate", rate(weights))
        if part == 1.0:
            # a little more on the diagonal, for domains that can't be told apart
            step = np.zeros(size)
            step[fitted] = np.linalg.solve(overlaps[np.ix_(fitted, fitted)] + 1e-9 * np.diag(first[fitted]), missing)
        tried = weights + part * step
        then, overlaps_then, squares_then = sums(tried)
        gain = wanted[fitted] @ (tried - weights)[fitted] - (squares_then - squares)
        if gain >= 1e-4 * part * missing @ step[fitted]:
            weights, now, overlaps, squares, part = tried, then, overlaps_then, squares_then, 1.0
        else:
            part /= 2
    raise ValueError(f"no rates meet the targets {targets}; the nearest found give {(now / now.sum()).round(4).tolist()}")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its words, shares, rate and copies.

    ``labelled`` (text, domain) teaches the domains that ``targets`` weighs. ``copies``
    is the rate rounded up or down by a hash of the doc_id, so that copies meet the rates on average.
    A fifth of the labelled texts shows how sure the classifier may be. Domains without labelled
    text have no share in any document, and the other targets grow in proportion; without any, all rates are 1.
    """
    words = F.rlike("text", F.lit(r"[^\x20\x09-\x0D]"))
    labelled = stored(labelled.where(F.col("domain").isin(list(targets)) & words).select(
        "text", "domain", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held_out")), "labelled")
    domains = sorted(r.domain for r in labelled.where("NOT held_out").select("domain").distinct().collect())
    weights = learn_domains(labelled.where("NOT held_out"), domains or ["none"])
    sharpness = best_sharpness(labelled.where(F.col("held_out") & F.col("domain").isin(domains)), weights, domains) if domains else 1.0
    members = evidence(docs, weights, domains or ["none"]).withColumn("share", shares("logs", sharpness)).drop("logs")
    whole = sum(targets[d] for d in domains)
    rated = fit_rates(stored(members, "memberships"), [targets[d] / whole for d in domains] or [1.0])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    parts = [(F.col("share")[domains.index(d)] if d in domains else F.lit(0.0)).alias(f"share_{d}") for d in sorted(targets)]
    return rated.select("doc_id", "n_words", *parts, "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and language of at most ``MAX_ROWS`` documents that ``labels`` marks as good."""
    chosen = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(MAX_ROWS)
    return docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("lang").alias("domain"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rates with which all documents meet the target weights of the languages."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return mix(docs, labelled_languages(docs, labels), LANGUAGES)


def mix_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, each as often as its language's target weight asks for, at least once.

    Texts that are null or have no words count for no language. Rows that repeat a doc_id get the same number
    of copies; columns of any other name are kept as they are.
    """
    times, key = free_name(docs, "times"), free_name(docs, "key")
    rates = mix(docs, labelled_languages(docs, spark.read.parquet(f"{folder}/labels.parquet")), LANGUAGES)
    copies = rates.groupBy("doc_id").agg(F.greatest(F.lit(1), F.max("copies")).alias(times))
    repeated = docs.join(copies.withColumnRenamed("doc_id", key), F.col("doc_id").eqNullSafe(F.col(key)))
    return repeated.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)
