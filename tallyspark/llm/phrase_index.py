"""Benchmark passages in a corpus, found through a positional inverted index.

The index holds where each word of the test items stands in the documents. To
find a window of an item, the lists of its two rarest words are shifted by the
words' places in the item and intersected; the few places left are then looked
up for all other words. So frequent words cost one pass over the index, and the
texts are read once. All steps are joins and groupings of table rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored, with_row_number
from tallyspark.llm.url_filter import LOWER, UPPER

#: Words in a window, and how many places a word may be off in a proximity match.
WINDOW, SLOP = 10, 1
#: What lies between words: all of ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and all beyond ASCII, with A-Z as a-z; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, row, pos) of ``terms`` (term: long, word) in ``docs`` (doc_id, text), by term in each file.

    ``row`` numbers the documents. Each also has one posting without a term,
    with its doc_id and, as ``pos``, its number of words.
    """
    words = F.concat(words_of(F.col("text")), F.array(F.lit(None).cast("string")))
    places = with_row_number(docs.select("doc_id", words.alias("words"))).select("row", "doc_id", F.posexplode("words").alias("pos", "word"))
    postings = places.join(terms, "word", "left").where("term IS NOT NULL OR word IS NULL").select(
        "term", "row", "pos", F.when(F.col("word").isNull(), F.col("doc_id")).alias("doc_id"))
    return stored(postings.sortWithinPartitions("term", "row", "pos"), "postings")


def item_lists(items: DataFrame) -> DataFrame:
    """Distinct word lists of ``items`` (item_id, text), numbered, with the ids that have them; a null id is empty."""
    lists = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), words_of(F.col("text")).alias("words"))
    return stored(with_row_number(lists.where("size(words) > 0").groupBy("words").agg(F.collect_set("id").alias("ids")), "item"), "items")


def rarest_pairs(items: DataFrame, terms: DataFrame, index: DataFrame) -> DataFrame:
    """Each item with the terms at its places, and the places of the two rarest words of each window: item, terms, pairs."""
    counts = index.where("term IS NOT NULL").groupBy("term").count()
    places = items.select("item", F.posexplode("words").alias("at", "word")).join(terms, "word").join(counts, "term", "left")
    ranked = places.groupBy("item").agg(F.sort_array(F.collect_list(F.struct(
        "at", "term", F.coalesce("count", F.lit(0)).alias("count")))).alias("places"))
    size = F.least(F.lit(WINDOW), F.size("places"))
    by_count = F.transform("places", lambda p: F.struct(p["count"].alias("count"), p["at"].alias("at")))
    pair = lambda start: F.transform(F.slice(F.array_sort(F.slice(by_count, start, size)), 1, 2), lambda p: p["at"])
    starts = F.sequence(F.lit(1), F.size("places") - size + 1)
    return stored(ranked.select("item", F.transform("places", lambda p: p["term"]).alias("terms"),
                                F.array_distinct(F.transform(starts, pair)).alias("pairs")), "windows")


def once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once, not for each element that ``use`` looks at."""
    return F.transform(F.array(value), use)[0]


def _whole_windows(places: Column, size: Column) -> Column:
    """The members of sorted, distinct ``places`` that lie in a run of at least ``size``."""
    first = F.filter(F.sequence(F.lit(0), F.size(places) - size), lambda i: places[i + size - 1] == places[i] + size - 1)
    runs = F.flatten(F.transform(first, lambda i: F.slice(places, i + 1, size)))
    return F.when(F.size(places) >= size, F.array_distinct(runs)).otherwise(F.slice(places, 1, 0))


def phrase_matches(index: DataFrame, windows: DataFrame, slop: int = SLOP) -> DataFrame:
    """Where items occur in documents: row, item, and the document's places ``hit`` and ``near``.

    ``hit`` are the places in exact occurrences of a window. ``near`` are those in
    proximity matches: the window's two rarest words stand as in the item, and each
    other word at most ``slop`` places from where it should. Exact ones are among them.
    """
    rare = windows.select("item", "terms", F.explode(F.array_distinct(F.flatten("pairs"))).alias("at"))
    rare = stored(rare.select("item", "at", F.col("terms")[F.col("at")].alias("term")), "rare_terms")
    shifted = index.join(rare, "term").select("row", "item", (F.col("pos") - F.col("at")).alias("shift"), "at")
    lists = shifted.groupBy("row", "item", "shift").agg(F.collect_set("at").alias("found")).where(
        "size(found) > 1 OR found[0] = 0")  # an item of one word has no second
    both = F.exists("pairs", lambda pair: F.size(F.array_except(pair, "found")) == 0)
    likely = stored(lists.join(windows, "item").where(both).select("row", "item", "shift"), "likely")
    sought = likely.join(windows, "item").select("row", "item", "shift", F.posexplode("terms").alias("at", "term")).select(
        "*", F.explode(F.sequence(F.col("shift") + F.col("at") - slop, F.col("shift") + F.col("at") + slop)).alias("pos"))
    found = index.select("term", "row", "pos").join(sought.hint("merge"), ["row", "pos", "term"])
    found = found.groupBy("row", "item", "shift").agg(F.collect_set(F.struct("at", "pos")).alias("found")).join(
        windows.select("item", F.least(F.lit(WINDOW), F.size("terms")).alias("size")), "item")
    exact = F.filter("found", lambda f: f["pos"] == f["at"] + F.col("shift"))
    whole = lambda found: once(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["at"]))),
                               lambda places: _whole_windows(places, F.col("size")))
    near = once(whole(F.col("found")), lambda places: F.filter("found", lambda f: F.array_contains(places, f["at"])))
    return found.select("row", "item", F.transform(whole(exact), lambda at: at + F.col("shift")).alias("hit"),
                        F.array_distinct(F.transform(near, lambda f: f["pos"])).alias("near"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each row of ``docs`` (doc_id, text) occurs in ``items`` (item_id, text).

    A window is ten consecutive words of an item, or all of a shorter one. Returns
    doc_id, n_words, n_hit (words inside an occurrence of any window), n_items
    (items with such windows), items_sha256 (of their ids, sorted as text and joined by commas),
    contaminated (whether any word is hit), n_near (words in proximity matches, exact ones included).
    Null and empty texts have no words, and repeated rows a result each. Items that
    repeat id and text count once. Other columns are ignored. Without items no word is hit.
    """
    lists = item_lists(items)
    terms = stored(with_row_number(lists.select(F.explode("words").alias("word")).distinct(), "term"), "terms")
    index = positional_index(docs, terms)
    matches = phrase_matches(index, rarest_pairs(lists, terms, index))
    places = lambda column: F.size(F.array_distinct(F.flatten(F.collect_list(column)))).cast("long")
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(F.size("hit") > 0, F.col("ids"))))))
    hits = matches.join(lists.select("item", "ids"), "item").groupBy("row").agg(
        places("hit").alias("n_hit"), ids.alias("ids"), places("near").alias("n_near"))
    none = F.lit(0).cast("long")
    return index.where("term IS NULL").select("row", "doc_id", F.col("pos").cast("long").alias("n_words")).join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"),
        F.coalesce(F.size("ids").cast("long"), none).alias("n_items"),
        F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", none) > 0).alias("contaminated"), F.coalesce("n_near", none).alias("n_near"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words that occur in benchmark items."""
    return contamination(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
