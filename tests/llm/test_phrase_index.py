"""Benchmark passages found through the index, against a search by brute force. All texts are made up for the test."""

import hashlib
import random
import re

import pytest

from tallyspark.llm.phrase_index import contamination

WORDS = "the of and a quick brown fox jumps over lazy dog river stone été Über 42".split()


def words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def hits(doc, items):
    """Hit places and ids of the items with occurring windows."""
    hit, ids = set(), set()
    for key, text in items:
        item = words(text)
        size = min(10, len(item))
        for start in range(len(item) - size + 1) if item else ():
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == item[start:start + size]:
                    hit |= set(range(at, at + size))
                    ids.add("" if key is None else str(key))
    return hit, ids


def made_up():
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choices(WORDS, k=n))
    items = [(k, say(rng.choice([10, 11, 14, 25]))) for k in range(12)]
    items += [(12, "Fox, river"), (13, "42"), (14, ""), (15, None), (16, "the the the the the the the the the the the the"),
              (3, items[3][1]), (17, items[3][1]), (None, say(12)), (18, items[0][1] + " " + items[1][1])]
    docs = [say(rng.choice([0, 3, 30, 200])) for _ in range(20)]
    for key, text in items:
        cut = (text or "").split()
        docs += [say(5) + " " + (text or "").upper() + ". " + say(4), "- " + " ".join(cut[2:12]) + "!", " ".join(cut[:9])]
    docs += [None, "", " \n", "the " * 40, "the " * 3000, docs[3], ". ".join(t or "" for _, t in items)]
    return [(k, t, 1) for k, t in enumerate(docs)] + [(0, docs[0], 2), (None, docs[30], 3)], items


@pytest.fixture(scope="module")
def result(spark):
    docs, items = made_up()
    frame = spark.createDataFrame(docs, "doc_id long, text string, row int")
    return docs, items, contamination(frame, spark.createDataFrame(items, "item_id long, text string")).collect()


def test_hits_equal_brute_force(result):
    docs, items, got = result
    expected = []
    for key, text, _ in docs:
        doc = words(text)
        hit, ids = hits(doc, items)
        expected.append((key, len(doc), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    order = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted((tuple(r)[:6] for r in got), key=order) == sorted(expected, key=order)
    assert all(r.n_near >= r.n_hit for r in got)


def test_proximity_allows_words_one_place_off(spark):
    item = "one two three four five six seven eight nine zebra yak"
    texts = [item.replace("three four", "four three"), item.replace("three four five", "five four three"), item]
    docs = spark.createDataFrame(list(enumerate(texts + ["zebra zebra yak yak"])), "doc_id long, text string")
    got = {r.doc_id: (r.n_hit, r.n_near) for r in contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert got == {0: (0, 11), 1: (0, 0), 2: (11, 11), 3: (0, 0)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in contamination(docs, items).collect()] == [(2, 0, False)]
    assert contamination(docs.limit(0), items).count() == 0
