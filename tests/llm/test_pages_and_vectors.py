"""Archives, url verdicts and nearest neighbours on small made-up tables."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm import nearest, url_filter, warc


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(3, "https://a.org/x", "<p>one</p>"), (1, "http://b.a.org/\r\ny", "<p>one</p>"), (2, None, None), (4, "no url", ""),
            (5, "https://a.org/x", "é\r\n\r\nWARC/1.1\r\n"), (5, "https://a.org/x", "twice")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn(
        "captured_at", F.timestamp_seconds(F.lit(100) - F.col("page_id")))
    warc.write_archives(pages, str(tmp_path / "archives"))
    got = warc.capture_index(spark, str(tmp_path / "archives")).collect()
    found = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or -1) for r in got)
    first = {"<p>one</p>": 1, "": 2}
    digest = lambda html: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    wanted = []
    for key, _, html in rows:
        html, again = html or "", first.get(html or "", key) != key
        wanted.append((key, len(html.encode()), digest(html), "revisit" if again else "response", first[html] if again else -1))
    assert found == sorted(wanted)
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)


def test_page_ids_may_be_any_long(spark, tmp_path):
    ids = [0, -5, 10**12, 10**17, 2**63 - 1, -2**63]
    spark.createDataFrame([(k, "https://a.org/", f"<p>{k}</p>") for k in ids], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    assert sorted(r.page_id for r in warc.archived_pages(spark, str(tmp_path)).collect()) == sorted(ids)


def test_merge_of_sorted_runs():
    rng = random.Random(2)
    for runs in range(7):
        made = [sorted((("k" * rng.randint(0, 3), None, rng.randint(0, 9), "file", n) for n in range(rng.randint(0, 9))), key=warc.order_of)
                for _ in range(runs)]
        assert list(map(warc.order_of, warc.merge(made))) == sorted(warc.order_of(x) for run in made for x in run)


def test_url_parts_rules_and_trust(spark):
    rows = [(1, "https://WWW.Good.org/fr/x?y"), (2, "http://bad.net/a"), (3, "http://friend.com/#z"), (4, "http://spam.com"),
            (5, None), (6, "no scheme"), (7, "http://bad.net/en/ok")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = spark.createDataFrame([("org", "/fr/", "allow"), ("net", "/", "block"), ("bad.net", "/en/", "allow")],
                                  "host string, path string, verdict string")
    links = spark.createDataFrame([("www.good.org", "friend.com"), ("spam.com", "bad.net"), ("spam.com", "spam.com"), (None, "x")],
                                  "source string, target string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules, links).collect()}
    assert got == {1: ("www.good.org", "/fr/x", "org/fr/", "allow"), 2: ("bad.net", "/a", "net/", "block"),
                   3: ("friend.com", "/", None, "allow"), 4: ("spam.com", "", None, "block"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("bad.net", "/en/ok", "bad.net/en/", "allow")}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    pages = spark.createDataFrame([(i, f"http://h{i}.com/") for i in range(19)], "page_id long, url string")
    rules = spark.createDataFrame([("h18.com", "/", "block")], "host string, path string, verdict string")
    links = spark.createDataFrame([(f"h{i}.com", f"h{i + 1}.com") for i in range(18)], "source string, target string")
    assert {r.verdict for r in url_filter.judge(pages, rules, links).collect()} == {"block"}


def test_all_candidates_are_returned_when_few(spark):
    rows = [(0, [1.0, 0.0, 0.0]), (1, [0.5, 0.5, 0.0]), (2, [0.5, 0.5, 0.0]), (3, [-1.0, 0.0, 0.2]), (4, [0.0, 0.0, 0.0]),
            (5, None), (6, [float("nan"), 1.0, 0.0]), (7, [None, 1.0, 0.0]), (8, [3.0, 0.0, 0.0]), (None, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(vectors, F.col("vec_id") % 2 == 0, 20).orderBy("query_id", "rank").collect()
    assert [(r.vec_id, r.score) for r in got if r.query_id == 0] == [(8, 3.0), (1, 0.5), (2, 0.5), (3, -1.0)]
    assert {r.query_id for r in got} == {0, 2, 8}
    assert nearest.nearest_neighbours(vectors.where("vec_id = 4"), F.lit(True), 20).isEmpty()


def test_most_neighbours_are_found_when_lengths_differ(spark):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(50, 64)), 40, 0) + 0.7 * rng.normal(size=(2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    one_long = np.where(np.arange(2000) == 7, 2.0, 1.0)
    for lengths in (one_long, rng.uniform(0.5, 2, 2000), np.exp(rng.normal(size=2000))):
        vectors = x * lengths[:, None]
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        wanted = {(q, int(v)) for q in range(0, 2000, 20) for v in np.argsort(-scores[q])[:20]}
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        got = {(r.query_id, r.vec_id) for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 20).collect()}
        assert len(got & wanted) >= 0.9 * len(wanted)


def test_smaller_ids_win_among_equally_near_vectors(spark):
    rng = random.Random(4)
    rows = [(0, [1.0, 0.0])] + [(i, [2.0 if i > 2990 else 1.0 if i % 3 else 0.5, rng.uniform(-1, 1)]) for i in range(1, 3001)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(vectors, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [*range(2991, 3001), 1, 2, 4, 5, 7, 8, 10, 11, 13, 14]
