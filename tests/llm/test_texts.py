"""Operators on texts against brute-force versions. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import exact_dedup, mixing, near_dedup, piece_codec, quality, sharding, token_counts
from tallyspark.llm.pieces import default_model
from tests.conftest import data_dir

WORDS = "the of and quick brown fox jumps over lazy dog river stone ,, -- été Über".split()
SCHEMA = "doc_id long, text string, lang string, score string"


def made_texts():
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=80)) + "." for _ in range(12)]
    near = [b.replace("fox", "cat", 1) for b in base] + [b + " one more word here" for b in base]
    odd = [None, "", " \n\t", "short one", "SHORT  one", "short one ", "x" * 50_000, "a b " * 9_000]
    texts = base + near + odd + base[:3]
    return [(k, t, "en", "own") for k, t in enumerate(texts)] + [(0, texts[0], "en", "own"), (None, "no id", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_texts(), SCHEMA)


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for key, text, *_ in made_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = [k for k in sets if k is not None]
    root = {k: k for k in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_dedup.near_duplicate_groups(docs).collect()
    assert len(got) == len(made_texts())
    for r in got:
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.component_id == root.get(r.doc_id) and r.kept == (r.doc_id == r.component_id)


def test_exact_duplicates_equal_brute_force(spark, docs):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", "", t or "")
    groups = {}
    for key, text, *_ in made_texts():
        groups.setdefault(plain(text), []).append((-len(text or ""), -1 if key is None else key))
    got = exact_dedup.duplicate_groups(docs).collect()
    digests = {hashlib.sha256(p.encode()).hexdigest(): sorted(g) for p, g in groups.items()}
    assert len(got) == len(made_texts())
    assert all(r.group_size == len(digests[r.text_sha256]) for r in got)
    assert all((-1 if r.keep_id is None else r.keep_id) == digests[r.text_sha256][0][1] for r in got)
    left = exact_dedup.drop_exact(spark, docs, "").collect()
    assert sorted(plain(r.text) for r in left) == sorted(groups)
    assert {r.score for r in left} == {"own", None}


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shard_rows(docs, 4).collect()
    assert len(rows) == len(made_texts())
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({(r.text_crc32, r.shard) for r in rows}) == len({r.text_crc32 for r in rows})


@pytest.mark.parametrize("seed", range(5))
def test_packing_is_even(seed):
    rng = random.Random(seed)
    sizes = sorted((rng.randint(1, 50) for _ in range(400)), reverse=True)
    loads = [0] * 7
    for size, at in zip(sizes, sharding.pack(sizes, 7)):
        loads[at] += size
    assert max(loads) - min(loads) <= 50
    assert sharding.pack([90, 5, 5], 3) == [0, 1, 2]


def test_ids_and_counts_equal_the_public_encoder(docs):
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_file=default_model())
    extra = ["  two  blanks ", "line\nbreak \n ", "日本語 🤖 ▁x", "........", "aaaaaaaaaaa"]
    docs = docs.unionByName(docs.sparkSession.createDataFrame([(900 + k, t, "en", "own") for k, t in enumerate(extra)], SCHEMA))
    rows = piece_codec.decode(piece_codec.encode(docs, default_model()), default_model()).collect()
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, default_model()).collect()}
    for r in rows:
        assert r.token_ids == (None if r.text is None else encoder.encode(r.text))
        assert counts[r.doc_id] == len(r.token_ids or [])
        assert r.decoded == r.text or "▁" in r.text
        assert r.score in ("own", None)


def test_quality_of_held_out_documents(spark):
    rows = quality.quality_scores(spark, data_dir("sf0.1")).where("held_out").join(
        spark.read.parquet(data_dir("sf0.1") + "/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.97 * len(rows)


def test_expected_words_meet_the_targets(spark):
    rng = random.Random(1)
    vocabulary = {"a": ["red", "green", "blue"], "b": ["uno", "dos", "tres"]}
    text = lambda d: " ".join(rng.choices(vocabulary[d], k=rng.randint(5, 40)))
    rows = [(k, text("b" if k % 4 == 0 else "a")) for k in range(200)] + [(200, None), (201, ""), (None, "red uno")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(text(d), d) for d in "ab" for _ in range(20)], "text string, domain string")
    got = mixing.mix(docs, labelled, {"a": 1.0, "b": 1.0}).collect()
    assert len(got) == len(rows) and all(r.rate >= 0 for r in got)
    a, b = (sum(r.rate * r.n_words * r[f"share_{d}"] for r in got) for d in "ab")
    assert abs(a - b) < 0.01 * a


def test_domains_without_labelled_text_take_no_share(spark):
    docs = spark.createDataFrame([(k, "red green blue " * (k % 5 + 1)) for k in range(50)], "doc_id long, text string")
    labelled = spark.createDataFrame([(f"red green {k}", "a") for k in range(20)] + [(None, "b"), (" ", "b")], "text string, domain string")
    for known in (labelled, labelled.where("domain = 'b'")):
        assert {(r.rate, r.copies, r.share_b) for r in mixing.mix(docs, known, {"a": 1.0, "b": 3.0}).collect()} == {(1.0, 1, 0.0)}


def test_languages_meet_their_weights_in_real_words(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("n", F.size(mixing.words_of(F.col("text"))))
    words = {r.lang: r.n for r in mixing.mix_stage(spark, docs, folder).groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    assert all(abs(words[d] / sum(words.values()) - weight) < 0.01 for d, weight in mixing.LANGUAGES.items())


def test_stages_keep_columns_of_any_name(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = ["quality_score", "key", "place", "times", "component_id", "kept", "row", "_key", "label", "share", "held_out", "stays"]
    docs = docs.select("*", *[F.concat(F.lit(f"{name} of "), F.col("doc_id")).alias(name) for name in odd])
    for stage in (quality.keep_good, exact_dedup.drop_exact, near_dedup.drop_near, mixing.mix_stage, piece_codec.encode_stage):
        out = stage(spark, docs, folder)
        wrong = [F.count_if(~F.col(name).eqNullSafe(F.concat(F.lit(f"{name} of "), F.col("doc_id")))) for name in odd]
        assert set(odd) <= set(out.columns) and not any(out.agg(*wrong).first())


def test_rates_meet_the_targets_of_overlapping_domains(spark):
    rows = [(k, 10 + k % 7, [0.25 + k / 400, 0.75 - k / 400]) for k in range(200)]
    members = spark.createDataFrame(rows, "doc_id long, n_words long, share array<double>")
    got = mixing.fit_rates(members, [0.7, 0.3]).collect()
    a, b = (sum(r.rate * r.n_words * r.share[k] for r in got) for k in range(2))
    assert abs(a / (a + b) - 0.7) < 0.002
    with pytest.raises(ValueError):  # no document has more than three quarters of the first domain
        mixing.fit_rates(members, [0.8, 0.2])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert quality.score_quality(none, quality.fit_quality(none, labels)).isEmpty()
    assert exact_dedup.duplicate_groups(none).isEmpty()
    assert near_dedup.near_duplicate_groups(none).isEmpty()
    assert sharding.shard_rows(none, 3).isEmpty()
    assert token_counts.count_tokens(none, default_model()).isEmpty()
    assert piece_codec.encode(none, default_model()).isEmpty()
    assert mixing.mix(none, spark.createDataFrame([], "text string, domain string"), {"a": 1.0}).isEmpty()


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    pool = near_dedup.mix(np.arange(3_000, dtype=np.uint64))
    sets = [rng.choice(pool, size, replace=False) for size in (0, 1, 40, 900, 1_000, 2_900)]
    bits = near_dedup.parity_bits(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets]))
    for a, x in zip(sets, bits):
        for b, y in zip(sets, bits):
            assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))
    assert not bits[0].any() and np.bitwise_count(bits[1]).sum() == 1
