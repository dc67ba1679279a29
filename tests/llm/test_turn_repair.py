"""Repair of conversations against a search through all edits. All turns are made up for the test."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from tallyspark.llm.turn_repair import repair_report, repaired_turns

SPACE = " \t\n\x0b\x0c\r"
FITS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, edits, repaired turns): the first whole repair that a search by cost and letters meets."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, kept = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, kept
        if (at, last) in done:
            continue
        done.add((at, last))
        for initial, role in (("u", "user"), ("a", "assistant")):
            if initial in FITS[last]:
                heapq.heappush(queue, (cost + 2, edits + "I", at, initial, kept + ((role, ""),)))
                if at < len(turns) and turns[at][2] not in ("blank", "duplicate"):
                    more = 2 + (turns[at][2] == "truncated")
                    heapq.heappush(queue, (cost + more, edits + "R", at + 1, initial, kept + ((role, turns[at][1]),)))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, last, kept))
            if fault not in ("blank", "duplicate") and role[:1] and role[:1] in FITS[last]:
                heapq.heappush(queue, (cost + (fault == "truncated"), edits + "K", at + 1, role[0], kept + ((role, text),)))


def expected(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, edits, kept = cheapest(turns)
    numbers = [t for t, *_ in rows if t is not None]
    faults = [f for *_, f in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    code = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest()
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            illegal, cost, edits, code), [f"{r}:{x}" for r, x in kept]


def made_up():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, " ", "Fine. ", "one more. .", "é", "Well?\t"]
    talks = {k: [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""]),
                  rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.random()}.") for _ in range(rng.choice([1, 2, 3, 5, 8, 13]))] for k in range(250)}
    talks[250] = [(t, ("user", "assistant")[t % 2], f"Answer {t}" + ".?"[t % 2]) for t in range(700)]
    talks[251] = [(0, "user", "Again.")] * 40
    return talks


def test_repairs_equal_a_full_search(spark):
    talks = made_up()
    turns = spark.createDataFrame([(k, *row, "x") for k, rows in talks.items() for row in rows], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(k,) for k in [*talks, 999, 999]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    wanted = {k: expected(rows) for k, rows in talks.items()}
    assert got == {k: w for k, (w, _) in wanted.items()}
    lines = repaired_turns(turns).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", F.concat_ws(":", "role", "text").alias("line")))).alias("rows"))
    assert {int(r.conv_id): [x.line for x in r.rows] for r in lines.collect()} == {k: kept for k, (_, kept) in wanted.items() if kept}


def test_sound_and_empty_conversations(spark):
    sound = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello.")]
    turns = spark.createDataFrame(sound, "conv_id long, turn long, role string, text string")
    row = repair_report(turns).first()
    assert (row.cost, row.audit, row.illegal) == (0, "KKK", 0)
    assert row.repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hello.").hexdigest()
    assert repair_report(turns.limit(0)).count() == 0
