"""Repair the order of turns in conversations with the cheapest edits.

A sound conversation may open with a system turn and then alternates between user
and assistant, who has the last word. Its state after a turn is the role of
that turn, so a turn is a small matrix: what the cheapest edits cost from each state to
each other, and which edits they are. Matrices are multiplied with minimum and
sum in place of sum and product.

Conversations are written as one character per turn, and equal ones are repaired
once. Pairs of characters that are frequent among them are replaced by new ones, again and
again, like in the Re-Pair compression. Each such rule has one matrix, made
from those of its two parts, which all conversations share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What an unfinished turn adds if it stays.
UNFINISHED = 1
#: States: nothing yet, then the role of the last turn. A conversation may end in those of ``ENDS``.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: Role initials and the (from, to) states between which a turn of that role may stand.
STEPS = {"s": ((START, SYSTEM),), "u": ((START, USER), (SYSTEM, USER), (ASSISTANT, USER)), "a": ((USER, ASSISTANT),)}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Characters of turns: a role's initial (``x`` for any other), in upper case if the turn is unfinished; ``-`` must go.
MUST_GO, OTHER_ROLE = "-", "x"
#: Rules in a grammar, rules added at once, and the first character that stands for one. What no rule covers is repaired turn by turn.
RULES, RULES_AT_ONCE, FIRST_RULE = 256, 32, 0xE000

BLANK = r"^[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
TURN = ("turn", "role", "text")


# ---------------------------------------------------------------- matrices of edits

def letters(rope) -> Iterator[str]:
    """The edits of a rope, which is a text or a pair of ropes, in order."""
    stack = [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            yield from top
        else:
            stack += top[::-1]


def cheaper(a: tuple, b: tuple | None) -> bool:
    """Whether the edits ``a`` (cost, rope) go before ``b``: by cost, then in the order of their letters.

    Of two equally dear ropes over the same turns none begins with the other, for
    it would have insertions more. So the best of the parts make the best whole.
    """
    if b is None or a[0] != b[0]:
        return b is None or a[0] < b[0]
    return next((x < y for x, y in zip(letters(a[1]), letters(b[1])) if x != y), False)


def product(a: dict, b: dict) -> dict:
    """The cheapest edits {(from, to): (cost, rope)} over what ``a`` and then ``b`` cover."""
    out = {}
    for (start, middle), (cost, rope) in a.items():
        for end in range(4):
            if (middle, end) in b:
                more, rest = b[middle, end]
                whole = (cost + more, (rope, rest) if rope and rest else rope or rest)
                if cheaper(whole, out.get((start, end))):
                    out[start, end] = whole
    return out


def _insertions() -> dict:
    """The cheapest turns to insert from each state to each other."""
    stay = {(s, s): (0, "") for s in range(4)}
    one = stay | {step: (COST[INSERT], INSERT) for role in "ua" for step in STEPS[role]}
    return product(one, one)


def turn_matrix(symbol: str) -> dict:
    """Insertions, then what can become of the turn that ``symbol`` stands for."""
    own = {(s, s): (COST[DELETE], DELETE) for s in range(4)}
    if symbol != MUST_GO:
        extra = UNFINISHED * symbol.isupper()
        ways = [(step, REROLE) for role in "ua" for step in STEPS[role]] + [(step, KEEP) for step in STEPS.get(symbol.lower(), ())]
        own |= {step: (COST[edit] + extra, edit) for step, edit in ways}
    return product(_insertions(), own)


def cheapest_edits(symbols: str, matrices: dict) -> tuple[int, str]:
    """Cost and edits of a conversation; neighbours are multiplied first, so that the work grows little faster than its length."""
    parts = [matrices[s] for s in symbols]
    while len(parts) > 1:
        parts = [product(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
    whole = product(parts[0], _insertions()) if parts else _insertions()
    best = reduce(lambda a, b: b if cheaper(b, a) else a, [whole[START, end] for end in ENDS if (START, end) in whole])
    return best[0], "".join(letters(best[1]))


# ---------------------------------------------------------------- the grammar

def compressed(symbols: Column, rules: list[tuple[str, str]]) -> Column:
    """``symbols`` with each pair replaced by its rule's character, in the order of the rules."""
    if not rules:
        return symbols
    table = F.array(*[F.struct(F.lit(pair).alias("pair"), F.lit(name).alias("name")) for pair, name in rules])
    return F.aggregate(table, symbols, lambda text, rule: F.replace(text, rule["pair"], rule["name"]))


def frequent_pairs(sequences: DataFrame) -> list[tuple[str, str]]:
    """Rules (pair, character) for the distinct ``symbols`` in ``sequences``, at most ``RULES``.

    Each round takes the most frequent pairs. None of them begins with a character that another ends
    with, so it doesn't matter which is replaced first. It ends when no pair occurs twice.
    """
    rules: list[tuple[str, str]] = []
    while len(rules) < RULES:
        text = compressed(F.col("symbols"), rules)
        pairs = F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda k: F.substr("text", k, F.lit(2)))
        counts = sequences.select(text.alias("text")).where("length(text) > 1").select(F.explode(pairs).alias("pair")).groupBy("pair").count()
        firsts, seconds, new = set(), set(), []
        for row in counts.where("count > 1").orderBy(F.desc("count"), "pair").limit(RULES_AT_ONCE).collect():
            first, second = row.pair
            if first != second and first not in seconds and second not in firsts or not new:
                firsts.add(first)
                seconds.add(second)
                new.append((row.pair, chr(FIRST_RULE + len(rules) + len(new))))
                if first == second:
                    break
        if not new:
            break
        rules += new
    return rules[:RULES]


# ---------------------------------------------------------------- conversations

def faulty_turns(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, first fault and symbol; the texts are left behind.

    ``blank`` has nothing but white space, ``duplicate`` repeats role and text of an earlier
    turn, ``truncated`` doesn't end in a full stop, exclamation or question mark.
    """
    order = [F.col(c).asc_nulls_first() for c in TURN]
    talk = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial = F.substring("role", 1, 1)
    rows = turns.repartition("conv_id").select(
        "conv_id", "turn", F.row_number().over(talk).alias("place"), initial.alias("initial"), F.lag(initial).over(talk).alias("before"),
        F.lag("turn").over(talk).alias("turn_before"), F.rlike("text", F.lit(BLANK)).alias("is_blank"),
        F.rlike("text", F.lit(FINISHED)).alias("finished"), (F.row_number().over(same) > 1).alias("again"))
    fault = F.when(F.col("is_blank"), "blank").when(F.col("again"), "duplicate").when(~F.col("finished"), "truncated")
    known = F.when(F.col("initial").isin(*STEPS), F.col("initial")).otherwise(OTHER_ROLE)
    return rows.withColumn("fault", fault).withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(
        F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit."""
    count = lambda condition: F.count_if(condition)
    legal = F.concat("before", "initial").isin("su", "ua", "au")
    of = faulty_turns(turns).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))),
                   F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        count(F.col("before").isNotNull() & ~legal).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda t: t["symbol"]), "").alias("symbols"))
    of = stored(of, "conversations")
    sequences = stored(of.select("symbols").distinct(), "sequences")
    rules = frequent_pairs(sequences)
    matrices = {s: turn_matrix(s) for s in MUST_GO + OTHER_ROLE + "sua" + (OTHER_ROLE + "sua").upper()}
    for pair, name in rules:  # a rule's parts come before it
        matrices[name] = product(matrices[pair[0]], matrices[pair[1]])

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            edits = [cheapest_edits(text, matrices) for text in batch.text]
            yield pd.DataFrame({"symbols": batch.symbols, "cost": [c for c, _ in edits], "audit": [a for _, a in edits]})

    plans = sequences.select("symbols", compressed(F.col("symbols"), rules).alias("text")).mapInPandas(
        repaired, "symbols string, cost long, audit string")
    return stored(of.join(stored(plans, "plans"), "symbols").drop("symbols"), "repairs")


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """(conversation, edit, role, text) of each edit, from rows that begin with the conversation's audit."""
    audit, at, state, talk = "", 0, START, None

    def inserted() -> Iterator[tuple]:
        nonlocal at, state
        while audit[at:at + 1] == INSERT:
            at, state = at + 1, ASSISTANT if state == USER else USER
            yield talk, INSERT, ROLES[state], ""

    for batch in batches:
        for conv, plan, role, text in zip(batch.conv_id, batch.audit, batch.role, batch.text):
            if isinstance(plan, str):
                yield from inserted()
                audit, at, state, talk = plan, 0, START, conv
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == REROLE:
                state = ASSISTANT if state == USER else USER
                role = ROLES[state]
            elif edit == KEEP:
                state = STEPS[role[0]][0][1]
            yield talk, edit, role, text
    yield from inserted()


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns in order, each conversation's after a row with its audit. A task passes over them and keeps none."""
    heads = plans.select("conv_id", "audit", *[F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in TURN])
    rows = heads.unionByName(turns.select("conv_id", F.lit(None).cast("string").alias("audit"), *TURN))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *[F.col(c).asc_nulls_first() for c in TURN]) \
        .select(F.col("conv_id").cast("string"), "audit", "role", "text")


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of each repaired conversation: conv_id (as text), place (from 1), edit, role, text.

    Rows and their order are as in ``repair_report``. Inserted turns have no text; deleted ones are gone.
    """
    turns = _filled(turns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, place, rows = None, 0, []
        for talk, edit, role, text in _edited(batches):
            last, place = talk, place if talk == last else 0
            if edit != DELETE:
                place += 1
                rows.append((talk, place, edit, role, text))
            if len(rows) == 1000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)

    columns = ["conv_id", "place", "edit", "role", "text"]
    return _with_plans(turns, repair_plans(turns)).mapInPandas(run, "conv_id string, place long, edit string, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and the cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Turns count in the order of ``turn`` (null first), then of role and text. Null roles
    and texts count as one blank, repeated rows as repeated turns; other columns are ignored.
    A turn's first fault counts: blank, duplicate, truncated. Blank and duplicate turns
    are deleted (3); others may be kept, deleted or given the role user or assistant (2), and truncated
    ones cost 1 more if they stay. Empty turns may be inserted (2). Of equally cheap edits the first in
    the order of their initials is taken.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours whose roles don't follow each other), cost, audit
    (initials of the edits) and repaired_sha256 (of lines ``role:text``). Conversations that only
    ``conversations`` (conv_id) has get zeros and empty texts.
    """
    turns = _filled(turns)
    plans = repair_plans(turns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, code, line, done = None, None, b"", []
        for talk, edit, role, text in _edited(batches):
            if code is None or talk != last:
                if code is not None:
                    done.append((last, code.hexdigest()))
                last, code, line = talk, hashlib.sha256(), b""
            if edit != DELETE:
                code.update(line + f"{role}:{text}".encode())
                line = b"\n"
            if len(done) == 1000:
                yield pd.DataFrame(done, columns=["key", "repaired_sha256"])
                done = []
        if code is not None:
            done.append((last, code.hexdigest()))
        yield pd.DataFrame(done, columns=["key", "repaired_sha256"])

    codes = _with_plans(turns, plans).mapInPandas(run, "key string, repaired_sha256 string")
    report = plans.join(codes, F.col("conv_id").cast("string").eqNullSafe(F.col("key")), "left").drop("key")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("id")).distinct()
        report = ids.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("id", "conv_id")
    empty = F.sha2(F.lit(""), 256)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.fillna(0, counts).select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
