"""Movements that answer earlier movements: win-backs of losses, reversals of gains.

A period's Up Sell may win back a recent Downgrade; a period's loss may reverse a
recent Price Uplift, Up Sell or Cross-sell. Each period matches against the
*final* labels of earlier periods, which were themselves rewritten, so this is a
recurrence over periods rather than a lag: a loss relabelled as a reversal can
never be won back later.

The recurrence runs per bridge key (customer and currency, plus the product at
product grain) with ``mapInArrow``: a window numbers each key's rows by period, so a key is
whole and in order in one task, and every task folds its keys in one pass. A key
holds at most a few rows per period of history, whatever the size of the
ledger behind it. Rows whose label neither answers nor is answered pass by as they are.
Amounts travel as integer cents, so every carve conserves money exactly.

Stages inside one period, in order:

1. win-backs of losses: Up Sell / Cross-sell against the latest earlier period
   (under ``days`` back) with Downgrade / Downsell; like with like first, then
   across, giving ``Win back Downgrade`` / ``Win back Downsell``;
2. uplift reversals: losses (Downgrade, then Downsell, then Churn) within ``days``
   of the latest Price Uplift become ``Price Uplift Reversal`` up to the uplift,
   unless that uplift is already fully reversed;
3. expansion reversals: remaining losses against the latest earlier period with
   Up Sell / Cross-sell, giving ``Up Sell Reversal`` / ``Cross-sell Reversal``;
4. scheduled price ramps carved out of the remaining Up Sell as ``Price Ramp``.

By default an earlier movement is not drawn down by later periods (several later
periods may each offset all of it); ``consume=True`` draws it down instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.functions.money import MONEY2

#: Look-back of win-backs and reversals, in days.
MATCH_DAYS = 186

GAINS = ("Up Sell", "Cross-sell")
LOSSES = ("Downgrade", "Downsell")
#: Win-back label per (gain, loss) pairing; like with like is tried first.
WINBACK_PAIRS = (("Up Sell", "Downgrade", "Win back Downgrade"), ("Cross-sell", "Downsell", "Win back Downsell"),
                 ("Up Sell", "Downsell", "Win back Downsell"), ("Cross-sell", "Downgrade", "Win back Downgrade"))
#: Reversal label per (loss, earlier gain) pairing; like with like is tried first.
REVERSAL_PAIRS = (("Downgrade", "Up Sell", "Up Sell Reversal"), ("Downsell", "Cross-sell", "Cross-sell Reversal"),
                  ("Churn", "Up Sell", "Up Sell Reversal"), ("Downgrade", "Cross-sell", "Cross-sell Reversal"),
                  ("Downsell", "Up Sell", "Up Sell Reversal"), ("Churn", "Cross-sell", "Cross-sell Reversal"))
UPLIFT_LOSS_ORDER = ("Downgrade", "Downsell", "Churn")
#: Labels that the recurrence reads or changes.
TAKING_PART = (*GAINS, *UPLIFT_LOSS_ORDER, "Price Uplift", "Price Uplift Reversal")


class _Part:
    __slots__ = ("label", "cents", "local", "rest", "source", "info")

    def __init__(self, label, cents, local, rest, source, info=None):
        self.label, self.cents, self.local, self.rest, self.source = label, cents, local, rest, source
        self.info = info


def _carve(parts: list, part: _Part, amount: int, label: str) -> int:
    """Move ``amount`` cents (a magnitude) of ``part`` into a new part labelled ``label``."""
    take = min(abs(amount), abs(part.cents))
    if take <= 0:
        return 0
    sign = 1 if part.cents > 0 else -1
    if take == abs(part.cents):
        part.label, part.rest = label, False
        return take
    local = int(round(part.local * take / abs(part.cents))) if part.cents else 0
    parts.append(_Part(label, sign * take, local, False, part.source, part.info))
    part.cents -= sign * take
    part.local -= local
    return take


def _latest(history: list, day: int, labels: Sequence[str], days: int):
    """Latest earlier period within ``days`` holding any of ``labels``, with its totals per label."""
    for pdate, totals in reversed(history):
        if day - pdate >= days:
            return None, None
        if any(totals.get(lb, 0) != 0 for lb in labels):
            return pdate, totals
    return None, None


def _periods(days, labels, cents, local, ramp, settled, start, end):
    """(day, rows, ramp cents, whether settled) per period of one key, whose rows are in order; a row's number comes last in it."""
    i = start
    while i < end:
        j = i
        while j < end and days[j] == days[i]:
            j += 1
        yield days[i], [(labels[k], cents[k], local[k], k) for k in range(i, j)], max(ramp[i:j]), settled[i]
        i = j


def _fold_key(periods, days: int, consume: bool) -> list:
    history = []           # [(day of the period, {label: cents})], oldest first
    reversed_uplift = {}   # uplift period -> cents reversed so far
    drawn = {}             # (period, label) -> cents drawn down by later periods (consume=True)
    out = []
    for pdate, rows, ramp, settled in periods:
        if settled:  # only remembered: what it held, and how much of an uplift it reversed
            totals = {}
            for label, c, *_ in rows:
                totals[label] = totals.get(label, 0) + c
            u, _ = _latest(history, pdate, ("Price Uplift",), days)
            reversed_uplift[u] = reversed_uplift.get(u, 0) + abs(totals.get("Price Uplift Reversal", 0))
            history.append((pdate, totals))
            continue
        parts = [_Part(label, c, loc, True, label, inf) for label, c, loc, inf in rows]

        # 1. win-backs of recent losses
        p, totals = _latest(history, pdate, LOSSES, days)
        if p is not None:
            avail = {lb: abs(totals.get(lb, 0)) - drawn.get((p, lb), 0) for lb in LOSSES}
            for gain, loss, label in WINBACK_PAIRS:
                for part in [x for x in parts if x.label == gain and x.cents > 0]:
                    got = _carve(parts, part, avail[loss], label)
                    avail[loss] -= got
                    if consume:
                        drawn[(p, loss)] = drawn.get((p, loss), 0) + got

        # 2. reversals of a recent price uplift
        u, totals = _latest(history, pdate, ("Price Uplift",), days)
        if u is not None:
            uplift = totals.get("Price Uplift", 0)
            left = uplift - reversed_uplift.get(u, 0) if consume else (
                uplift if reversed_uplift.get(u, 0) < uplift else 0)
            for loss in UPLIFT_LOSS_ORDER:
                for part in [x for x in parts if x.label == loss and x.cents < 0]:
                    got = _carve(parts, part, left, "Price Uplift Reversal")
                    left -= got
                    reversed_uplift[u] = reversed_uplift.get(u, 0) + got

        # 3. reversals of a recent expansion
        g, totals = _latest(history, pdate, GAINS, days)
        if g is not None:
            avail = {lb: totals.get(lb, 0) - drawn.get((g, lb), 0) for lb in GAINS}
            for loss, gain, label in REVERSAL_PAIRS:
                for part in [x for x in parts if x.label == loss and x.cents < 0]:
                    got = _carve(parts, part, avail[gain], label)
                    avail[gain] -= got
                    if consume:
                        drawn[(g, gain)] = drawn.get((g, gain), 0) + got

        # 4. scheduled ramps out of the remaining Up Sell
        if ramp > 0:
            for part in [x for x in parts if x.label == "Up Sell" and x.cents > 0]:
                ramp -= _carve(parts, part, ramp, "Price Ramp")

        totals = {}
        for part in parts:
            totals[part.label] = totals.get(part.label, 0) + part.cents
            out.append(part)
        history.append((pdate, totals))
    return out


def _answered(rows: pa.Table, schema: pa.Schema, days: int, consume: bool) -> Iterator[pa.RecordBatch]:
    """Whole keys with their movements answered; settled rows are only looked back on."""
    if not len(rows):
        return
    key = np.cumsum(rows["place"].to_numpy() == 1)
    among = lambda labels: pc.is_in(rows["label"], value_set=pa.array(labels)).to_numpy()
    held = lambda flags: np.bincount(key, flags)[key] > 0  # whether any row of the key has the flag
    # an answer takes a gain and a loss of the same key
    open_keys = held(among((*GAINS, "Price Uplift"))) & held(among(UPLIFT_LOSS_ORDER)) | held(rows["ramp_cents"].to_numpy() > 0)
    active = pa.array(among(TAKING_PART) & open_keys)
    others = rows.filter(pc.and_not(pc.invert(active), rows["settled"]))
    key, rows = key[active.to_numpy(zero_copy_only=False)], rows.filter(active)
    columns = [rows[c].to_pylist() for c in ("period_day", "label", "cents", "local_cents", "ramp_cents", "settled")]
    bounds = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
    parts = [part for start, end in zip(bounds, bounds[1:]) if end > start
             for part in _fold_key(_periods(*columns, start, end), days, consume)]
    changed = {"source_label": [p.source for p in parts], "label": [p.label for p in parts],
               "cents": [p.cents for p in parts], "local_cents": [p.local for p in parts]}
    rows = rows.take(pa.array([p.info for p in parts], pa.int64()))
    for out in (others.append_column("source_label", others["label"]).select(schema.names).cast(schema),
                pa.table([pa.array(changed[f.name], f.type) if f.name in changed else rows[f.name].cast(f.type) for f in schema], schema)):
        yield from out.to_batches()


def answer_movements(bridge: DataFrame, keys: Sequence[str], ramps: DataFrame | None = None,
                     days: int = MATCH_DAYS, consume: bool = False, before: DataFrame | None = None) -> DataFrame:
    """Run win-backs of losses, uplift and expansion reversals and ramps over a bridge.

    ``bridge`` has one row per key, period and label with ``change_usd`` and
    ``change_local`` besides ``prior_date``, ``prior_usd`` and ``current_usd``;
    ``ramps`` (optional) has ``ramp_usd`` per key and ``period_date``. Returns
    those columns with rows split and relabelled (a split row's balances are
    copied to each part) and ``source_label``, the label before this stage.

    ``before`` are results for earlier periods of the same keys. They are looked back on, not changed or
    returned. It needs the last ``days`` only, and doesn't go with ``consume``.
    """
    keys = list(keys)
    b = bridge.withColumn("_ramp", F.lit(None).cast(MONEY2))
    if ramps is not None:
        # per customer, so that the bridge keeps its layout; only Up Sell rows take them along
        own = [*keys[1:], "period_date"]
        r = ramps.groupBy(*keys, "period_date").agg(F.sum("ramp_usd").cast(MONEY2).alias("ramp_usd"))
        r = r.groupBy(F.col("customer_id").alias("_customer")).agg(F.collect_list(F.struct(*own, "ramp_usd")).alias("_ramps"))
        b = bridge.join(r, (F.col("customer_id") == F.col("_customer")) & (F.col("label") == "Up Sell"), "left")
        due = F.filter("_ramps", lambda x: reduce(Column.__and__, [x[c].eqNullSafe(F.col(c)) for c in own]))
        b = b.withColumn("_ramp", F.get(due, F.lit(0))["ramp_usd"]).drop("_customer", "_ramps")
    cents = lambda c: (F.coalesce(F.col(c), F.lit(0)) * 100).cast("long")

    def slim(rows: DataFrame, ramp: Column, settled: bool) -> DataFrame:
        return rows.select(*keys, F.unix_date("period_date").alias("period_day"), "label", F.unix_date("prior_date").alias("prior_day"),
                           cents("prior_usd").alias("prior_cents"), cents("current_usd").alias("current_cents"), cents("change_usd").alias("cents"),
                           cents("change_local").alias("local_cents"), ramp.alias("ramp_cents"), F.lit(settled).alias("settled"))

    rows = slim(b, cents("_ramp"), False)
    if before is not None:
        rows = rows.unionByName(slim(before.where(F.col("label").isin(*TAKING_PART)), F.lit(0).cast("long"), True))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("period_day", "label")))
    fields = {f.name: f.dataType for f in rows.schema.fields} | {"source_label": T.StringType()}
    names = [*keys, "period_day", "prior_day", "prior_cents", "current_cents", "source_label", "label", "cents", "local_cents"]
    schema = T.StructType([T.StructField(n, fields[n]) for n in names])
    arrow = to_arrow_schema(schema)

    def run_partition(batches):
        # a key's rows may straddle two batches, so the last key of each is held back for the next
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            if len(table):
                last = int(np.flatnonzero(table["place"].to_numpy() == 1)[-1])
                yield from _answered(table.slice(0, last), arrow, days, consume)
                held = table.slice(last)
        if held is not None:
            yield from _answered(held, arrow, days, consume)

    money = lambda c: (F.col(c) / 100).cast(MONEY2)
    return rows.mapInArrow(run_partition, schema).select(
        *keys, F.date_from_unix_date("period_day").alias("period_date"), F.date_from_unix_date("prior_day").alias("prior_date"),
        "source_label", "label", money("prior_cents").alias("prior_usd"), money("current_cents").alias("current_usd"),
        money("cents").alias("change_usd"), money("local_cents").alias("change_local"))
