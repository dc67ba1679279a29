"""Shared building blocks: top-1 per key, group totals, null-safe joins, carving.

They are written so that a key holding a large share of the rows never lands in
one task unaggregated: top-1 and totals are aggregates (combined map-side before
the shuffle), and totals are joined back rather than computed by an unbounded
window over the hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_overage(col: str = "overage_flag") -> Column:
    """True unless the overage flag is exactly ``Y`` (a null flag counts as not overage)."""
    return ~F.col(col).eqNullSafe(F.lit("Y"))


def pick_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
            cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` struct is greatest.

    ``order`` lists expressions compared left to right, larger wins; the caller
    appends a unique tie-break. Implemented as ``max_by`` so it aggregates
    partially before the shuffle.
    """
    keys = list(keys)
    cols = [c for c in (cols or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    out = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_pick"))
    return out.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in cols])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                   cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key with the greatest values of ``order_cols`` (compared in order)."""
    return pick_by(df, keys, [F.col(c) for c in order_cols], cols)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as equal to null; the key columns appear once."""
    keys = list(keys)
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], r[f"_r_{k}"]))
    return out.drop(*[f"_r_{k}" for k in keys]) if how not in ("left_semi", "left_anti", "semi", "anti") else out


def join_group_totals(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Attach per-group aggregates to every row (null keys group together).

    Equivalent to a window over ``keys`` but aggregated map-side first, so a hot
    group is never buffered whole in one task.
    """
    totals = df.groupBy(*keys).agg(*aggs)
    return null_safe_join(df, totals, keys, "left")


def carve(df: DataFrame, amount: str, new_label: str | Column, label_col: str = "label",
          measure: str = "change_usd", local: str | None = "change_local") -> DataFrame:
    """Carve ``amount`` out of each row under ``new_label`` (a name or a per-row column).

    A row whose change does not exceed the amount in magnitude is relabelled
    whole; otherwise it splits into the amount under ``new_label`` and the
    remainder under its own label. Rows with a null or zero amount pass. Local
    currency follows USD pro rata, and the remainder row keeps any rounding.
    """
    amt = F.col(amount)
    chg = F.col(measure)
    new_lbl = F.lit(new_label) if isinstance(new_label, str) else new_label
    take = F.when(amt.isNull() | (amt == 0), F.lit(0).cast("decimal(18,2)")) \
        .otherwise(F.when(F.abs(amt) >= F.abs(chg), chg).otherwise(F.signum(chg).cast("decimal(18,2)") * F.abs(amt)))
    df = df.withColumn("_take", take.cast("decimal(18,2)"))
    rest = (chg - F.col("_take")).cast("decimal(18,2)")
    parts = [
        F.struct(new_lbl.alias("_lbl"), F.col("_take").alias("_chg"),
                 (F.when(chg == 0, F.lit(0)).otherwise(F.col(local) * F.col("_take") / chg)
                  if local else F.lit(None)).cast("decimal(18,2)").alias("_loc")),
        F.struct(F.col(label_col).alias("_lbl"), rest.alias("_chg"),
                 ((F.col(local) - F.when(chg == 0, F.lit(0)).otherwise(F.col(local) * F.col("_take") / chg))
                  if local else F.lit(None)).cast("decimal(18,2)").alias("_loc")),
    ]
    out = df.withColumn("_part", F.explode(F.array(*parts)))
    # keep the carved part when non-zero, the remainder when non-zero, and a zero row once
    keep = (F.col("_part._chg") != 0) | ((F.col("_take") == 0) & (F.col("_part._lbl") == F.col(label_col)))
    out = out.where(keep)
    out = out.withColumn(label_col, F.col("_part._lbl")).withColumn(measure, F.col("_part._chg"))
    if local:
        out = out.withColumn(local, F.col("_part._loc"))
    return out.drop("_part", "_take")


#: Largest row count a rule or mapping table may have to be broadcast.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unmarked, so the join falls back to a shuffle join (or to AQE's own runtime
    choice) instead of shipping an unbounded table to every executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
