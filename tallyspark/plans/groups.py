"""Revenue of whole corporate groups: every customer counted under the topmost parent of its account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY2, WIDE
from tallyspark.operators.core import not_overage
from tallyspark.plans.ledger import choose_account_version
from tallyspark.sources.tables import Tables


def topmost_parents(accounts: DataFrame) -> DataFrame:
    """``group_id`` of every account that has a parent in ``accounts`` (one row per id).

    Each round doubles the distance that an account looks upwards, so a chain of
    n accounts takes log2(n) joins. Accounts that lead into a loop get the
    smallest id in it.
    """
    known = accounts.select(F.col("account_id").alias("parent_id"))
    # at: the account `steps` levels up; low: the smallest id below it on the way
    up = accounts.select("account_id", "parent_id").join(known, "parent_id", "left_semi").select(
        "account_id", F.col("parent_id").alias("at"), F.col("account_id").alias("low"), F.lit(False).alias("top")).checkpoint()
    steps, before, left = 1, None, up.count()
    while left and (left != before or steps < left):  # unchanged: only ways into loops are left, which `steps` must span
        higher = up.select(F.col("account_id").alias("at"), F.col("at").alias("next_at"), F.col("low").alias("next_low"), F.col("top").alias("next_top"))
        rising = up.where("NOT top").join(higher, "at", "left").select(
            "account_id", F.coalesce("next_at", "at").alias("at"), F.least("low", "next_low").alias("low"),
            F.coalesce("next_top", F.lit(True)).alias("top"))
        up = up.where("top").unionByName(rising).checkpoint()
        steps, before, left = 2 * steps, left, up.where("NOT top").count()
    loops = up.where("NOT top").select(F.col("account_id").alias("at"), F.col("low").alias("group_id"))
    return up.where("top").select("account_id", F.col("at").alias("group_id")).unionByName(
        up.where("NOT top").join(loops, "at").select("account_id", "group_id"))


def corporate_group_arr(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers and non-overage ARR of each corporate group and month end; a customer without an account is its own group."""
    current = choose_account_version(accounts)
    groups = topmost_parents(current).withColumnRenamed("account_id", "customer_id")
    totals = ledger.where(not_overage()).groupBy("snapshot_date", "customer_id").agg(F.sum(F.col("arr_usd").cast(WIDE)).alias("usd"))
    sums = totals.join(groups, "customer_id", "left").groupBy("snapshot_date", F.coalesce("group_id", "customer_id").alias("group_id")).agg(
        F.count("*").alias("members"), F.round(F.sum("usd"), 2).cast(MONEY2).alias("group_usd"))
    names = current.select(F.col("account_id").alias("group_id"), F.col("account_name").alias("group_name"))
    return sums.join(names, "group_id", "left").select("snapshot_date", "group_id", "group_name", "members", "group_usd")


def run_corporate_group_arr(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return corporate_group_arr(t.arr_ledger, t.accounts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CORPORATE_GROUP_ARR_SQL = """
WITH RECURSIVE a AS (SELECT DISTINCT ON (account_id) * FROM accounts ORDER BY account_id, is_primary DESC, is_deleted, updated_at DESC),
w AS (SELECT account_id, account_id AS at, [account_id] AS way FROM a
      UNION ALL SELECT w.account_id, p.account_id, list_append(w.way, p.account_id)
      FROM w JOIN a c ON c.account_id = w.at JOIN a p ON p.account_id = c.parent_id WHERE NOT list_contains(w.way, p.account_id)),
e AS (SELECT DISTINCT ON (account_id) * FROM w ORDER BY account_id, len(way) DESC),
g AS (SELECT e.account_id, CASE WHEN list_contains(e.way, c.parent_id)
        THEN list_min(e.way[list_position(e.way, c.parent_id):]) ELSE e.at END AS group_id
      FROM e JOIN a c ON c.account_id = e.at)
SELECT l.snapshot_date, coalesce(g.group_id, l.customer_id) AS group_id, any_value(n.account_name) AS group_name,
  count(DISTINCT l.customer_id) AS members, round(sum(CAST(l.arr_usd AS DECIMAL(28,6))), 2) AS group_usd
FROM arr_ledger l LEFT JOIN g ON g.account_id = l.customer_id LEFT JOIN a n ON n.account_id = coalesce(g.group_id, l.customer_id)
WHERE l.overage_flag IS DISTINCT FROM 'Y' GROUP BY 1, 2
"""
