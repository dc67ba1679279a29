"""Ledger statistics: paying customers, ARR quantiles and a churn-risk score.

Each statistic starts from one aggregation of the ledger to customer-month
totals (partial aggregation before the shuffle, so the customer holding a large
share of rows costs one partial row per task), and then reduces those totals
per month with mergeable aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import WIDE
from tallyspark.operators.core import not_overage
from tallyspark.plans.bridge import customer_movements
from tallyspark.plans.bridges import _checkpoint
from tallyspark.sources.tables import Tables

#: Quantiles reported by ``arr_quantiles``.
QUANTILES = (0.5, 0.9, 0.99)
#: Accuracy parameter of ``percentile_approx``: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def customer_month_totals(ledger: DataFrame, extra: tuple = ()) -> DataFrame:
    """Non-overage ARR per customer and month (and ``extra`` columns)."""
    return ledger.where(not_overage()).groupBy("snapshot_date", *extra, "customer_id").agg(
        F.sum(F.col("arr_usd").cast(WIDE)).alias("total"))


def active_customers(ledger: DataFrame) -> DataFrame:
    """Paying customers per month and segment.

    Paying means a positive total of the customer's non-overage rows in that
    month and segment, which needs the per-customer aggregation anyway; after
    it each customer is one row, so the count is exact and is itself a partial
    aggregate, no costlier than a distinct-count sketch and with no error.
    """
    paying = customer_month_totals(ledger, ("segment",)).where(F.col("total") > 0)
    return paying.groupBy("snapshot_date", "segment").agg(
        F.count(F.lit(1)).cast("double").alias("customers_est"))


def arr_quantiles(ledger: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of positive customer-month ARR."""
    t = customer_month_totals(ledger).where(F.col("total") > 0).withColumn("total", F.col("total").cast("double"))
    q = F.percentile_approx("total", list(QUANTILES), accuracy)
    out = t.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("snapshot_date", "n", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}")
                                              for i, p in enumerate(QUANTILES)])


# ---------------------------------------------------------------- churn risk

FEATURES = ("log_arr", "change_1m", "change_3m", "products", "tenure_months", "losses_6m", "gains_6m")


def churn_features(ledger: DataFrame) -> DataFrame:
    """Per customer, currency and month with ARR: features and whether the next month is a Churn."""
    keys = ["customer_id", "currency"]
    rows = ledger.where(not_overage())
    cur = rows.groupBy("snapshot_date", *keys).agg(
        F.sum(F.col("arr_usd").cast(WIDE)).cast("double").alias("arr"),
        F.count_distinct("product_group").alias("products"))
    moves = customer_movements(ledger).select(F.col("period_date").alias("snapshot_date"), *keys, "label")
    df = cur.join(moves, ["snapshot_date", *keys], "left")
    idx = F.year("snapshot_date") * 12 + F.month("snapshot_date")
    df = df.withColumn("_idx", idx)
    w_idx = Window.partitionBy(*keys).orderBy("_idx")
    df = (df
          .withColumn("_arr_1", F.first("arr").over(w_idx.rangeBetween(-1, -1)))
          .withColumn("_arr_3", F.first("arr").over(w_idx.rangeBetween(-3, -3)))
          .withColumn("_first", F.min("_idx").over(Window.partitionBy(*keys)))
          .withColumn("losses_6m", F.sum(F.when(F.col("label").isin("Downgrade", "Churn"), 1).otherwise(0))
                      .over(w_idx.rangeBetween(-5, 0)).cast("double"))
          .withColumn("gains_6m", F.sum(F.when(F.col("label").isin("New", "Up Sell"), 1).otherwise(0))
                      .over(w_idx.rangeBetween(-5, 0)).cast("double")))
    df = df.select(
        "snapshot_date", *keys, "arr",
        F.log1p(F.greatest(F.col("arr"), F.lit(0.0))).alias("log_arr"),
        ((F.col("arr") - F.coalesce("_arr_1", F.lit(0.0))) / F.greatest(F.abs("arr"), F.lit(1.0))).alias("change_1m"),
        ((F.col("arr") - F.coalesce("_arr_3", F.lit(0.0))) / F.greatest(F.abs("arr"), F.lit(1.0))).alias("change_3m"),
        F.col("products").cast("double").alias("products"),
        (F.col("_idx") - F.col("_first")).cast("double").alias("tenure_months"), "losses_6m", "gains_6m")
    nxt = moves.select(F.last_day(F.add_months("snapshot_date", -1)).alias("snapshot_date"), *keys,
                       (F.col("label") == "Churn").cast("double").alias("churned_next"))
    return df.where(F.col("arr") > 0).join(nxt, ["snapshot_date", *keys], "left")


def churn_risk(ledger: DataFrame, holdout_months: int = 6):
    """Train a logistic model on labelled months and score each customer's latest month.

    Months whose next month is known are labelled; the last ``holdout_months``
    of them are held out to measure the model. Returns (scores, metrics):
    scores per active customer and currency at the ledger's last month, and
    the held-out area under the ROC curve.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = _checkpoint(churn_features(ledger))  # fitting, scaling, measuring and scoring each read them
    last_month = ledger.agg(F.max("snapshot_date")).first()[0]
    feats = feats.withColumn("_last", F.lit(last_month).cast("date"))
    labelled = feats.where(F.col("snapshot_date") < F.col("_last")) \
        .withColumn("label", F.coalesce("churned_next", F.lit(0.0)))
    cut = F.last_day(F.add_months("_last", -holdout_months))
    train = labelled.where(F.col("snapshot_date") < cut)
    test = labelled.where(F.col("snapshot_date") >= cut)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    current = feats.where(F.col("snapshot_date") == F.col("_last"))
    from pyspark.ml.functions import vector_to_array
    scores = model.transform(current).select(
        "snapshot_date", "customer_id", "currency", "arr", *FEATURES,
        vector_to_array("probability")[1].alias("churn_probability"))
    spark = ledger.sparkSession
    metrics = spark.createDataFrame([(float(auc),)], "holdout_auc double")
    return scores, metrics


def run_approx_active_customers(spark: SparkSession, base: str) -> DataFrame:
    return active_customers(Tables(spark, base).arr_ledger)


def run_arr_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return arr_quantiles(Tables(spark, base).arr_ledger)


def run_churn_risk_model(spark: SparkSession, base: str) -> DataFrame:
    scores, _ = churn_risk(Tables(spark, base).arr_ledger)
    return scores


# ---------------------------------------------------------------- reference SQL (DuckDB)

APPROX_ACTIVE_CUSTOMERS_SQL = """
WITH t AS (SELECT snapshot_date, segment, customer_id, sum(CAST(arr_usd AS DECIMAL(28,6))) AS total
           FROM arr_ledger WHERE overage_flag IS DISTINCT FROM 'Y' GROUP BY 1, 2, 3)
SELECT snapshot_date, segment, CAST(count(*) AS DOUBLE) AS customers_est FROM t WHERE total > 0 GROUP BY 1, 2
"""
