"""Hand-entered ledger rows and corrections of an acquired entity's lines.

* ``load_manual_rows`` types ledger rows that people enter as text, adds the
  readable ones to the stored ledger and sets the others aside with a reason.
* ``override_inflight`` replaces the amounts of lines that are still moving to
  the billing system by the corrected values of their customer and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import job_folder
from tallyspark.sources.sinks import overwrite_periods
from tallyspark.sources.tables import Tables

#: How a missing value is written in hand-entered rows.
NULL_TOKEN = "[NULL]"
MANUAL_NUMBERS = ("fx_rate", "arr_usd", "arr_local")
MANUAL_TEXTS = ("sku", "product_family", "currency", "overage_flag", "entity", "segment", "region")
MANUAL_COLUMNS = ("entry_id", "snapshot_date", "customer_id", "sku", "product_family", "currency", *MANUAL_NUMBERS,
                  "overage_flag", "entity", "segment", "region")

#: White space of any kind, no-break spaces included.
_SPACE = r"[\s\u0085\p{Z}]+"

#: What a correction replaces.
CORRECTED = ("currency", "mrr_local", "arr_local", "fx_rate_cc", "fx_rate_me", "fx_rate_actual",
             "arr_usd_cc", "arr_usd_me", "arr_usd_actual")


# ---------------------------------------------------------------- hand-entered rows

def _squeezed(name: str) -> Column:
    """The cell without any white space; null when nothing is left."""
    text = F.regexp_replace(name, _SPACE, "")
    return F.when(text != "", text)


def type_manual_rows(entries: DataFrame) -> DataFrame:
    """Dated entries as typed ledger values, with ``reject_reason`` (null for readable ones).

    Amounts may hold spaces between digit groups and a decimal comma. Entries
    without a date are left out; a date, number or customer that can't be read
    is null and named in the reason.
    """
    cells = entries.select("entry_id", *[F.when(F.col(c) != NULL_TOKEN, F.col(c)).alias(c)
                                         for c in MANUAL_COLUMNS if c != "entry_id"])
    date = F.regexp_replace("snapshot_date", rf"^{_SPACE}|{_SPACE}$", "")
    cells = cells.withColumn("snapshot_date", date).where("snapshot_date <> ''")
    readable = {"snapshot_date": F.when(F.col("snapshot_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                                        F.expr("try_cast(snapshot_date AS date)"))}
    id_text = _squeezed("customer_id")
    readable["customer_id"] = F.when(id_text.rlike(r"^[0-9]+\z"), id_text.try_cast("bigint"))
    for c in MANUAL_NUMBERS:
        number = F.translate(_squeezed(c), ",", ".")
        readable[c] = F.when(number.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), number.try_cast("double"))
    given = {c: _squeezed(c).isNotNull() for c in readable}
    reason = F.concat_ws(", ", *[F.when(given[c] & value.isNull(), F.lit(f"unreadable {c}"))
                                 for c, value in readable.items()])
    return cells.select(*[readable.get(c, F.col(c)).alias(c) for c in MANUAL_COLUMNS],
                        F.when(reason != "", reason).alias("reject_reason"))


def load_manual_rows(entries: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Store readable entries in the ledger at ``target`` and the others, as entered, at ``quarantine``.

    The ledger is stored by ``record_source``. Each run replaces its partition ``manual``
    as a whole, so running twice adds no row twice. Returns the stored rows.
    """
    typed = type_manual_rows(entries)
    rejected = typed.where("reject_reason IS NOT NULL").select("entry_id", "reject_reason")
    entries.join(rejected, "entry_id").write.mode("overwrite").parquet(quarantine)
    good = typed.where("reject_reason IS NULL").select(*MANUAL_COLUMNS, F.lit("manual").alias("record_source"))
    overwrite_periods(good, target, ["manual"], "record_source")
    spark = entries.sparkSession
    return spark.read.schema(good.schema).parquet(target).where("record_source = 'manual'").select(*MANUAL_COLUMNS)


# ---------------------------------------------------------------- in-flight lines

def override_inflight(lines: DataFrame, corrections: DataFrame, entity: str, not_product: str) -> DataFrame:
    """Lines with ``corrected``: in-flight ones of ``entity`` take their customer-month's corrected values.

    A correction counts as a whole, nulls included. Lines of the product
    ``not_product`` and lines without a correction keep their values.
    """
    holds = lambda c, part: F.contains(F.lower(c), F.lit(part.lower()))
    in_flight = F.coalesce(holds("line_type", "inflight") & holds("entity", entity)
                           & ~F.col("product_name").eqNullSafe(F.lit(not_product)), F.lit(False))
    new = corrections.select("customer_id", "snapshot_date", F.struct(*CORRECTED).alias("_new"))
    df = lines.join(new, ["customer_id", "snapshot_date"], "left") \
        .withColumn("corrected", in_flight & F.col("_new").isNotNull())
    return df.select(
        "line_id", "snapshot_date", "customer_id", "line_type", "product_name", "entity",
        *[F.when(F.col("corrected"), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in CORRECTED], "corrected")


# ---------------------------------------------------------------- jobs

#: The acquired entity, and its product that never moves, of the registered job.
DEFAULT_ACQUIRED = "Crestline Labs"
DEFAULT_STAYING_PRODUCT = "Advisory Services"


def run_load_manual_rows(spark: SparkSession, base: str) -> DataFrame:
    root = job_folder(spark, "manual_rows")
    return load_manual_rows(Tables(spark, base).manual_rows, f"{root}/ledger", f"{root}/quarantine")


def run_override_inflight(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return override_inflight(t.integration_lines, t.integration_corrections, DEFAULT_ACQUIRED, DEFAULT_STAYING_PRODUCT)


# ---------------------------------------------------------------- reference SQL (DuckDB)

OVERRIDE_INFLIGHT_SQL = f"""
WITH l AS (SELECT l.*, c.customer_id IS NOT NULL AND l.line_type ILIKE '%inflight%' AND l.entity ILIKE '%crestline labs%'
        AND l.product_name <> 'Advisory Services' AS corrected, {', '.join(f'c.{c} AS new_{c}' for c in CORRECTED)}
      FROM integration_lines l LEFT JOIN integration_corrections c
        ON c.customer_id = l.customer_id AND c.snapshot_date = l.snapshot_date)
SELECT line_id, snapshot_date, customer_id, line_type, product_name, entity,
  {', '.join(f'CASE WHEN corrected THEN new_{c} ELSE {c} END AS {c}' for c in CORRECTED)}, corrected
FROM l
"""
