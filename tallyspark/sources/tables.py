"""Reading the revenue tables from a folder of Parquet files.

Each table lives at ``<base>/<name>.parquet``. Reads are lazy: Catalyst prunes
columns and pushes filters into the scan, so a job that needs two columns of the
ledger reads two columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Declared schema of billing contract-line snapshots.
CONTRACT_LINES_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("subscription_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("end_customer_id", T.LongType()),
    T.StructField("line_type", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_family", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("term_months", T.IntegerType()),
    T.StructField("date_start", T.DateType()),
    T.StructField("date_end", T.DateType()),
    T.StructField("date_termination", T.DateType()),
    T.StructField("bill_freq", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("mrr_local", T.DoubleType()),
    T.StructField("arr_local", T.DoubleType()),
    T.StructField("arr_usd_cc", T.DoubleType()),
    T.StructField("arr_usd_me", T.DoubleType()),
    T.StructField("arr_usd_actual", T.DoubleType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampType()),
])

#: Declared schema of the month-end ARR ledger.
LEDGER_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_family", T.StringType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("product_solution", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("fx_rate", T.DoubleType()),
    T.StructField("arr_usd", T.DoubleType()),
    T.StructField("arr_local", T.DoubleType()),
    T.StructField("overage_flag", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("record_source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SCHEMAS = {"contract_lines": CONTRACT_LINES_SCHEMA, "arr_ledger": LEDGER_SCHEMA}

TABLE_NAMES = (
    "arr_ledger", "contract_lines", "price_intervals", "line_revisions", "legacy_arr",
    "accounts", "ledger_rules", "opportunities", "opportunity_lines", "sku_catalog",
    "fx_rates", "pathways", "manual_rows", "integration_lines", "integration_corrections", "sku_mapping_update",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; tables with a declared schema are read with it."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy handles on every table of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            df = read_table(self.spark, self.base, name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.arr_ledger
